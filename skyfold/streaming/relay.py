"""Chat relay streams over socket events: enrich and route messages to
queues, consume them, build chat and system records, and track sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.json_text import json_value
from skyfold.sources.tables import read_table_stream
from skyfold.streaming.runner import dedupe, new_events_to_files, output_root, run_batches, run_new_events, write_batch

DEFAULT_QUEUE = "websocket"
SERVER_FIELDS = ("socketId", "timestamp", "environment")


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and ``Z``."""
    millis = F.floor(F.unix_micros(ts) / 1000)  # local clocks skip and repeat hours
    day, rest = F.floor(millis / 86_400_000), F.pmod(millis, F.lit(86_400_000))
    return F.format_string("%sT%02d:%02d:%02d.%03dZ", F.date_from_unix_date(day.cast("int")).cast("string"), F.floor(rest / 3_600_000),
                           F.floor(rest / 60_000) % 60, F.floor(rest / 1000) % 60, rest % 1000)


def queue_name(queue: Column, default: str = DEFAULT_QUEUE) -> Column:
    """The override when non-empty (kept exactly), else the default queue."""
    return F.when(F.coalesce(F.length(queue), F.lit(0)) > 0, queue).otherwise(F.lit(default))


def destination(queue: Column, default: str = DEFAULT_QUEUE) -> Column:
    return F.concat(F.lit("/queue/"), queue_name(queue, default))


def body_members(body: Column) -> Column:
    """The body's members as ``map<string, variant>``, null unless the body
    is a JSON object."""
    return F.try_variant_get(json_value(body), "$", "map<string,variant>")


def enrich_messages(messages: DataFrame, environment: str = "dev") -> DataFrame:
    """Stamp each JSON-object payload with the server's socket id, time and
    environment, overriding the client's values; other members keep their
    JSON types. Non-object bodies get a ``reason`` and no payload."""
    members = body_members(F.col("body"))
    kept = F.map_filter(members, lambda k, v: ~k.isin(*SERVER_FIELDS))
    stamped = F.map_concat(kept, F.create_map(
        F.lit("socketId"), F.col("socket_id").cast("variant"),
        F.lit("timestamp"), iso_millis(F.col("ts")).cast("variant"),
        F.lit("environment"), F.lit(environment).cast("variant")))
    reason = (F.when(F.col("body").isNull() | (F.trim(F.col("body")) == ""), F.lit("empty body"))
               .when(json_value(F.col("body")).isNull(), F.lit("not valid JSON"))
               .when(members.isNull(), F.lit("not a JSON object")))
    return messages.select("event_id", destination(F.col("queue")).alias("queue"),
                           queue_name(F.col("queue")).alias("queue_name"),
                           F.when(reason.isNull(), F.to_json(stamped)).alias("payload"), reason.alias("reason"))


def _messages(df: DataFrame) -> DataFrame:
    return df.where(F.col("kind") == "message")


def message_relay_stream(spark: SparkSession, tables_dir: str, environment: str = "dev",
                         output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Relay chat messages to queue folders.

    Reads socket events as a stream, counts redelivered events once, writes
    each accepted payload under its queue's folder and each rejected body
    with its reason, one idempotent write per micro-batch, and returns the
    relayed messages read back.
    """
    root = output_root(spark, "message_relay_stream", output_dir)
    stream = read_table_stream(spark, tables_dir, "socket_events", max_files_per_trigger)
    route_to_queues(_messages(stream), root, environment)
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("queue", T.StringType()),
                           T.StructField("payload", T.StringType()), T.StructField("queue_name", T.StringType()),
                           T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/queues").select("event_id", "queue", "payload")


def route_to_queues(messages: DataFrame, root: str, environment: str = "dev", once: bool = True) -> None:
    """Write each new message's payload under ``{root}/queues/queue_name=...``
    and each rejected body with its reason under ``{root}/rejected``, one
    idempotent write per micro-batch, with progress in ``{root}/checkpoint``."""
    def handle(new: DataFrame, batch_id: int) -> None:
        batch = enrich_messages(new, environment).persist()
        write_batch(batch.where(F.col("reason").isNull()).select("event_id", "queue", "payload", "queue_name"),
                    f"{root}/queues", batch_id, ("queue_name",))
        write_batch(batch.where(F.col("reason").isNotNull()).select("event_id", "reason"),
                    f"{root}/rejected", batch_id)
        batch.unpersist()

    run_new_events(messages, root, handle, once=once)


def classify_consumed(messages: DataFrame) -> DataFrame:
    """``received`` for any non-empty body, ``empty`` for null or ``""``."""
    empty = F.col("body").isNull() | (F.col("body") == "")
    return messages.select("event_id", destination(F.col("queue")).alias("queue"),
                           F.when(empty, F.lit("empty")).otherwise(F.lit("received")).alias("status"))


def consume_messages(spark: SparkSession, tables_dir: str, output_dir: str | None = None, queue: str | None = None) -> DataFrame:
    """Consume relayed messages and classify each as received or empty; with
    ``queue`` (such as ``/queue/websocket``) only that queue is consumed."""
    root = output_root(spark, "consume_messages", output_dir)
    chosen = F.lit(True) if queue is None else F.col("queue") == queue
    return new_events_to_files(_messages(read_table_stream(spark, tables_dir, "socket_events")), root, "consumed",
                               lambda events: classify_consumed(events).where(chosen))


def chat_records(messages: DataFrame) -> DataFrame:
    """Broadcast records ``{type: user, text, user, timestamp}`` for JSON-object
    bodies. ``text`` keeps a string member as is and writes other values as
    JSON text; ``user`` falls back to ``Anonymous`` unless it is a non-empty
    string."""
    v = json_value(F.col("body"))
    is_object = body_members(F.col("body")).isNotNull()
    text_v = F.variant_get(v, "$.text", "variant")
    text_is_string = F.schema_of_variant(text_v) == "STRING"
    text = (F.when(text_v.isNull() | F.is_variant_null(text_v), F.lit(None).cast("string"))
             .when(text_is_string, F.variant_get(text_v, "$", "string"))
             .otherwise(F.to_json(text_v)))
    user_v = F.variant_get(v, "$.user", "variant")
    user = F.when(F.schema_of_variant(user_v) == "STRING", F.variant_get(user_v, "$", "string"))
    user = F.when(F.coalesce(F.length(user), F.lit(0)) > 0, user).otherwise(F.lit("Anonymous"))
    return messages.where(is_object).select("event_id", F.lit("user").alias("type"), text.alias("text"),
                                            user.alias("user"), F.col("ts").alias("timestamp"))


def chat_message_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Incoming chat messages as broadcast records of type user."""
    root = output_root(spark, "chat_message_stream", output_dir)
    return new_events_to_files(_messages(read_table_stream(spark, tables_dir, "socket_events")), root, "records", chat_records)


def system_records(events: DataFrame, server: str = "chat-server") -> DataFrame:
    """A welcome naming the server and transport for each connect, and a
    disconnect record with its reason (``unknown`` when missing)."""
    is_connect = F.col("kind") == "connect"
    text = F.when(is_connect, F.concat(F.lit(f"Welcome to {server}! Connected via "), F.col("transport"))) \
            .otherwise(F.concat(F.lit("Client disconnected: "), F.col("socket_id"), F.lit(", Reason: "),
                                F.coalesce(F.col("reason"), F.lit("unknown"))))
    return (events.where(F.col("kind").isin("connect", "disconnect"))
                  .select("event_id", "socket_id",
                          F.when(is_connect, F.lit("system")).otherwise(F.lit("disconnect")).alias("type"),
                          text.alias("text"), F.col("ts").alias("timestamp")))


def connection_events(spark: SparkSession, tables_dir: str, server: str = "chat-server",
                      output_dir: str | None = None) -> DataFrame:
    """System records for socket connects and disconnects."""
    root = output_root(spark, "connection_events", output_dir)
    events = read_table_stream(spark, tables_dir, "socket_events").where(F.col("kind").isin("connect", "disconnect"))
    return new_events_to_files(events, root, "records", lambda new: system_records(new, server))


def session_summary(events: DataFrame) -> DataFrame:
    """Per socket: connects, messages, disconnects, first and last activity
    and the reason of its latest disconnect (ties by the larger event id)."""
    kind = F.col("kind")
    is_disconnect = kind == "disconnect"
    latest = F.when(is_disconnect, F.struct(F.col("ts"), F.col("event_id")))
    return events.groupBy("socket_id").agg(
        F.count_if(kind == "connect").alias("connects"),
        F.count_if(kind == "message").alias("messages"),
        F.count_if(is_disconnect).alias("disconnects"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max_by(F.when(is_disconnect, F.col("reason")), latest).alias("last_reason"))


def socket_sessions(spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Session table per socket, kept up to date as events stream in.

    The aggregation runs in update mode: each micro-batch writes only the
    sockets it changed, tagged with its batch id; the current table is the
    latest version of each socket.
    """
    root = output_root(spark, "socket_sessions", output_dir)
    stream = read_table_stream(spark, tables_dir, "socket_events", max_files_per_trigger)
    summary = session_summary(dedupe(stream, "event_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/versions", batch_id)

    run_batches(summary, f"{root}/checkpoint", handle, output_mode="update")
    schema = T.StructType(summary.schema.fields + [T.StructField("batch_id", T.LongType())])
    versions = spark.read.schema(schema).parquet(f"{root}/versions")
    return latest_versions(versions, "socket_id")


def latest_versions(versions: DataFrame, key: str) -> DataFrame:
    newest = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return versions.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "batch_id")


CONSUMED_MESSAGES_SQL = """
SELECT DISTINCT ON (event_id) event_id, '/queue/' || CASE WHEN COALESCE(queue, '') <> '' THEN queue ELSE 'websocket' END
       AS queue, CASE WHEN COALESCE(body, '') = '' THEN 'empty' ELSE 'received' END AS status
FROM socket_events WHERE kind = 'message'"""

CHAT_RECORDS_SQL = """
WITH messages AS (
    SELECT DISTINCT ON (event_id) * FROM socket_events
    WHERE kind = 'message' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT event_id, 'user' AS type,
       CASE WHEN json_type(body, '$.text') IS NULL OR json_type(body, '$.text') = 'NULL' THEN NULL
            WHEN json_type(body, '$.text') = 'VARCHAR' THEN json_extract_string(body, '$.text')
            ELSE CAST(json_extract(body, '$.text') AS VARCHAR) END AS text,
       CASE WHEN json_type(body, '$.user') = 'VARCHAR' AND json_extract_string(body, '$.user') <> ''
            THEN json_extract_string(body, '$.user') ELSE 'Anonymous' END AS "user",
       ts AS timestamp
FROM messages"""

SYSTEM_RECORDS_SQL = """
SELECT DISTINCT ON (event_id) event_id, socket_id,
       CASE WHEN kind = 'connect' THEN 'system' ELSE 'disconnect' END AS type,
       CASE WHEN kind = 'connect' THEN 'Welcome to chat-server! Connected via ' || transport
            ELSE 'Client disconnected: ' || socket_id || ', Reason: ' || COALESCE(reason, 'unknown') END AS text,
       ts AS timestamp
FROM socket_events WHERE kind IN ('connect', 'disconnect')"""

SOCKET_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM socket_events)
SELECT socket_id, COUNT(*) FILTER (WHERE kind = 'connect') AS connects,
       COUNT(*) FILTER (WHERE kind = 'message') AS messages,
       COUNT(*) FILTER (WHERE kind = 'disconnect') AS disconnects, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       arg_max(reason, (ts, event_id)) FILTER (WHERE kind = 'disconnect') AS last_reason
FROM events GROUP BY socket_id"""
