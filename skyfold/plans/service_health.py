"""How services fare: availability of targets, errors by pattern, the versions that
are deployed, and how many chat connections are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.dates import MICROS_PER_DAY
from skyfold.operators import deploy
from skyfold.plans.operations import SERVICE_CATALOG
from skyfold.sources.tables import copies_once, read_table
from skyfold.streaming.health import health_transitions


def daily_availability(changes: DataFrame, last_probes: DataFrame) -> DataFrame:
    """Seconds per ``target`` and UTC day in each state, from state ``changes``
    (``target``, ``ts``, ``probe_id``, ``state``). A state lasts to the next
    change, the last one to the target's ``last`` probe; time is split at midnight."""
    at = F.unix_micros("ts")
    following = Window.partitionBy("target").orderBy("ts", "probe_id")  # one row a change
    spans = (changes.join(last_probes, "target")
             .select("target", "state", at.alias("start"), F.coalesce(F.lead(at).over(following), F.unix_micros("last")).alias("end"))
             .where(F.col("end") > F.col("start")))
    day = F.explode(F.sequence(F.floor(F.col("start") / MICROS_PER_DAY), F.floor((F.col("end") - 1) / MICROS_PER_DAY)))
    length = F.least("end", (F.col("day") + 1) * MICROS_PER_DAY) - F.greatest("start", F.col("day") * MICROS_PER_DAY)

    def seconds(state: str):
        return (F.sum(F.when(F.col("state") == state, length).otherwise(0)) / 1e6).alias(f"{state}_seconds")

    return (spans.withColumn("day", day).groupBy("target", "day").agg(seconds("healthy"), seconds("unhealthy"))
            .select("target", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "healthy_seconds", "unhealthy_seconds",
                    (F.col("healthy_seconds") / (F.col("healthy_seconds") + F.col("unhealthy_seconds"))).alias("availability")))


def target_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day that every load balancer target was healthy, under the
    thresholds of the health checks."""
    probes = copies_once(read_table(spark, tables_dir, "probes"))
    return daily_availability(health_transitions(probes), probes.groupBy("target").agg(F.max("ts").alias("last")))


def error_digest(events: DataFrame) -> DataFrame:
    """Errors grouped by ``log_group`` and pattern: the message's first line with
    every number replaced by ``#``. Sums are formed per stream first, so distinct
    streams need no list of them."""
    errors = copies_once(events.where(F.col("message").startswith("ERROR")), "event_id", "log_group", "log_stream", "ts", "message")
    pattern = F.regexp_replace(F.substring_index("message", "\n", 1), "[0-9]+", "#")
    last = F.struct("ts", "event_id")
    streams = errors.groupBy("log_group", pattern.alias("pattern"), "log_stream").agg(
        F.count("*").alias("events"), F.min("ts").alias("first_ts"), F.max(last).alias("last"), F.max_by("message", last).alias("message"))
    return (streams.groupBy("log_group", "pattern")
            .agg(F.sum("events").alias("events"), F.count("log_stream").alias("streams"), F.min("first_ts").alias("first_ts"),
                 F.max("last.ts").alias("last_ts"), F.max_by("message", "last").alias("last_message")))


def log_error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fails most: the errors of all services by message pattern."""
    return error_digest(read_table(spark, tables_dir, "log_records"))


def release_board(deployments: DataFrame) -> DataFrame:
    """Per ``stack_name``, the ``image_tag`` deployed last and the one before it.

    ``deployments`` holds ``stack_name``, ``image_tag``, ``requested_at`` and
    ``request_id``. They are summed per stack and tag first; ranking then meets
    one row a tag, however often a stack is deployed.
    """
    tags = deployments.groupBy("stack_name", "image_tag").agg(
        F.count("*").alias("n"), F.max(F.struct("requested_at", "request_id")).alias("last"))
    stack = Window.partitionBy("stack_name")
    newest = stack.orderBy(F.col("last").desc())
    return (tags.withColumn("deployments", F.sum("n").over(stack)).withColumn("previous_tag", F.lead("image_tag").over(newest))
            .withColumn("place", F.row_number().over(newest)).where("place = 1")
            .select("stack_name", "deployments", "image_tag", F.col("last.requested_at").alias("deployed_at"), "previous_tag"))


def deployed_versions(spark: SparkSession, tables_dir: str, catalog=SERVICE_CATALOG) -> DataFrame:
    """Release board of all stacks, and whether each exists in the inventory."""
    requests = deploy.parse_resource_names(read_table(spark, tables_dir, "deployments")).where("name_valid and length(service) > 0")
    deployments = deploy.expand_service_requests(requests, catalog).select(
        deploy.stack_name(F.col("service"), F.col("environment")).alias("stack_name"), "requested_at", "request_id",
        deploy.derive_image_tag(F.col("docker_tag"), F.col("git_ref")).alias("image_tag"))
    stacks = read_table(spark, tables_dir, "resources").where("kind = 'stack'").select(F.col("name").alias("stack_name"), F.lit(True).alias("found")).distinct()
    return (release_board(deployments).join(stacks, "stack_name", "left")
            .select("stack_name", "deployments", "image_tag", "deployed_at", "previous_tag", F.coalesce("found", F.lit(False)).alias("in_inventory")))


_MICROS_PER_SECOND, _MICROS_PER_HOUR = 1_000_000, 3_600_000_000


def hourly_peaks(spans: DataFrame) -> DataFrame:
    """Per UTC hour, the most spans open at one moment and the first such moment.

    ``spans`` holds ``start`` and ``end`` in microseconds since 1970, both
    included. Changes are summed per moment, and running sums are formed within
    seconds, then over the seconds of an hour, then over hours. So no task gets
    more rows than a second has moments, however many spans share an hour.
    """
    hour_of = lambda at: F.floor(at / F.lit(_MICROS_PER_HOUR))
    row = lambda at, change, opened, closed: F.struct(
        at.alias("at"), *(F.lit(n).cast("long").alias(name) for n, name in ((change, "change"), (opened, "opened"), (closed, "closed"))))
    start, end = F.col("start"), F.col("end")
    moves = spans.select(F.inline(F.array(row(start, 1, 1, 0), row(end, 0, 0, 1), row(end + 1, -1, 0, 0))))
    # Each hour also has its first moment, for what is still open from before.
    hours = (spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .select(F.explode(F.sequence(hour_of(start), hour_of(end))).alias("hour"))
             .select(F.inline(F.array(row(F.col("hour") * _MICROS_PER_HOUR, 0, 0, 0)))))
    moments = (moves.unionByName(hours).groupBy("at").agg(*(F.sum(c).alias(c) for c in ("change", "opened", "closed")))
               .withColumn("second", F.floor(F.col("at") / F.lit(_MICROS_PER_SECOND))).withColumn("hour", hour_of(F.col("at"))))

    before = lambda window: F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    seconds = moments.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    carried = seconds.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", before(Window.orderBy("hour")).alias("carried"))  # a row an hour
    levels = (seconds.withColumn("before", before(Window.partitionBy("hour").orderBy("second"))).join(carried, "hour")
              .select("second", (F.col("before") + F.col("carried")).alias("before")))
    opened = F.col("before") + F.sum("change").over(Window.partitionBy("second").orderBy("at"))
    return (moments.join(levels, "second").withColumn("level", opened)
            .groupBy("hour").agg(F.max(F.struct("level", (-F.col("at")).alias("at"))).alias("top"), F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
            .where("top.level > 0")
            .select(F.timestamp_micros(F.col("hour") * _MICROS_PER_HOUR).alias("hour"), F.col("top.level").alias("peak"),
                    F.timestamp_micros(-F.col("top.at")).alias("peak_at"), "opened", "closed"))


def peak_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most chat sockets open at once in each hour, to size the message relay.
    A socket is open from its first to its last event of any kind."""
    events = read_table(spark, tables_dir, "socket_events").where("socket_id is not null and ts is not null")
    at = F.unix_micros("ts")
    return hourly_peaks(events.groupBy("socket_id").agg(F.min(at).alias("start"), F.max(at).alias("end")))


LOG_ERROR_DIGEST_SQL = """
WITH errors AS (
    SELECT DISTINCT ON (event_id) *, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern
    FROM log_records WHERE message LIKE 'ERROR%'
)
SELECT log_group, pattern, COUNT(*) AS events, COUNT(DISTINCT log_stream) AS streams, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       arg_max(message, (ts, event_id)) AS last_message
FROM errors GROUP BY ALL"""

DEPLOYED_VERSIONS_SQL = """
WITH parsed AS (
    SELECT *, string_split(resource_name, '-') AS parts FROM deployments WHERE service <> ''
),
valid AS (
    SELECT *, parts[4] AS env FROM parsed
    WHERE len(parts) >= 5 AND parts[1] <> '' AND parts[2] <> '' AND parts[3] <> '' AND parts[4] <> '' AND array_to_string(parts[5:], '-') <> ''
),
expanded AS (
    SELECT *, unnest(CASE WHEN service = 'all' THEN ['auth-core', 'billing-core', 'api-gateway', 'chat-relay', 'file-gateway',
        'report-worker', 'notifier', 'search-indexer', 'admin-portal', 'metrics-agent'] ELSE [service] END) AS one FROM valid
),
tagged AS (
    SELECT one || '-' || env || '-stack' AS stack_name, requested_at, request_id,
           CASE WHEN docker_tag <> '' THEN docker_tag WHEN regexp_full_match(git_ref, '[0-9a-f]{40}') THEN git_ref[:8]
                WHEN git_ref <> '' THEN git_ref ELSE 'latest' END AS tag
    FROM expanded
),
latest AS (
    SELECT stack_name, COUNT(*) AS deployments, arg_max(tag, (requested_at, request_id)) AS image_tag, MAX(requested_at) AS deployed_at
    FROM tagged GROUP BY stack_name
)
SELECT l.stack_name, deployments, image_tag, deployed_at,
       (SELECT arg_max(t.tag, (t.requested_at, t.request_id)) FROM tagged t WHERE t.stack_name = l.stack_name AND t.tag <> l.image_tag) AS previous_tag,
       l.stack_name IN (SELECT name FROM resources WHERE kind = 'stack' AND name IS NOT NULL) AS in_inventory
FROM latest l"""


PEAK_CONNECTIONS_SQL = """
WITH sockets AS (
    SELECT MIN(epoch_us(ts)) AS a, MAX(epoch_us(ts)) AS b FROM socket_events WHERE socket_id IS NOT NULL AND ts IS NOT NULL GROUP BY socket_id
),
hours AS (SELECT unnest(generate_series(MIN(a) // 3600000000, MAX(b) // 3600000000)) AS h FROM sockets),
moments AS (SELECT h, h * 3600000000 AS moment FROM hours UNION SELECT a // 3600000000, a FROM sockets),
counted AS (SELECT h, moment, COUNT(*) AS n FROM moments JOIN sockets ON a <= moment AND b >= moment GROUP BY h, moment)
SELECT make_timestamp(h * 3600000000) AS hour, MAX(n) AS peak, make_timestamp(arg_max(moment, (n, -moment))) AS peak_at,
       (SELECT COUNT(*) FROM sockets WHERE a // 3600000000 = h) AS opened, (SELECT COUNT(*) FROM sockets WHERE b // 3600000000 = h) AS closed
FROM counted GROUP BY h"""
