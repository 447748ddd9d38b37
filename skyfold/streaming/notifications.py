"""Build notifications: texts wrapped as persistent queue messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.rules import ci_build_dispatch
from skyfold.sources.tables import read_table_stream
from skyfold.streaming.relay import destination, iso_millis, queue_name
from skyfold.streaming.runner import new_events_to_files, output_root

NOTIFY_QUEUE = "build-notifications"


def notification_messages(df: DataFrame, text: Column, sender: str, ts: Column,
                          queue: str = NOTIFY_QUEUE) -> DataFrame:
    """``{type: notification, from, timestamp, text}`` bodies with the
    ``persistent: true`` header, addressed to ``/queue/{queue}``."""
    body = F.to_json(F.struct(F.lit("notification").alias("type"), F.lit(sender).alias("from"),
                              iso_millis(ts).alias("timestamp"), text.alias("text")))
    q = F.lit(queue)
    return df.select("*", destination(q).alias("destination"), queue_name(q).alias("queue_name"),
                     F.create_map(F.lit("persistent"), F.lit("true")).alias("headers"), body.alias("body"))


def build_notifications(spark: SparkSession, tables_dir: str, sender: str = "build-bot",
                        queue: str = NOTIFY_QUEUE, output_dir: str | None = None) -> DataFrame:
    """For every build job a source-control event starts, send a persistent
    notification naming the job, repository and commit to the build queue.
    Events stream in; the messages land under the queue's folder."""
    root = output_root(spark, "build_notifications", output_dir)

    def messages(events: DataFrame) -> DataFrame:
        jobs = ci_build_dispatch(events, keep=("repository", "head_sha", "received_at"))
        text = F.concat(F.col("job"), F.lit(" started for "), F.col("repository"), F.lit(" at "),
                        F.substring(F.col("head_sha"), 1, 8))
        return notification_messages(jobs, text, sender, F.col("received_at"), queue) \
            .select("event_id", "job", "destination", "headers", "body", "queue_name")

    events = read_table_stream(spark, tables_dir, "ci_events")
    return new_events_to_files(events, root, "queues", messages, ("queue_name",), ts="received_at").drop("queue_name")
