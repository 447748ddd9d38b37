"""Log streams: a live tail of one log group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators.rules import recent_events
from skyfold.sources.tables import read_table_stream
from skyfold.streaming.runner import new_events_to_files, output_root

TAIL_GROUP = "/svc/chat-relay"
TAIL_AS_OF = dt.datetime(2026, 6, 30, 12, 0, tzinfo=dt.timezone.utc)
TAIL_SINCE = dt.timedelta(hours=1)


def log_tail_stream(spark: SparkSession, tables_dir: str, group: str = TAIL_GROUP,
                    as_of: dt.datetime = TAIL_AS_OF, since: dt.timedelta = TAIL_SINCE,
                    output_dir: str | None = None) -> DataFrame:
    """Follow one log group from ``as_of - since`` onward, late-ingested
    events included, as a live tail shows it."""
    root = output_root(spark, "log_tail_stream", output_dir)
    logs = read_table_stream(spark, tables_dir, "log_records")
    return new_events_to_files(recent_events(logs, group, as_of, since), root, "tail",
                               lambda events: events.select("event_id", "log_stream", "ts", "message"))


LOG_TAIL_SQL = """
SELECT DISTINCT ON (event_id) event_id, log_stream, ts, message FROM log_records
WHERE log_group = '/svc/chat-relay' AND ts >= TIMESTAMPTZ '2026-06-30 11:00:00+00'"""
