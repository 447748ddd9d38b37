"""Current billing lines and the report period.

The export delivers some rows twice and restates some lines later with other
amounts. The current version of a line is its row with the latest
``billed_at``; rows equal in ``(line_id, billed_at)`` are identical copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.dates import check_period, month_key, utc_date, utc_midnight


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: the version with the latest ``billed_at``.

    One shuffle on ``line_id``. The rank-1 filter lets Spark insert a partial
    per-group limit before the exchange, so repeated versions are cut map-side.
    Line ids are near-unique, so the exchange has no hot key.
    """
    latest_first = Window.partitionBy("line_id").orderBy(F.col("billed_at").desc())
    return (lines.withColumn("_version", F.row_number().over(latest_first))
                 .where(F.col("_version") == 1)
                 .drop("_version"))


def with_usage_month(lines: DataFrame) -> DataFrame:
    """Add ``usage_date`` (UTC day of ``usage_start``) and ``month`` (YYYY-MM)."""
    return (lines.withColumn("usage_date", utc_date("usage_start"))
                 .withColumn("month", month_key("usage_date")))


def within_period(lines: DataFrame, start: dt.date, end: dt.date, column: str = "usage_start") -> DataFrame:
    """Rows whose UTC usage day is in ``[start, end)``.

    Written as a comparison on the raw timestamp against UTC midnights, which
    is the same condition and can be pushed to the Parquet reader.
    """
    c = F.col(column)
    return lines.where((c >= F.lit(utc_midnight(start))) & (c < F.lit(utc_midnight(end))))


def report_lines(lines: DataFrame, start, end) -> DataFrame:
    """Current lines of a report period with their usage month.

    The period is applied to the current version of each line, so a line whose
    latest restatement moved out of the period is left out.
    """
    start_d, end_d = check_period(start, end)
    return with_usage_month(within_period(current_lines(lines), start_d, end_d))


def filter_cost_scope(lines: DataFrame, start, end, account_id: str | None = None) -> DataFrame:
    """Raw lines of ``[start, end)``, optionally of one account; both
    conditions reach the Parquet reader."""
    start_d, end_d = check_period(start, end)
    scoped = within_period(lines, start_d, end_d)
    return scoped if account_id is None else scoped.where(F.col("account_id") == account_id)
