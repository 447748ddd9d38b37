"""Date and period expressions.

Report periods are half-open ``[start, end)`` and usage is bucketed by the UTC
calendar day of ``usage_start``. The helpers here never depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_key(date: Column | str) -> Column:
    """``YYYY-MM`` of a date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "yyyy-MM")


def parse_day(value: str | dt.date) -> dt.date:
    """Parse a report date leniently: non-ASCII characters are dropped, then
    ``YYYY-M-D`` is read (``2024-1-5`` is accepted). Raises ``ValueError``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = re.sub(r"[^\x00-\x7f]", "", str(value)).strip()
    match = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
    if not match:
        raise ValueError(f"not a date: {value!r}")
    return dt.date(*map(int, match.groups()))


def check_period(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validate a report period; reject a bad date or ``start >= end``."""
    start_d, end_d = parse_day(start), parse_day(end)
    if start_d >= end_d:
        raise ValueError(f"start {start_d} is not before end {end_d}")
    return start_d, end_d


def whole_months(start: dt.date, end: dt.date) -> int:
    """Whole calendar months from ``start`` to ``end`` (as relativedelta counts)."""
    months = (end.year - start.year) * 12 + end.month - start.month
    if end.day < start.day:
        months -= 1
    return months


def calendar_months(start: dt.date, end: dt.date) -> int:
    """Months used as the divisor of the report average: ``12*dyear + dmonth``,
    replaced by 1 when 0. 1 January to 31 December counts 11."""
    months = (end.year - start.year) * 12 + end.month - start.month
    return months if months != 0 else 1


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC day starts, as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def display_end(end: Column) -> Column:
    """Title end date: an end on the 1st of a month moves back one day."""
    return F.when(F.dayofmonth(end) == 1, F.date_sub(end, 1)).otherwise(end)


def normalize_dates(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse a text date leniently into ``out`` (default ``{column}_date``) and
    ``{out}_valid``. Non-ASCII characters are deleted first (so a date written
    with en dashes fails), then ``yyyy-M-d`` is read; impossible dates are null."""
    out = out or f"{column}_date"
    cleaned = F.trim(F.regexp_replace(F.col(column), r"[^\x00-\x7F]", ""))
    parsed = F.when(cleaned.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(cleaned, "yyyy-M-d"))
    return df.withColumn(out, parsed).withColumn(f"{out}_valid", F.col(out).isNotNull())


def month_labels(df: DataFrame, date_column: str) -> DataFrame:
    """Add the three month labels the reports print: ``2025-11``,
    ``November 2025`` and ``Nov 2025``."""
    c = F.col(date_column)
    return (df.withColumn("month", F.date_format(c, "yyyy-MM"))
              .withColumn("long_label", F.date_format(c, "MMMM yyyy"))
              .withColumn("short_label", F.date_format(c, "MMM yyyy")))


def report_locations(periods: DataFrame, start: str = "period_start", end: str = "period_end") -> DataFrame:
    """Title end date, ``YYYY/MM`` output directory and file-name parts of each
    period. The directory comes from the display end; the file name keeps the
    original end."""
    s, e = F.col(start), F.col(end)
    shown = display_end(e)
    return (periods
            .withColumn("display_end", shown)
            .withColumn("directory", F.date_format(shown, "yyyy/MM"))
            .withColumn("file_period", F.concat_ws("_to_", F.date_format(s, "yyyy-MM-dd"),
                                                   F.date_format(e, "yyyy-MM-dd")))
            .withColumn("range_suffix", F.concat(F.lit("_"), F.date_format(s, "yyyyMM"), F.lit("_to_"),
                                                 F.date_format(e, "yyyyMM"))))


def validate_periods(periods: DataFrame, start_text: str, end_text: str, as_of: str) -> DataFrame:
    """Check text periods as the report command line does.

    A missing start defaults to six months before ``as_of`` and a missing end to
    ``as_of``. Dates are parsed leniently (:func:`normalize_dates`). A period is
    rejected when a date is invalid or start is not before end, and warned about
    (but kept) when it spans more than 12 whole months. Unlike the original
    command line, the order of the dates is checked for every report.
    """
    df = normalize_dates(periods, start_text, "start_date")
    df = normalize_dates(df, end_text, "end_date")
    as_of_c = F.col(as_of)
    start_c = F.when(F.col(start_text).isNull(), F.add_months(as_of_c, -6)).otherwise(F.col("start_date"))
    end_c = F.when(F.col(end_text).isNull(), as_of_c).otherwise(F.col("end_date"))
    df = df.withColumn("start_date", start_c).withColumn("end_date", end_c).drop("start_date_valid", "end_date_valid")
    months = (F.lit(12) * (F.year("end_date") - F.year("start_date")) + F.month("end_date") - F.month("start_date")
              - F.when(F.dayofmonth("end_date") < F.dayofmonth("start_date"), 1).otherwise(0))
    error = (F.when(F.col("start_date").isNull(), F.lit("invalid start date"))
              .when(F.col("end_date").isNull(), F.lit("invalid end date"))
              .when(F.col("start_date") >= F.col("end_date"), F.lit("start date must be before end date")))
    return (df.withColumn("error", error)
              .withColumn("valid", F.col("error").isNull())
              .withColumn("whole_months", F.when(F.col("error").isNull(), months))
              .withColumn("warn_long", F.coalesce(F.add_months("start_date", 13) <= F.col("end_date"), F.lit(False))
                          & F.col("error").isNull()))


MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
