"""Parameters shared by the cost jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.dates import check_period
from skyfold.operators.lines import report_lines, within_period
from skyfold.operators.pivots import period_months
from skyfold.session import job_dir
from skyfold.sinks.reports import stage, write_partitioned
from skyfold.sources.tables import SCHEMAS, read_table

# Default report period: the second half of 2025, end exclusive.
START = dt.date(2025, 7, 1)
END = dt.date(2026, 1, 1)

#: The most lines in one file of the curated line table, about.
FILE_LINES = 500_000

# The curated line table: every delivered column plus the UTC usage date,
# partitioned by usage month.
CURATED_SCHEMA = T.StructType(
    list(SCHEMAS["cost_lines"].fields)
    + [T.StructField("usage_date", T.DateType()), T.StructField("usage_month", T.StringType())])


def read_curated_lines(spark: SparkSession, path: str) -> DataFrame:
    """The curated lines, without the marks that :func:`write_curated_lines` leaves."""
    marked = T.StructType([*CURATED_SCHEMA.fields, T.StructField("month_mark", T.BooleanType())])
    return spark.read.schema(marked).parquet(path).where(F.col("month_mark").isNull()).drop("month_mark")


def write_curated_lines(lines: DataFrame, path: str, months: list[str]) -> None:
    """Write lines by usage month, replacing the months they hold and ``months``.

    Each of ``months`` also gets one row that only marks it, so a month that has
    lost its last line is replaced like any other. Lines are written as they are
    spread; :func:`newest_by_month` gathers them so that a month has few files.
    """
    marks = lines.sparkSession.createDataFrame([(m, True) for m in months], "usage_month string, month_mark boolean")
    write_partitioned(lines.unionByName(marks, allowMissingColumns=True), path, ("usage_month",))


def newest_by_month(lines: DataFrame, gone: DataFrame, later: DataFrame | None = None) -> DataFrame:
    """The newest version of every line in each usage month, gathered by month.

    ``gone`` (``line_id``, ``usage_month``) names lines that are no longer in a
    month; lines of ``later`` are current whatever the others hold. Whole lines
    are wide, so they are shuffled once: to the task that picks the versions of
    its part of a month and also writes them.
    """
    rows = lines if later is None else lines.unionByName(later)
    parts, first, many = 0, {}, {}
    for month, n in rows.where("usage_month is not null").groupBy("usage_month").count().orderBy("usage_month").collect():
        first[month], many[month] = parts, -(-n // FILE_LINES)
        parts += many[month]
    if not parts:
        return lines

    def of_month(numbers: dict[str, int]) -> Column:
        return F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))[F.col("usage_month")]

    turns = [lines.withColumn("_turn", F.lit(0)), gone.withColumn("_turn", F.lit(1))]
    turns += [] if later is None else [later.withColumn("_turn", F.lit(2))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), turns)
    part = F.coalesce(of_month(first) + F.pmod(F.xxhash64("line_id"), of_month(many)), F.lit(0)).cast("int")
    latest_first = Window.partitionBy("_part", "usage_month", "line_id").orderBy(F.col("_turn").desc(), F.col("billed_at").desc())
    return (rows.withColumn("_part", part).repartitionById(parts, F.col("_part"))
            .withColumn("_version", F.row_number().over(latest_first))
            .where("_version = 1 and _turn <> 1").select(lines.columns))


def period_lines(spark: SparkSession, tables_dir: str, start=START, end=END,
                 curated_dir: str | None = None) -> tuple[DataFrame, dt.date, dt.date]:
    """Current cost lines of the period with their usage month.

    From the raw export (``tables_dir``) the current versions are chosen with
    one shuffle on ``line_id``. With ``curated_dir`` (written by the curation
    job) the period selects month folders and Parquet row groups instead, and
    no shuffle is needed.
    """
    start_d, end_d = check_period(start, end)
    if curated_dir is None:
        return report_lines(read_table(spark, tables_dir, "cost_lines"), start_d, end_d), start_d, end_d
    curated = read_curated_lines(spark, curated_dir).where(F.col("usage_month").isin(period_months(start_d, end_d)))
    lines = within_period(curated, start_d, end_d).withColumnRenamed("usage_month", "month")
    return lines, start_d, end_d


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a small aggregate once under the shared folder and read it back.

    Jobs that use one aggregate several ways (a ranking joined back to its
    cells, a grid of months and categories) then compute the line
    deduplication and its shuffle exactly once, whatever the optimizer can
    reuse.
    """
    return stage(df, f"{job_dir(spark, 'staged', fresh=True)}/{name}")
