"""Audits of the billing export: delivery quality, as-of snapshots, tag
allocation and approximate resource counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.money import zero, minus, money_sum
from skyfold.operators.lines import with_usage_month, within_period

LATE_AFTER = dt.timedelta(hours=48)


def export_quality(lines: DataFrame, late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Per usage month: rows, distinct lines, repeated deliveries, restated
    lines, late arrivals and null counts, over all raw rows.

    Rows equal in ``(line_id, billed_at)`` are identical copies, so counting
    is done in three aggregation steps: per version, per line, per month. The
    rows are clustered on ``line_id`` once; both keyed steps then run inside
    that partitioning, so the export crosses the network a single time.
    """
    late_micros = int(late_after.total_seconds() * 1_000_000)
    rows = with_usage_month(lines).select(
        "month", "line_id", "billed_at",
        (F.unix_micros("billed_at") - F.unix_micros("usage_end") > F.lit(late_micros)).cast("long").alias("late"),
        F.col("service").isNull().cast("long").alias("null_service"),
        F.col("amortized_cost").isNull().cast("long").alias("null_amortized"),
        F.col("usage_quantity").isNull().cast("long").alias("null_quantity"))
    flags = ["late", "null_service", "null_amortized", "null_quantity"]
    versions = (rows.repartition("line_id").groupBy("month", "line_id", "billed_at")
                    .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f).alias(f) for f in flags]))
    per_line = (versions.groupBy("month", "line_id")
                        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"),
                             *[F.sum(f).alias(f) for f in flags]))
    return (per_line.groupBy("month")
                    .agg(F.sum("rows").alias("rows"),
                         F.count(F.lit(1)).alias("lines"),
                         (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
                         F.count_if(F.col("versions") > 1).alias("restated_lines"),
                         F.sum("late").alias("late_rows"),
                         *[F.sum(f).alias(f) for f in flags[1:]])
                    .select("month", *[F.col(c).cast("long").alias(c) for c in
                                       ["rows", "lines", "repeated_rows", "restated_lines", "late_rows",
                                        "null_service", "null_amortized", "null_quantity"]]))


def as_of_snapshot(lines: DataFrame, as_of: dt.datetime, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly service cost as the export stood at ``as_of`` beside the final
    figures.

    One shuffle on ``line_id`` serves both views: the final version is the
    latest row overall, the as-of version the latest row billed at or before
    ``as_of``. Each version then counts in its own usage cell.
    """
    known = F.col("billed_at") <= F.lit(as_of)
    by_line = Window.partitionBy("line_id")
    final_first = by_line.orderBy(F.col("billed_at").desc())
    known_first = by_line.orderBy(known.desc(), F.col("billed_at").desc())
    ranked = (lines.withColumn("_final", F.row_number().over(final_first) == 1)
                   .withColumn("_known", (F.row_number().over(known_first) == 1) & known)
                   .where(F.col("_final") | F.col("_known")))
    cells = with_usage_month(within_period(ranked, start, end))
    def cond(flag: str, c: str) -> Column:
        return F.when(F.col(flag), F.col(c)).otherwise(zero())

    out = (cells.groupBy("month", "service")
                .agg(money_sum(cond("_known", "amortized_cost")).alias("amortized_cost"),
                     money_sum(cond("_known", "unblended_cost")).alias("unblended_cost"),
                     money_sum(cond("_final", "unblended_cost")).alias("final_unblended")))
    return out.withColumn("change", minus("final_unblended", "unblended_cost"))


def project_of(tags: Column, key: str = "project") -> Column:
    """Value of the first tag whose key equals ``key`` after trimming spaces and
    ignoring case; null when there is none."""
    matching = F.filter(tags, lambda t: F.lower(F.trim(t["key"])) == F.lit(key.lower()))
    return F.get(matching, 0)["value"]


def cost_by_tag(lines: DataFrame, key: str = "project") -> DataFrame:
    """Monthly unblended cost and line count per value of a tag."""
    tagged = with_usage_month(lines).withColumn(key, project_of(F.col("tags"), key))
    return (tagged.groupBy("month", key)
                  .agg(money_sum("unblended_cost").alias("cost"), F.count(F.lit(1)).alias("lines")))


def approx_distinct_resources(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct resources per month and service.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps 95 %
    of the estimates within 2 %, with 16 k registers per group. Sketches are
    merged map-side, so a hot service costs no more than a cold one.
    """
    return (with_usage_month(lines)
            .groupBy("month", "service")
            .agg(F.approx_count_distinct("resource_id", rsd).alias("resources")))
