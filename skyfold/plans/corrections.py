"""Reports after a later delivery of restated billing lines: from the curated
line table that took it in, and as corrections of reports already published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.money import SUM_TYPE, money_sum
from skyfold.operators import costs
from skyfold.plans.common import END, START, period_lines, staged, write_curated_lines
from skyfold.plans.cost_data import LINE_COLUMNS, curate_lines, update_curated_lines
from skyfold.session import job_dir
from skyfold.sinks.reports import ORGANIZATION, ReportVersion, published_version
from skyfold.sources.tables import read_table

DELIVERIES = ("cost_lines", "cost_restatements")

#: What a report needs of every line besides its amounts.
REPORT_KEYS = ("line_id", "account_id", "service", "usage_start", "billed_at")


def curate_deliveries(spark: SparkSession, tables_dir: str, curated_dir: str, deliveries=DELIVERIES,
                      columns: Sequence[str] = LINE_COLUMNS) -> None:
    """Write the first delivery's current lines by usage month, then merge the
    others into them, in order.

    A table that serves one report needs only that report's ``columns``: tags and
    resource ids are most of a line, and every write shuffles the lines it holds.
    """
    first, *later = (read_table(spark, tables_dir, name) for name in deliveries)
    write_curated_lines(curate_lines(first.select(*columns)), curated_dir, [])
    for delivery in later:
        update_curated_lines(spark, curated_dir, delivery, columns)


def curated_period_reports(spark: SparkSession, tables_dir: str, start=START, end=END,
                           curated_dir: str | None = None) -> DataFrame:
    """Monthly cost, usage and refund per service for the whole organization and
    for every account, after all deliveries.

    The deliveries go into a curated table; the reports read only its months of
    the period, already free of earlier versions. Lines are summed once, per
    account; the organization's figures are sums of those.
    """
    if curated_dir is None:
        curated_dir = job_dir(spark, "curated_period_reports", fresh=True)
        curate_deliveries(spark, tables_dir, curated_dir, columns=(*REPORT_KEYS, *costs.COST_MEASURES))
    lines, _, _ = period_lines(spark, tables_dir, start, end, curated_dir)
    cells = staged(spark, costs.monthly_service_cost(lines, by=("account_id",)), "account_cells")
    organization = costs.monthly_service_cost(cells).withColumn("scope", F.lit(ORGANIZATION))
    reports = cells.withColumnRenamed("account_id", "scope").unionByName(organization)
    return costs.with_refund(reports).select("scope", "month", "service", *costs.COST_MEASURES, "refund")


FIGURES = T.StructType([T.StructField("account_id", T.StringType()), T.StructField("month", T.StringType()),
                        T.StructField("service", T.StringType()), T.StructField("cost", SUM_TYPE)])


def publish_account_figures(spark: SparkSession, root: str, curated_dir: str, start=START, end=END) -> DataFrame:
    """Publish every account's monthly unblended cost per service, from the
    curated lines, in place of the reports before."""
    lines, start_d, end_d = period_lines(spark, "", start, end, curated_dir)
    report = ReportVersion(spark, root, start_d, end_d)
    report.write({"figures": costs.cost_cells(lines, "unblended_cost", by=("account_id",))}, F.col("account_id"))
    report.publish()
    return report.read("figures", FIGURES).select(FIGURES.names)


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures that only one of two reports has, or whose cost differs.

    Both sides are stacked and summed per figure instead of joined, so a null
    service needs no special care and nothing is sorted.
    """
    no = F.lit(None).cast(SUM_TYPE)
    both = old.withColumn("new_cost", no).withColumnRenamed("cost", "old_cost").unionByName(
        new.withColumn("old_cost", no).withColumnRenamed("cost", "new_cost"))
    paired = both.groupBy("account_id", "month", "service").agg(F.max("old_cost").alias("old_cost"), F.max("new_cost").alias("new_cost"))
    status = F.when(F.col("old_cost").isNull(), "added").when(F.col("new_cost").isNull(), "withdrawn").otherwise("changed")
    return paired.where(~F.col("old_cost").eqNullSafe(F.col("new_cost"))).withColumn("status", status)


def report_corrections(spark: SparkSession, tables_dir: str, start=START, end=END, output_dir: str | None = None) -> DataFrame:
    """Publish the account reports of the first delivery, publish them anew after
    the later ones, and list every figure that changed.

    Published reports are replaced as a whole: accounts and months left without
    lines are gone, and a run that fails leaves the earlier reports in place.
    """
    work = job_dir(spark, "report_corrections", fresh=True)
    root = output_dir or f"{work}/reports"
    columns = (*REPORT_KEYS, "unblended_cost")
    curate_deliveries(spark, tables_dir, f"{work}/lines", DELIVERIES[:1], columns)
    old = publish_account_figures(spark, root, f"{work}/lines", start, end)
    for name in DELIVERIES[1:]:
        update_curated_lines(spark, f"{work}/lines", read_table(spark, tables_dir, name), columns)
    new = publish_account_figures(spark, root, f"{work}/lines", start, end)
    return changed_figures(old, new)


_CURRENT_SQL = """
WITH deliveries AS (
    SELECT *, 0 AS delivery FROM cost_lines UNION ALL BY NAME SELECT *, 1 AS delivery FROM cost_restatements
),
versions AS (
    SELECT account_id, service, unblended_cost, amortized_cost, usage_quantity, delivery,
           CAST(timezone('UTC', usage_start) AS DATE) AS day,
           row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC, delivery DESC) AS newest,
           row_number() OVER (PARTITION BY line_id, delivery ORDER BY billed_at DESC) AS newest_of_delivery
    FROM deliveries
),
kept AS (
    SELECT *, strftime(day, '%Y-%m') AS month FROM versions WHERE day >= DATE '2025-07-01' AND day < DATE '2026-01-01'
)"""

CURATED_PERIOD_REPORTS_SQL = _CURRENT_SQL + """,
cells AS (
    SELECT CASE WHEN GROUPING(account_id) = 1 THEN 'organization_summary' ELSE account_id END AS scope, month, service,
           COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS amortized_cost,
           COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS unblended_cost,
           COALESCE(SUM(usage_quantity), 0)::DECIMAL(38,10) AS usage_quantity
    FROM kept WHERE newest = 1 GROUP BY GROUPING SETS ((account_id, month, service), (month, service))
)
SELECT *, CASE WHEN amortized_cost < 0 THEN -amortized_cost ELSE 0 END::DECIMAL(38,10) AS refund FROM cells"""

REPORT_CORRECTIONS_SQL = _CURRENT_SQL + """,
figures AS (
    SELECT account_id, month, service,
           SUM(unblended_cost) FILTER (WHERE delivery = 0 AND newest_of_delivery = 1)::DECIMAL(38,10) AS old_cost,
           SUM(unblended_cost) FILTER (WHERE newest = 1)::DECIMAL(38,10) AS new_cost
    FROM kept GROUP BY ALL
)
SELECT *, CASE WHEN old_cost IS NULL THEN 'added' WHEN new_cost IS NULL THEN 'withdrawn' ELSE 'changed' END AS status
FROM figures WHERE old_cost IS DISTINCT FROM new_cost"""
