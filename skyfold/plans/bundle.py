"""The report bundle: every sheet of the organization, per-account and
cross-account reports of one period, written as named tables.

The period's lines are deduplicated and aggregated once to the account,
month, service and currency grain; that table is written as the raw-data
sheet and every other sheet is derived from the written copy, so the scan
and its shuffle run once however many sheets there are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.money import money_sum
from skyfold.operators import costs, ranking
from skyfold.operators.pivots import service_month_pivot
from skyfold.plans.common import END, START, period_lines
from skyfold.plans.cost_reports import organization_report
from skyfold.session import job_dir
from skyfold.sinks.reports import ReportVersion
from skyfold.sources.accounts import BARE, attach_account_names
from skyfold.sources.tables import read_table

MEASURES = ("amortized_cost", "unblended_cost", "usage_quantity")


def kpi_sheet(kpis: DataFrame, ids: tuple[str, ...] = ()) -> DataFrame:
    """Summary figures as ``(Metric, Value)`` rows."""
    metrics = [c for c in kpis.columns if c not in ids]
    as_text = kpis.select(*ids, *[F.col(c).cast("string").alias(c) for c in metrics])
    return as_text.unpivot(list(ids), metrics, "Metric", "Value")


def report_sheets(base: DataFrame, accounts: DataFrame, start, end, n: int = 9, fold_n: int = 8,
                  k: int = 5) -> dict[str, DataFrame]:
    """All sheets derived from the account-grain monthly table ``base``."""
    org_cells = base.groupBy("month", "service").agg(*[money_sum(m).alias(m) for m in MEASURES])
    details = organization_report(org_cells, start, end)
    account_cells = base.groupBy("account_id", "month", "service").agg(*[money_sum(m).alias(m) for m in MEASURES])
    account_rows = attach_account_names(costs.with_refund(costs.with_month_bounds(account_cells, start, end)), accounts)
    unblended = base.select("month", "service", "account_id", "unit", F.col("unblended_cost").alias("cost"))
    folded = ranking.fold_services(unblended, n=fold_n, keep_refunds=True)
    chart = ranking.top_services_with_others(costs.cost_cells(org_cells, "amortized_cost"), n)
    return {
        "service_details": details,
        "service_summary": costs.service_summary_with_total(org_cells),
        "monthly_breakdown": service_month_pivot(details, start, end),
        "chart_series": chart.select("month", "category", "cost"),
        "account_services": account_rows,
        "account_summary": kpi_sheet(costs.account_kpis(base), ("account_id",)),
        "monthly_by_account": attach_account_names(folded, accounts, fallback=BARE),
        "top_services": ranking.shares_of_top(ranking.top_labels(folded, k)),
        "portfolio_summary": kpi_sheet(costs.portfolio_kpis(folded)),
    }


def report_bundle_export(spark: SparkSession, tables_dir: str, start=START, end=END, fmt: str = "parquet",
                         output_dir: str | None = None,
        curated_dir: str | None = None) -> DataFrame:
    """Write every report sheet of the period as a named table of one bundle
    and return the bundle's index: sheet name, rows written and location."""
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    base = (lines.groupBy("account_id", "month", "service", F.col("currency").alias("unit"))
                 .agg(*[money_sum(m).alias(m) for m in MEASURES]))
    root = output_dir or job_dir(spark, "report_bundle_export", source=tables_dir)
    report = ReportVersion(spark, root, start_d, end_d, fmt=fmt)
    report.write({"raw_data": base}, "bundle")
    written = report.read("raw_data", base.schema).select(*base.columns)
    sheets = report_sheets(written, read_table(spark, tables_dir, "accounts"), start_d, end_d)
    report.write(sheets, "bundle")
    report.publish()
    schemas = {"raw_data": base.schema} | {sheet: table.schema for sheet, table in sheets.items()}

    def written_rows(item: tuple[str, T.StructType]) -> tuple[str, int, str]:
        sheet, schema = item
        return sheet, report.read(sheet, schema).count(), f"{report.path}/{sheet}"

    with ThreadPoolExecutor(max_workers=4) as pool:
        index = list(pool.map(written_rows, schemas.items()))
    schema = T.StructType([T.StructField("sheet", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("path", T.StringType())])
    return spark.createDataFrame(index, schema)
