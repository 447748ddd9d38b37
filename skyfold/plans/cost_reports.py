"""Organization cost report jobs: the monthly chart series, the service
summary, the KPIs and the partitioned organization and account reports."""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.dates import month_labels, utc_date
from skyfold.functions.money import SUM_TYPE, kpi_label, money_sum, refund_label, whole_dollar_label
from skyfold.operators import costs, ranking
from skyfold.operators.pivots import month_category_pivot as category_pivot
from skyfold.operators.pivots import service_month_pivot
from skyfold.plans.common import END, START, period_lines, staged
from skyfold.plans.sql_common import AMORTIZED_CELLS_SQL, CURRENT_PERIOD_LINES_SQL, ORG_CELLS_SQL, TOP_NINE_SQL
from skyfold.session import job_dir
from skyfold.sinks.reports import ORGANIZATION, PARTITIONS, ReportVersion
from skyfold.sources.accounts import attach_account_names
from skyfold.sources.tables import read_table


def _amortized_cells(spark, tables_dir, start, end, curated_dir=None):
    lines, _, _ = period_lines(spark, tables_dir, start, end, curated_dir)
    return costs.cost_cells(lines, "amortized_cost")


def _chart_series(spark, tables_dir, start, end, n, curated_dir=None):
    """Top-``n`` chart series, written once: rankings and grids reuse it."""
    series = ranking.top_services_with_others(_amortized_cells(spark, tables_dir, start, end, curated_dir), n)
    return staged(spark, series, "chart_series")


def monthly_charges(spark: SparkSession, tables_dir: str, start=START, end=END,
                    curated_dir: str | None = None) -> DataFrame:
    """Non-negative amortized cost per month and service (the charge side of
    the stacked monthly chart)."""
    return costs.monthly_charges(_amortized_cells(spark, tables_dir, start, end, curated_dir))


def monthly_refunds(spark: SparkSession, tables_dir: str, start=START, end=END,
                    curated_dir: str | None = None) -> DataFrame:
    """All negative month-service cells summed per month as one series."""
    return costs.monthly_refunds(_amortized_cells(spark, tables_dir, start, end, curated_dir))


def split_charges_refunds(spark: SparkSession, tables_dir: str, start=START, end=END,
                          curated_dir: str | None = None) -> DataFrame:
    """Every month-service cell labelled charge or refund by its summed sign."""
    return costs.split_charges_refunds(_amortized_cells(spark, tables_dir, start, end, curated_dir))


def monthly_net_totals(spark: SparkSession, tables_dir: str, start=START, end=END,
                       curated_dir: str | None = None) -> DataFrame:
    """Charges, refunds and net per month, without months holding only refunds."""
    return costs.monthly_net_totals(_amortized_cells(spark, tables_dir, start, end, curated_dir))


def align_monthly_refunds(spark: SparkSession, tables_dir: str, start=START, end=END,
                          curated_dir: str | None = None) -> DataFrame:
    """Charges, refunds and net per month, keeping months holding only refunds."""
    return costs.monthly_net_totals(_amortized_cells(spark, tables_dir, start, end, curated_dir), keep_refund_only=True)


def _org_cells(spark, tables_dir, start, end, curated_dir=None):
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    return costs.monthly_service_cost(lines), start_d, end_d


def service_summary_with_total(spark: SparkSession, tables_dir: str, start=START, end=END,
                               curated_dir: str | None = None) -> DataFrame:
    """Service summary sheet with its TOTAL row last."""
    cells, _, _ = _org_cells(spark, tables_dir, start, end, curated_dir)
    return costs.service_summary_with_total(cells)


def cost_kpis(spark: SparkSession, tables_dir: str, start=START, end=END,
              curated_dir: str | None = None) -> DataFrame:
    """Total net amortized cost, average per calendar month, distinct services."""
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    return costs.cost_kpis(lines, start_d, end_d)


def account_kpis(spark: SparkSession, tables_dir: str, start=START, end=END,
                 curated_dir: str | None = None) -> DataFrame:
    """Per account: total unblended cost, average over months with data,
    distinct services."""
    lines, _, _ = period_lines(spark, tables_dir, start, end, curated_dir)
    return costs.account_kpis(lines)


def top_services_with_others(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 9,
                             curated_dir: str | None = None) -> DataFrame:
    """Monthly charges of the top ``n`` services, the rest as Others."""
    return _chart_series(spark, tables_dir, start, end, n, curated_dir).select("month", "category", "cost")


def rank_categories(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 9,
                    curated_dir: str | None = None) -> DataFrame:
    """Chart categories by total charges, Others last."""
    series = _chart_series(spark, tables_dir, start, end, n, curated_dir)
    return ranking.rank_categories(series).select("category", "total", "rank")


def stacked_offsets(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 9,
                    curated_dir: str | None = None) -> DataFrame:
    """Stacking positions of the monthly chart: cost below each category and
    the label midpoint, for every month and category."""
    series = _chart_series(spark, tables_dir, start, end, n, curated_dir)
    ranked = staged(spark, ranking.rank_categories(series), "categories")
    return costs.stacked_offsets(series.select("month", "category", "cost"), ranked).drop("rank")


def month_category_pivot(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 9,
                         curated_dir: str | None = None) -> DataFrame:
    """Chart table: one row per month, one column per category in ranked
    order (top ``n`` services then Others), gaps 0.

    The category names become column headings, so they (at most ``n + 1``)
    are fetched to the driver; everything else stays distributed.
    """
    series = _chart_series(spark, tables_dir, start, end, n, curated_dir)
    ranked = ranking.rank_categories(series)
    return category_pivot(series, ranked)


def currency_labels(spark: SparkSession, tables_dir: str, start=START, end=END,
                    curated_dir: str | None = None) -> DataFrame:
    """Dollar labels of each service's amortized total as the reports print them."""
    lines, _, _ = period_lines(spark, tables_dir, start, end, curated_dir)
    totals = lines.groupBy("service").agg(money_sum("amortized_cost").alias("total"))
    amount = F.bround(F.col("total"), 2).cast(T.DecimalType(38, 2))
    return totals.select("service", amount.alias("amount"),
                         kpi_label(amount).alias("kpi_label"),
                         refund_label(amount).alias("refund_label"),
                         whole_dollar_label(F.col("total")).alias("whole_label"))


def month_labels_of_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three month labels for every usage month in the export."""
    lines = read_table(spark, tables_dir, "cost_lines")
    months = lines.select(F.trunc(utc_date("usage_start"), "month").alias("month_start")).distinct()
    return month_labels(months, "month_start")


ORG_ROWS_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()), T.StructField("service", T.StringType()),
    T.StructField("amortized_cost", SUM_TYPE), T.StructField("unblended_cost", SUM_TYPE),
    T.StructField("usage_quantity", SUM_TYPE), T.StructField("refund", SUM_TYPE),
])
ACCOUNT_ROWS_SCHEMA = T.StructType(
    [T.StructField("account_id", T.StringType()), T.StructField("account_name", T.StringType())]
    + list(ORG_ROWS_SCHEMA.fields))
ORG_COLUMNS = [f.name for f in ORG_ROWS_SCHEMA.fields]
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_ROWS_SCHEMA.fields]


def organization_report(cells: DataFrame, start, end) -> DataFrame:
    """Organization detail rows: month bounds clipped to the period and the
    refund tested per summed cell."""
    return costs.with_refund(costs.with_month_bounds(cells, start, end)).select(*ORG_COLUMNS)


def org_cost_report(spark: SparkSession, tables_dir: str, start=START, end=END, fmt: str = "parquet",
                    output_dir: str | None = None,
        curated_dir: str | None = None) -> DataFrame:
    """Organization cost report for a period.

    Rejects a bad period, writes the detail rows, the service summary (with
    TOTAL) and the service-by-month breakdown under
    ``organization_summary/YYYY/MM`` of the period, replacing the report of an
    earlier run as a whole, and returns the detail rows read back.

    The detail table is written first and the other sheets are derived from
    the written copy, so the line scan and its shuffle run once.
    """
    cells, start_d, end_d = _org_cells(spark, tables_dir, start, end, curated_dir)
    root = output_dir or job_dir(spark, "org_cost_report", source=tables_dir)
    report = ReportVersion(spark, root, start_d, end_d, fmt=fmt)
    report.write({"details": organization_report(cells, start_d, end_d)}, ORGANIZATION)
    details = report.read("details", ORG_ROWS_SCHEMA)
    report.write({"summary": costs.service_summary_with_total(details),
                  "breakdown": service_month_pivot(details, start_d, end_d)}, ORGANIZATION)
    report.publish()
    return details.select(*ORG_COLUMNS)


def account_cost_reports(spark: SparkSession, tables_dir: str, start=START, end=END, fmt: str = "parquet",
                         output_dir: str | None = None,
        curated_dir: str | None = None) -> DataFrame:
    """Per-account cost reports for every account in one pass.

    The account id is part of every grouping key, and the write is
    partitioned by it, so each account with lines gets its own report folder
    (``{account_id}/YYYY/MM``) from a single job; a rerun replaces the reports
    of all accounts, those left without lines included.
    """
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    cells = costs.monthly_service_cost(lines, by=("account_id",))
    rows = attach_account_names(costs.with_refund(costs.with_month_bounds(cells, start_d, end_d)),
                                read_table(spark, tables_dir, "accounts"))
    root = output_dir or job_dir(spark, "account_cost_reports", source=tables_dir)
    report = ReportVersion(spark, root, start_d, end_d, fmt=fmt)
    report.write({"details": rows.select(*ACCOUNT_COLUMNS)}, F.col("account_id"))
    report.publish()
    return report.read("details", ACCOUNT_ROWS_SCHEMA).select(*ACCOUNT_COLUMNS)


def single_account_report(spark: SparkSession, tables_dir: str, start=START, end=END,
                          account_name: str = "core-platform-prod", fmt: str = "parquet",
                          output_dir: str | None = None, curated_dir: str | None = None) -> DataFrame:
    """Cost report of the account with exactly this name, or of each that has it.

    Writes the monthly rows and the account's own figures (total unblended cost,
    its average over the months with data, number of services) under
    ``{account_id}/YYYY/MM``, and returns the rows read back.
    """
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    chosen = read_table(spark, tables_dir, "accounts").where(F.col("account_name") == account_name).select("account_id")
    cells = costs.monthly_service_cost(lines.join(chosen, "account_id", "left_semi"), by=("account_id",))
    root = output_dir or job_dir(spark, f"single_account_report/{sha1(account_name.encode()).hexdigest()}", source=tables_dir)
    report = ReportVersion(spark, root, start_d, end_d, fmt=fmt)
    rows = costs.with_refund(cells)
    report.write({"details": rows}, F.col("account_id"))
    details = report.read("details", rows.schema).select(*rows.columns)
    report.write({"figures": costs.account_kpis(details)}, F.col("account_id"))
    report.publish()
    return details


WRITTEN_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("service", T.StringType()),
    T.StructField("amortized_cost", SUM_TYPE), T.StructField("unblended_cost", SUM_TYPE),
    T.StructField("usage_quantity", SUM_TYPE)])


def write_partitioned_report(spark: SparkSession, tables_dir: str, start=START, end=END, fmt: str = "parquet",
                             output_dir: str | None = None,
        curated_dir: str | None = None) -> DataFrame:
    """Write the organization monthly service table partitioned by scope,
    year, month and period, replacing this period's earlier report, and read
    it back with a declared schema."""
    cells, start_d, end_d = _org_cells(spark, tables_dir, start, end, curated_dir)
    root = output_dir or job_dir(spark, "write_partitioned_report", source=tables_dir)
    report = ReportVersion(spark, root, start_d, end_d, fmt=fmt)
    report.write({"monthly": cells.select(*[f.name for f in WRITTEN_SCHEMA.fields])}, ORGANIZATION)
    report.publish()
    return report.read("monthly", WRITTEN_SCHEMA).select(*PARTITIONS, *[f.name for f in WRITTEN_SCHEMA.fields])


MONTHLY_CHARGES_SQL = "WITH " + AMORTIZED_CELLS_SQL + """
SELECT month, service, cost AS charges FROM cells WHERE cost >= 0"""

MONTHLY_REFUNDS_SQL = "WITH " + AMORTIZED_CELLS_SQL + """
SELECT month, 'Refunds/Credits' AS category, SUM(cost)::DECIMAL(38,10) AS refunds
FROM cells WHERE cost < 0 GROUP BY month"""

SPLIT_CHARGES_REFUNDS_SQL = "WITH " + AMORTIZED_CELLS_SQL + """
SELECT month, service, cost, CASE WHEN cost >= 0 THEN 'charge' ELSE 'refund' END AS kind FROM cells"""

MONTHLY_NET_TOTALS_SQL = "WITH " + AMORTIZED_CELLS_SQL + """
SELECT month,
       COALESCE(SUM(cost) FILTER (WHERE cost >= 0), 0)::DECIMAL(38,10) AS charges,
       COALESCE(SUM(cost) FILTER (WHERE cost < 0), 0)::DECIMAL(38,10) AS refunds,
       SUM(cost)::DECIMAL(38,10) AS net
FROM cells GROUP BY month HAVING COUNT(*) FILTER (WHERE cost >= 0) > 0"""

ALIGNED_MONTHLY_REFUNDS_SQL = "WITH " + AMORTIZED_CELLS_SQL + """
SELECT month,
       COALESCE(SUM(cost) FILTER (WHERE cost >= 0), 0)::DECIMAL(38,10) AS charges,
       COALESCE(SUM(cost) FILTER (WHERE cost < 0), 0)::DECIMAL(38,10) AS refunds,
       SUM(cost)::DECIMAL(38,10) AS net
FROM cells GROUP BY month"""

SERVICE_SUMMARY_WITH_TOTAL_SQL = "WITH " + ORG_CELLS_SQL + """,
services AS (
    SELECT service, SUM(amortized_cost)::DECIMAL(38,10) AS amortized_cost,
           SUM(CASE WHEN amortized_cost < 0 THEN -amortized_cost ELSE 0 END)::DECIMAL(38,10) AS refund,
           SUM(unblended_cost)::DECIMAL(38,10) AS unblended_cost
    FROM org_cells GROUP BY service
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY amortized_cost DESC, service ASC NULLS FIRST) AS INTEGER) AS rank,
           service, false AS is_total, amortized_cost, refund, unblended_cost
    FROM services
)
SELECT * FROM ranked
UNION ALL
SELECT CAST(COUNT(*) + 1 AS INTEGER), 'TOTAL', true, SUM(amortized_cost)::DECIMAL(38,10),
       SUM(refund)::DECIMAL(38,10), SUM(unblended_cost)::DECIMAL(38,10)
FROM ranked HAVING COUNT(*) > 0"""

COST_KPIS_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """
SELECT COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS total_cost, 6 AS months,
       CAST(COALESCE(SUM(amortized_cost), 0) AS DOUBLE) / 6 AS average_monthly_cost,
       (COUNT(DISTINCT service) + MAX(CASE WHEN service IS NULL THEN 1 ELSE 0 END))::BIGINT AS services
FROM period_lines"""

ACCOUNT_KPIS_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """
SELECT account_id, COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS total_cost,
       COUNT(DISTINCT month) AS months,
       CAST(COALESCE(SUM(unblended_cost), 0) AS DOUBLE) / COUNT(DISTINCT month) AS average_monthly_cost,
       (COUNT(DISTINCT service) + MAX(CASE WHEN service IS NULL THEN 1 ELSE 0 END))::BIGINT AS services
FROM period_lines GROUP BY account_id"""

ORG_COST_REPORT_SQL = "WITH " + ORG_CELLS_SQL + """
SELECT month,
       greatest(CAST(month || '-01' AS DATE), DATE '2025-07-01') AS start_date,
       least(CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS DATE), DATE '2026-01-01') AS end_date,
       service, amortized_cost, unblended_cost, usage_quantity,
       CASE WHEN amortized_cost < 0 THEN -amortized_cost ELSE 0 END::DECIMAL(38,10) AS refund
FROM org_cells"""

ACCOUNT_COST_REPORTS_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """,
cells AS (
    SELECT account_id, month, service,
           COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS amortized_cost,
           COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS unblended_cost,
           COALESCE(SUM(usage_quantity), 0)::DECIMAL(38,10) AS usage_quantity
    FROM period_lines GROUP BY 1, 2, 3
),
directory AS (SELECT DISTINCT account_id, account_name FROM accounts)
SELECT c.account_id, COALESCE(d.account_name, 'Account ' || c.account_id) AS account_name, month,
       greatest(CAST(month || '-01' AS DATE), DATE '2025-07-01') AS start_date,
       least(CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS DATE), DATE '2026-01-01') AS end_date,
       service, amortized_cost, unblended_cost, usage_quantity,
       CASE WHEN amortized_cost < 0 THEN -amortized_cost ELSE 0 END::DECIMAL(38,10) AS refund
FROM cells c LEFT JOIN directory d ON c.account_id = d.account_id"""

SINGLE_ACCOUNT_REPORT_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """,
cells AS (
    SELECT account_id, month, service,
           COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS amortized_cost,
           COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS unblended_cost,
           COALESCE(SUM(usage_quantity), 0)::DECIMAL(38,10) AS usage_quantity
    FROM period_lines WHERE account_id IN (SELECT account_id FROM accounts WHERE account_name = 'core-platform-prod') GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN amortized_cost < 0 THEN -amortized_cost ELSE 0 END::DECIMAL(38,10) AS refund FROM cells"""

WRITTEN_ORG_REPORT_SQL = "WITH " + ORG_CELLS_SQL + """
SELECT 'organization_summary' AS scope, '2025' AS year, '12' AS month_dir,
       '2025-07-01_to_2026-01-01' AS period, month, service, amortized_cost, unblended_cost, usage_quantity
FROM org_cells"""

TOP_SERVICES_WITH_OTHERS_SQL = "WITH " + TOP_NINE_SQL + """
SELECT month, category, cost FROM series"""

RANK_CATEGORIES_SQL = "WITH " + TOP_NINE_SQL + """
SELECT category, total, rank FROM categories"""

STACKED_OFFSETS_SQL = "WITH " + TOP_NINE_SQL + """,
months AS (SELECT DISTINCT month FROM series),
grid AS (
    SELECT m.month, c.category, c.rank, COALESCE(s.cost, 0)::DECIMAL(38,10) AS cost
    FROM months m CROSS JOIN categories c
    LEFT JOIN series s ON s.month = m.month AND s.category IS NOT DISTINCT FROM c.category
)
SELECT month, category, cost,
       COALESCE(SUM(cost) OVER (PARTITION BY month ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                0)::DECIMAL(38,10) AS bottom,
       (COALESCE(SUM(cost) OVER (PARTITION BY month ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 0) + cost / 2)::DECIMAL(38,10) AS middle,
       cost > 50 AS show_label
FROM grid"""

CURRENCY_LABELS_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """,
totals AS (SELECT service, COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS total FROM period_lines GROUP BY service)
SELECT service, round_even(total, 2)::DECIMAL(38,2) AS amount,
       '$' || format('{:,.2f}', round_even(total, 2)::DECIMAL(38,2)) AS kpi_label,
       '-$' || format('{:,.2f}', abs(round_even(total, 2)::DECIMAL(38,2))) AS refund_label,
       '$' || format('{:,}', trunc(total)::BIGINT) AS whole_label
FROM totals"""

MONTH_LABELS_SQL = """
SELECT DISTINCT date_trunc('month', CAST(timezone('UTC', usage_start) AS DATE))::DATE AS month_start,
       strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month,
       strftime(CAST(timezone('UTC', usage_start) AS DATE), '%B %Y') AS long_label,
       strftime(CAST(timezone('UTC', usage_start) AS DATE), '%b %Y') AS short_label
FROM cost_lines"""


def service_month_pivot_job(spark: SparkSession, tables_dir: str, start=START, end=END,
                            curated_dir: str | None = None) -> DataFrame:
    """The organization's service-by-month breakdown sheet: one column per
    month of the period headed ``YYYY-MM (Total Amortized Cost ($))``, months
    without cost left empty."""
    cells, start_d, end_d = _org_cells(spark, tables_dir, start, end, curated_dir)
    return service_month_pivot(cells, start_d, end_d)


def all_account_reports(spark: SparkSession, tables_dir: str, start=START, end=END, account_id: str | None = None,
                        n: int = 9, curated_dir: str | None = None) -> dict[str, DataFrame]:
    """Detail rows, chart series (each account's own top ``n`` plus Others)
    and KPIs for every account, or for one.

    One plan serves all accounts: the account id is part of every grouping,
    ranking and window key, so no job runs per account. With ``account_id``
    the filter reaches the line scan.
    """
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    if account_id is not None:
        lines = lines.where(F.col("account_id") == account_id)
    cells = staged(spark, costs.monthly_service_cost(lines, by=("account_id",)), "account_cells")
    details = attach_account_names(costs.with_refund(costs.with_month_bounds(cells, start_d, end_d)),
                                   read_table(spark, tables_dir, "accounts")).select(*ACCOUNT_COLUMNS)
    amortized = cells.select("account_id", "month", "service", F.col("amortized_cost").alias("cost"))
    series = ranking.top_services_with_others(amortized, n, by=("account_id",))
    kpis = costs.cost_kpis(cells, start_d, end_d, by=("account_id",))
    return {"details": details, "chart_series": series.drop("is_other"), "kpis": kpis}


def account_chart_series(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 9,
                         curated_dir: str | None = None) -> DataFrame:
    """Each account's monthly chart series: its own top ``n`` services by
    charges plus Others, from :func:`all_account_reports`."""
    return all_account_reports(spark, tables_dir, start, end, n=n, curated_dir=curated_dir)["chart_series"]


def monthly_chart_series(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 9,
                         curated_dir: str | None = None) -> DataFrame:
    """The stacked monthly chart as drawn: charges of the top ``n`` services
    and Others (``kind`` charge) and the Refunds/Credits series with its sign
    (``kind`` refund). The month-service cells are computed once."""
    cells = staged(spark, _amortized_cells(spark, tables_dir, start, end, curated_dir), "amortized_cells")
    charges = ranking.top_services_with_others(cells, n).select("month", "category", "cost",
                                                                F.lit("charge").alias("kind"))
    refunds = costs.monthly_refunds(cells).select("month", "category", F.col("refunds").alias("cost"),
                                                  F.lit("refund").alias("kind"))
    return charges.unionByName(refunds)


MONTHLY_CHART_SERIES_SQL = "WITH " + TOP_NINE_SQL + """
SELECT month, category, cost, 'charge' AS kind FROM series
UNION ALL
SELECT month, 'Refunds/Credits', SUM(cost)::DECIMAL(38,10), 'refund' FROM cells WHERE cost < 0 GROUP BY month"""
