"""Cross-account cost report jobs: unblended cost per month, service and
account, the top-8 fold with refunds kept apart, per-account top services,
the pie-chart shares, account ranking and portfolio figures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.dates import check_period, whole_months
from skyfold.functions.money import money_sum
from skyfold.operators import costs, ranking
from skyfold.operators.pivots import account_period_pivot, period_months
from skyfold.operators.lines import within_period
from skyfold.plans.common import END, START, period_lines, staged
from skyfold.plans.sql_common import CURRENT_PERIOD_LINES_SQL, FOLDED_SQL
from skyfold.session import job_dir
from skyfold.sinks.reports import ReportVersion
from skyfold.sources.accounts import BARE, account_directory, attach_account_names
from skyfold.sources.tables import read_table

log = logging.getLogger(__name__)


def _by_account_service(spark, tables_dir, start, end, curated_dir=None):
    lines, start_d, end_d = period_lines(spark, tables_dir, start, end, curated_dir)
    cells = (lines.groupBy("month", "service", "account_id", F.col("currency").alias("unit"))
                  .agg(money_sum("unblended_cost").alias("cost")))
    return cells, start_d, end_d


def monthly_cost_by_account_service(spark: SparkSession, tables_dir: str, start=START, end=END,
                                    curated_dir: str | None = None) -> DataFrame:
    """Monthly unblended cost per service and account with its currency as unit."""
    cells, _, _ = _by_account_service(spark, tables_dir, start, end, curated_dir)
    return cells.select("month", "service", "account_id", "cost", "unit")


def _folded(spark, tables_dir, start, end, n, curated_dir=None):
    cells, start_d, end_d = _by_account_service(spark, tables_dir, start, end, curated_dir)
    cells = staged(spark, cells, "account_service_cells")
    return ranking.fold_services(cells, n=n, keep_refunds=True), start_d, end_d


def cross_account_report_rows(folded: DataFrame, accounts: DataFrame) -> DataFrame:
    named = attach_account_names(folded, accounts, fallback=BARE)
    return named.select("month", "service", "account_id", "account_name", "cost", "unit")


def cross_account_cost_report(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8, k: int = 5,
                              fmt: str = "parquet", output_dir: str | None = None,
        curated_dir: str | None = None) -> DataFrame:
    """Cross-account report: monthly unblended cost per folded service label
    and account, with names.

    Writes the monthly-by-account table, the top services table (with pie
    shares) and the summary figures as sheets of one report, and warns, without
    stopping, when the period spans more than 12 whole months. The folded table
    is written first and the other sheets are derived from the written copy.
    """
    start_d, end_d = check_period(start, end)
    months = whole_months(start_d, end_d)
    if months > 12:
        log.warning("report period spans %d whole months, more than 12", months)
    folded, _, _ = _folded(spark, tables_dir, start_d, end_d, n, curated_dir)
    rows = cross_account_report_rows(folded, read_table(spark, tables_dir, "accounts"))
    root = output_dir or job_dir(spark, "cross_account_cost_report", source=tables_dir)
    report = ReportVersion(spark, root, start_d, end_d, fmt=fmt)
    report.write({"monthly_by_account": rows}, "cross_account")
    back = report.read("monthly_by_account", rows.schema).select(*rows.columns)
    report.write({"top_services": ranking.shares_of_top(ranking.top_labels(back, k)),
                  "summary": costs.portfolio_kpis(back)}, "cross_account")
    report.publish()
    return back


def account_top_services(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8,
                         curated_dir: str | None = None) -> DataFrame:
    """Per account, its ``n`` largest services by unblended cost, rest as Other."""
    cells, _, _ = _by_account_service(spark, tables_dir, start, end, curated_dir)
    return ranking.account_top_services(cells, n)


def top_services(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8, k: int = 5,
                 curated_dir: str | None = None) -> DataFrame:
    """The ``k`` highest folded labels across all accounts, ranked."""
    folded, _, _ = _folded(spark, tables_dir, start, end, n, curated_dir)
    return ranking.top_labels(folded, k)


def top_service_shares(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8, k: int = 5,
                       curated_dir: str | None = None) -> DataFrame:
    """Share of each top label in the sum of the top ``k``, in percent."""
    folded, _, _ = _folded(spark, tables_dir, start, end, n, curated_dir)
    return ranking.shares_of_top(ranking.top_labels(folded, k)).select("service", "cost", "share_pct")


def rank_accounts(spark: SparkSession, tables_dir: str, start=START, end=END,
                  curated_dir: str | None = None) -> DataFrame:
    """Accounts ranked by total unblended cost, with names (bare id fallback)."""
    cells, _, _ = _by_account_service(spark, tables_dir, start, end, curated_dir)
    totals = cells.groupBy("account_id").agg(money_sum("cost").alias("total_cost"))
    named = attach_account_names(totals, read_table(spark, tables_dir, "accounts"), fallback=BARE)
    return ranking.rank_accounts(named).select("rank", "account_id", "account_name", "total_cost")


def portfolio_kpis(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8,
                   curated_dir: str | None = None) -> DataFrame:
    """Total, average per month with data, accounts and folded labels."""
    folded, _, _ = _folded(spark, tables_dir, start, end, n, curated_dir)
    return costs.portfolio_kpis(folded)


def significant_segments(spark: SparkSession, tables_dir: str, start=START, end=END,
                         curated_dir: str | None = None) -> DataFrame:
    """Per account report, cells above 5 % and 10 % of the account's largest
    monthly total."""
    lines, _, _ = period_lines(spark, tables_dir, start, end, curated_dir)
    cells = costs.cost_cells(lines, "unblended_cost", by=("account_id",))
    return costs.significant_segments(cells).select(
        "account_id", "month", "service", "cost", "month_total", "peak", "over_5pct", "over_10pct")


def distinct_accounts(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Distinct accounts with lines in the period, with names (bare id fallback).
    Any version of a line counts, so no deduplication is needed."""
    start_d, end_d = check_period(start, end)
    ids = within_period(read_table(spark, tables_dir, "cost_lines"), start_d, end_d).select("account_id").distinct()
    return attach_account_names(ids, read_table(spark, tables_dir, "accounts"), fallback=BARE)


def account_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean account directory with the ``Account {id}`` fallback name."""
    return account_directory(read_table(spark, tables_dir, "accounts"))


MONTHLY_COST_BY_ACCOUNT_SERVICE_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """
SELECT month, service, account_id, COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS cost, currency AS unit
FROM period_lines GROUP BY month, service, account_id, currency"""

CROSS_ACCOUNT_REPORT_SQL = "WITH " + FOLDED_SQL + """
SELECT f.month, f.service, f.account_id, COALESCE(d.account_name, f.account_id) AS account_name, f.cost, f.unit
FROM folded f LEFT JOIN directory d ON f.account_id = d.account_id"""

ACCOUNT_TOP_SERVICES_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """,
totals AS (
    SELECT account_id, service, COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS total,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY COALESCE(SUM(unblended_cost), 0) DESC, service ASC NULLS FIRST) AS r
    FROM period_lines GROUP BY account_id, service
)
SELECT account_id, CASE WHEN r <= 8 THEN service ELSE 'Other' END AS service, SUM(total)::DECIMAL(38,10) AS cost
FROM totals GROUP BY 1, 2"""

TOP_SERVICES_SQL = "WITH " + FOLDED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY SUM(cost) DESC, service ASC NULLS FIRST) AS INTEGER) AS rank,
       service, SUM(cost)::DECIMAL(38,10) AS cost
FROM folded GROUP BY service
QUALIFY rank <= 5"""

TOP_SERVICE_SHARES_SQL = "WITH " + FOLDED_SQL + """,
top AS (
    SELECT service, SUM(cost)::DECIMAL(38,10) AS cost,
           row_number() OVER (ORDER BY SUM(cost) DESC, service ASC NULLS FIRST) AS rank
    FROM folded GROUP BY service QUALIFY rank <= 5
)
SELECT service, cost,
       CASE WHEN SUM(cost) OVER () = 0 THEN NULL
            ELSE CAST(round(cost * 100 / SUM(cost) OVER (), 1) AS DOUBLE) END AS share_pct
FROM top"""

RANK_ACCOUNTS_SQL = "WITH " + FOLDED_SQL + """,
totals AS (SELECT account_id, SUM(cost)::DECIMAL(38,10) AS total_cost FROM by_account GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY t.total_cost DESC, t.account_id) AS INTEGER) AS rank, t.account_id,
       COALESCE(d.account_name, t.account_id) AS account_name, t.total_cost
FROM totals t LEFT JOIN directory d ON t.account_id = d.account_id"""

PORTFOLIO_KPIS_SQL = "WITH " + FOLDED_SQL + """
SELECT COALESCE(SUM(cost), 0)::DECIMAL(38,10) AS total_cost, COUNT(DISTINCT month) AS months,
       CASE WHEN COUNT(DISTINCT month) > 0 THEN CAST(SUM(cost) AS DOUBLE) / COUNT(DISTINCT month) ELSE 0.0 END
           AS average_monthly_cost,
       COUNT(DISTINCT account_id) AS accounts,
       (COUNT(DISTINCT service) + COALESCE(MAX(CASE WHEN service IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS services
FROM folded"""

SIGNIFICANT_SEGMENTS_SQL = "WITH " + CURRENT_PERIOD_LINES_SQL + """,
cells AS (
    SELECT account_id, month, service, COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS cost
    FROM period_lines GROUP BY 1, 2, 3
),
totals AS (SELECT *, SUM(cost) OVER (PARTITION BY account_id, month)::DECIMAL(38,10) AS month_total FROM cells),
peaks AS (SELECT *, MAX(month_total) OVER (PARTITION BY account_id) AS peak FROM totals)
SELECT account_id, month, service, cost, month_total, peak,
       peak > 0 AND cost * 20 > peak AS over_5pct, peak > 0 AND cost * 10 > peak AS over_10pct
FROM peaks"""

DISTINCT_ACCOUNTS_SQL = """
WITH ids AS (
    SELECT DISTINCT account_id FROM cost_lines
    WHERE CAST(timezone('UTC', usage_start) AS DATE) >= DATE '2025-07-01'
      AND CAST(timezone('UTC', usage_start) AS DATE) < DATE '2026-01-01'
),
directory AS (SELECT DISTINCT account_id, account_name FROM accounts)
SELECT i.account_id, COALESCE(d.account_name, i.account_id) AS account_name
FROM ids i LEFT JOIN directory d ON i.account_id = d.account_id"""

ACCOUNT_DIRECTORY_SQL = """
SELECT DISTINCT account_id, COALESCE(account_name, 'Account ' || account_id) AS account_name, status
FROM accounts"""


def account_service_pivot(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8,
                          curated_dir: str | None = None) -> DataFrame:
    """Per account, service by month: each account's own top ``n`` services
    plus Other, a ``Total`` column first and one column per month of the
    period labelled like ``November 2025``; gaps 0."""
    cells, start_d, end_d = _by_account_service(spark, tables_dir, start, end, curated_dir)
    monthly = ranking.account_monthly_top_services(
        cells.groupBy("account_id", "month", "service").agg(money_sum("cost").alias("cost")), n)
    return account_period_pivot(monthly, period_months(start_d, end_d), by=("account_id", "service"))


def account_month_pivot(spark: SparkSession, tables_dir: str, start=START, end=END, n: int = 8,
                        curated_dir: str | None = None) -> DataFrame:
    """Account by month for the cross-account summary, keyed by id with the
    name carried (accounts sharing a name stay apart); ``Total`` first."""
    folded, start_d, end_d = _folded(spark, tables_dir, start, end, n, curated_dir)
    named = attach_account_names(folded, read_table(spark, tables_dir, "accounts"), fallback=BARE)
    return account_period_pivot(named, period_months(start_d, end_d), by=("account_id", "account_name"))
