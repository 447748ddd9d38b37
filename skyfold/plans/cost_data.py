"""Billing-export data jobs: curation of current lines, ingest of saved
answer pages, quality and as-of audits, tag allocation and period checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.dates import check_period, report_locations, utc_date, validate_periods
from skyfold.operators import quality
from skyfold.operators.lines import current_lines, with_usage_month
from skyfold.plans.common import END, START, newest_by_month, read_curated_lines, write_curated_lines
from skyfold.session import job_dir
from skyfold.sinks.reports import stage
from skyfold.sources import cost_responses as responses
from skyfold.sources.tables import SCHEMAS, read_table

LINE_COLUMNS = tuple(SCHEMAS["cost_lines"].names)
CURATED_COLUMNS = ["line_id", "account_id", "line_type", "service", "usage_date", "usage_month", "billed_at",
                   "unblended_cost", "amortized_cost", "usage_quantity", "resource_id"]


def curate_lines(lines: DataFrame) -> DataFrame:
    """Current version of every line with its UTC usage date and month, gathered
    by month; every delivered column is kept so that all reports can read the
    curated table. Only ids, months and times are shuffled to find lines whose
    current version lies in another month."""
    dated = with_usage_month(lines).withColumnRenamed("month", "usage_month")
    latest_first = Window.partitionBy("line_id").orderBy(F.col("billed_at").desc())
    places = dated.select("line_id", "usage_month", "billed_at").withColumn("_current", F.first("usage_month").over(latest_first))
    return newest_by_month(dated, places.where("usage_month <> _current").select("line_id", "usage_month"))


def cost_lines_curation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curate the raw export into current line items partitioned by usage
    month. The write replaces every month of the table, so a rerun over the
    same input gives the same table, and re-delivered or restated lines replace
    their earlier versions, also in a month that loses its last line. Returns the curated table read back.

    Reports can then read it with :func:`skyfold.plans.common.period_lines`
    (``curated_dir``): the period prunes whole month folders and no
    deduplication shuffle is needed.
    """
    root = output_dir or job_dir(spark, "cost_lines_curation", source=tables_dir)
    try:
        months = [r.usage_month for r in read_curated_lines(spark, root).select("usage_month").distinct().collect()]
    except AnalysisException as missing:  # the first run
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        months = []
    write_curated_lines(curate_lines(read_table(spark, tables_dir, "cost_lines")), root, months)
    return read_curated_lines(spark, root).select(*CURATED_COLUMNS)


def update_curated_lines(spark: SparkSession, curated_dir: str, delivery: DataFrame,
                         columns: Sequence[str] = LINE_COLUMNS) -> list[str]:
    """Merge a new delivery of raw lines into the curated table, whose lines
    were written with these delivered ``columns``.

    The curated table is read for three columns to find earlier versions of the
    delivered line ids; then only the month folders that lose a superseded
    version or gain a new one are rebuilt, with one shuffle of their lines. They
    replace the old folders once all are written. A
    delivered version older than the curated one changes nothing; of two billed
    at the same time, the delivered one counts. Merging a delivery again gives
    the same table, also after a merge that stopped halfway. Returns the months
    rewritten (a short list: months are the table's partitions).
    """
    new = with_usage_month(current_lines(delivery.select(*columns))).withColumnRenamed("month", "usage_month")
    known = (read_curated_lines(spark, curated_dir)
             .select("line_id", "billed_at", "usage_month")
             .join(new.select("line_id"), "line_id", "left_semi")
             .groupBy("line_id").agg(F.max("billed_at").alias("_known_at"), F.collect_set("usage_month").alias("_known_months")))
    compared = new.join(known, "line_id", "left")
    winners = compared.where(F.col("_known_at").isNull() | (F.col("billed_at") >= F.col("_known_at")))
    winners = stage(winners.drop("_known_at"), f"{job_dir(spark, 'curation_merge', fresh=True)}/current")
    before = winners.select("line_id", F.explode("_known_months").alias("usage_month"))
    months = sorted(r.usage_month for r in winners.select("usage_month").union(before.select("usage_month")).distinct().collect())
    if not months:
        return []
    held = read_curated_lines(spark, curated_dir).where(F.col("usage_month").isin(months)).select(new.columns)
    write_curated_lines(newest_by_month(held, before, winners.drop("_known_months")), curated_dir, months)
    return months


def cost_response_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flatten saved answer pages into one table of period, service and
    account amounts; unreadable pages go to a quarantine table with a reason.
    Both are written; the flat table is returned read back."""
    root = output_dir or job_dir(spark, "cost_response_ingest", source=tables_dir)
    pages = stage(responses.flatten_cost_responses(read_table(spark, tables_dir, "cost_responses")), f"{root}/pages")
    stage(responses.problems(pages), f"{root}/quarantine")
    return pages.where("group_index is not null").select(*responses.FLAT_COLUMNS)


def cost_export_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage month: repeated deliveries, restatements, late rows, nulls."""
    return quality.export_quality(read_table(spark, tables_dir, "cost_lines"))


AS_OF = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def cost_as_of_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                        start=START, end=END) -> DataFrame:
    """Monthly service cost as billed up to ``as_of`` beside the final cost."""
    start_d, end_d = check_period(start, end)
    return quality.as_of_snapshot(read_table(spark, tables_dir, "cost_lines"), as_of, start_d, end_d)


def cost_by_project_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unblended cost per project tag value over all current lines."""
    return quality.cost_by_tag(current_lines(read_table(spark, tables_dir, "cost_lines")), "project")


def approx_distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct resources billed per month and service."""
    return quality.approx_distinct_resources(read_table(spark, tables_dir, "cost_lines"))


def report_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title end date, output directory and file-name parts of each saved
    request period."""
    periods = read_table(spark, tables_dir, "cost_responses").select("period_start", "period_end").distinct()
    return report_locations(periods)


def validate_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every saved request's period as the report command line would,
    taking the day the page was fetched as the default reference date."""
    pages = read_table(spark, tables_dir, "cost_responses")
    periods = pages.select(F.col("period_start").cast("string").alias("start_text"),
                           F.col("period_end").cast("string").alias("end_text"),
                           utc_date("fetched_at").alias("as_of")).distinct()
    return validate_periods(periods, "start_text", "end_text", "as_of")


CURATED_LINES_SQL = """
SELECT line_id, account_id, line_type, service, CAST(timezone('UTC', usage_start) AS DATE) AS usage_date,
       strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS usage_month, billed_at,
       unblended_cost, amortized_cost, usage_quantity, resource_id
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) AS rn FROM cost_lines)
WHERE rn = 1"""

FLAT_COST_RESPONSES_SQL = """
WITH pages AS (
    SELECT DISTINCT ON (request_id, page) * FROM cost_responses ORDER BY request_id, page
),
good AS (
    SELECT request_id, page, request_kind, account_id, body::JSON AS j FROM pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.ResultsByTime') = 'ARRAY'
),
results AS (
    SELECT request_id, page, request_kind, account_id, i AS result_index,
           json_extract(j, '$.ResultsByTime[' || i || ']') AS r
    FROM good, range(CAST(json_array_length(j, '$.ResultsByTime') AS BIGINT)) t(i)
),
groups AS (
    SELECT *, g AS group_index, json_extract(r, '$.Groups[' || g || ']') AS grp
    FROM results, range(CAST(COALESCE(json_array_length(r, '$.Groups'), 0) AS BIGINT)) t(g)
)
SELECT request_id, page, CAST(result_index AS INTEGER) AS result_index, CAST(group_index AS INTEGER) AS group_index,
       CASE WHEN request_kind = 'service_account' THEN json_extract_string(grp, '$.Keys[1]') ELSE account_id END
           AS account_id,
       TRY_CAST(json_extract_string(r, '$.TimePeriod.Start') AS DATE) AS period_start,
       TRY_CAST(json_extract_string(r, '$.TimePeriod.End') AS DATE) AS period_end,
       json_extract_string(grp, '$.Keys[0]') AS service,
       TRY_CAST(json_extract_string(grp, '$.Metrics.AmortizedCost.Amount') AS DECIMAL(38,10)) AS amortized_cost,
       TRY_CAST(json_extract_string(grp, '$.Metrics.UnblendedCost.Amount') AS DECIMAL(38,10)) AS unblended_cost,
       TRY_CAST(json_extract_string(grp, '$.Metrics.UsageQuantity.Amount') AS DECIMAL(38,10)) AS usage_quantity,
       json_extract_string(grp, '$.Metrics.UnblendedCost.Unit') AS unit
FROM groups"""

EXPORT_QUALITY_SQL = """
WITH rows AS (
    SELECT strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month, line_id, billed_at,
           (epoch_us(billed_at) - epoch_us(usage_end)) > 172800000000 AS late,
           service IS NULL AS null_service, amortized_cost IS NULL AS null_amortized,
           usage_quantity IS NULL AS null_quantity
    FROM cost_lines
),
per_line AS (
    SELECT month, line_id, COUNT(*) AS n, COUNT(DISTINCT billed_at) AS versions FROM rows GROUP BY 1, 2
),
lines AS (
    SELECT month, COUNT(*) AS lines, SUM(n - versions) AS repeated_rows,
           COUNT(*) FILTER (WHERE versions > 1) AS restated_lines
    FROM per_line GROUP BY month
),
flags AS (
    SELECT month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
           COUNT(*) FILTER (WHERE null_service) AS null_service,
           COUNT(*) FILTER (WHERE null_amortized) AS null_amortized,
           COUNT(*) FILTER (WHERE null_quantity) AS null_quantity
    FROM rows GROUP BY month
)
SELECT f.month, f.rows::BIGINT AS rows, l.lines::BIGINT AS lines, l.repeated_rows::BIGINT AS repeated_rows,
       l.restated_lines::BIGINT AS restated_lines, f.late_rows::BIGINT AS late_rows,
       f.null_service::BIGINT AS null_service, f.null_amortized::BIGINT AS null_amortized,
       f.null_quantity::BIGINT AS null_quantity
FROM flags f JOIN lines l ON f.month = l.month"""

AS_OF_SNAPSHOT_SQL = """
WITH known AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) AS rn
                   FROM cost_lines WHERE billed_at <= TIMESTAMPTZ '2026-01-05 00:00:00+00') WHERE rn = 1
),
final AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) AS rn
                   FROM cost_lines) WHERE rn = 1
),
tagged AS (
    SELECT month, service, amortized_cost AS a, unblended_cost AS u, NULL::DECIMAL(28,10) AS f FROM (
        SELECT *, strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month FROM known
        WHERE CAST(timezone('UTC', usage_start) AS DATE) >= DATE '2025-07-01'
          AND CAST(timezone('UTC', usage_start) AS DATE) < DATE '2026-01-01')
    UNION ALL
    SELECT month, service, NULL, NULL, unblended_cost FROM (
        SELECT *, strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month FROM final
        WHERE CAST(timezone('UTC', usage_start) AS DATE) >= DATE '2025-07-01'
          AND CAST(timezone('UTC', usage_start) AS DATE) < DATE '2026-01-01')
)
SELECT month, service, COALESCE(SUM(a), 0)::DECIMAL(38,10) AS amortized_cost,
       COALESCE(SUM(u), 0)::DECIMAL(38,10) AS unblended_cost,
       COALESCE(SUM(f), 0)::DECIMAL(38,10) AS final_unblended,
       (COALESCE(SUM(f), 0) - COALESCE(SUM(u), 0))::DECIMAL(38,10) AS change
FROM tagged GROUP BY month, service"""

COST_BY_PROJECT_TAG_SQL = """
WITH current_lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) AS rn
                   FROM cost_lines) WHERE rn = 1
)
SELECT strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month,
       list_filter(tags, lambda t: lower(trim(t.key)) = 'project')[1].value AS project,
       COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS cost, COUNT(*) AS lines
FROM current_lines GROUP BY 1, 2"""

EXACT_DISTINCT_RESOURCES_SQL = """
SELECT strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month, service,
       COUNT(DISTINCT resource_id) AS resources
FROM cost_lines GROUP BY 1, 2"""

REPORT_LOCATIONS_SQL = """
WITH periods AS (SELECT DISTINCT period_start, period_end FROM cost_responses),
shown AS (
    SELECT *, CASE WHEN day(period_end) = 1 THEN CAST(period_end - INTERVAL 1 DAY AS DATE) ELSE period_end END
           AS display_end
    FROM periods
)
SELECT period_start, period_end, display_end, strftime(display_end, '%Y/%m') AS directory,
       strftime(period_start, '%Y-%m-%d') || '_to_' || strftime(period_end, '%Y-%m-%d') AS file_period,
       '_' || strftime(period_start, '%Y%m') || '_to_' || strftime(period_end, '%Y%m') AS range_suffix
FROM shown"""
