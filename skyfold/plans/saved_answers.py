"""Reports from saved cost-service answers.

The pages are flattened and written once; both reports read that table. An answer
with a page that can't be read would understate its costs, so it is set aside as
a whole, and its bad pages are written with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.dates import month_key
from skyfold.functions.money import money_sum
from skyfold.operators.ranking import fold_services
from skyfold.session import job_dir
from skyfold.sinks.reports import stage
from skyfold.sources.accounts import BARE, attach_account_names
from skyfold.sources.cost_responses import flatten_cost_responses, flatten_service_account_responses, problems
from skyfold.sources.tables import read_table


def _answers(spark: SparkSession, tables_dir: str, job: str, kind: str, output_dir: str | None) -> DataFrame:
    root = output_dir or job_dir(spark, job, source=tables_dir)
    pages = read_table(spark, tables_dir, "cost_responses").where(F.col("request_kind") == kind)
    flat = stage(flatten_cost_responses(pages), f"{root}/pages")
    stage(problems(flat), f"{root}/rejected")
    return flat


def saved_answers_account_report(spark: SparkSession, tables_dir: str, n: int = 8, output_dir: str | None = None) -> DataFrame:
    """Cross-account report of every saved request: cost per period, service and
    account, with all but its ``n`` largest services folded into Other and refunds
    kept apart."""
    flat = _answers(spark, tables_dir, "saved_answers_account_report", "service_account", output_dir)
    bad = problems(flat).select("request_id").distinct()
    cells = (flatten_service_account_responses(flat).join(bad, "request_id", "left_anti")
             .groupBy("request_id", "period_start", "service", "account_id", "unit").agg(money_sum("cost").alias("cost")))
    folded = fold_services(cells, n, by=("period_start", "account_id", "unit"), per=("request_id",))
    return (attach_account_names(folded, read_table(spark, tables_dir, "accounts"), fallback=BARE)
            .select("request_id", "period_start", "service", "account_id", "account_name", "cost", "unit"))


def saved_answers_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly cost history of the organization (null account) and each account:
    every whole month comes from the answer that was fetched last."""
    flat = _answers(spark, tables_dir, "saved_answers_history", "service", output_dir)
    answers = flat.groupBy("request_id", "account_id").agg(F.max("fetched_at").alias("fetched_at"), F.max("reason").alias("reason"))
    whole = (F.dayofmonth("period_start") == 1) & (F.col("period_end") == F.add_months("period_start", 1))
    months = flat.where(whole).withColumn("month", month_key("period_start"))

    def same(a: DataFrame, b: DataFrame, *columns: str):
        return F.expr(" and ".join(f"{a}.{c} <=> {b}.{c}" for c in columns))

    covered = months.select("request_id", "account_id", "month").distinct()
    newest = (covered.alias("c").join(answers.where("reason is null").alias("a"), same("c", "a", "request_id", "account_id"))
              .groupBy("c.account_id", "c.month").agg(F.max(F.struct("a.fetched_at", "a.request_id")).alias("newest"))
              .select("account_id", "month", "newest.request_id"))
    chosen = months.where("group_index is not null").alias("m").join(newest.alias("n"), same("m", "n", "request_id", "account_id", "month"), "left_semi")
    return (chosen.groupBy("account_id", "month", "service", "request_id")
            .agg(*[money_sum(c).alias(c) for c in ("amortized_cost", "unblended_cost", "usage_quantity")])
            .select("account_id", "month", "service", "amortized_cost", "unblended_cost", "usage_quantity", "request_id"))


_PAGES_SQL = """
WITH pages AS (SELECT DISTINCT ON (request_id, page) * FROM cost_responses ORDER BY request_id, page),
checked AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.ResultsByTime') = 'ARRAY' THEN body::JSON END AS j
    FROM pages
),
results AS (
    SELECT request_id, request_kind, account_id, fetched_at, unnest(CAST(json_extract(j, '$.ResultsByTime[*]') AS JSON[])) AS r FROM checked
),
entries AS (
    SELECT *, TRY_CAST(json_extract_string(r, '$.TimePeriod.Start') AS DATE) AS period_start,
           TRY_CAST(json_extract_string(r, '$.TimePeriod.End') AS DATE) AS period_end FROM results
),
groups AS (
    SELECT *, json_extract_string(g, '$.Keys[0]') AS service,
           COALESCE(TRY_CAST(json_extract_string(g, '$.Metrics.AmortizedCost.Amount') AS DECIMAL(38,10)), 0) AS amortized,
           COALESCE(TRY_CAST(json_extract_string(g, '$.Metrics.UnblendedCost.Amount') AS DECIMAL(38,10)), 0) AS unblended,
           COALESCE(TRY_CAST(json_extract_string(g, '$.Metrics.UsageQuantity.Amount') AS DECIMAL(38,10)), 0) AS quantity
    FROM (SELECT *, unnest(CAST(json_extract(r, '$.Groups[*]') AS JSON[])) AS g FROM entries)
)"""

SAVED_ANSWERS_ACCOUNT_REPORT_SQL = _PAGES_SQL + """,
cells AS (
    SELECT request_id, period_start, service, json_extract_string(g, '$.Keys[1]') AS account_id, unblended AS cost,
           json_extract_string(g, '$.Metrics.UnblendedCost.Unit') AS unit
    FROM groups WHERE request_kind = 'service_account' AND request_id NOT IN (SELECT request_id FROM checked WHERE j IS NULL)
),
ranked AS (
    SELECT request_id, service, row_number() OVER (PARTITION BY request_id ORDER BY SUM(cost) DESC, service) AS place
    FROM cells GROUP BY request_id, service
),
folded AS (
    SELECT request_id, period_start, CASE WHEN place <= 8 OR service ILIKE 'refund%' THEN service ELSE 'Other' END AS service, account_id, unit, cost
    FROM cells JOIN ranked USING (request_id, service)
),
directory AS (SELECT DISTINCT account_id AS id, account_name FROM accounts)
SELECT request_id, period_start, service, account_id, COALESCE(account_name, account_id) AS account_name, SUM(cost)::DECIMAL(38,10) AS cost, unit
FROM folded LEFT JOIN directory ON id = account_id GROUP BY ALL"""

SAVED_ANSWERS_HISTORY_SQL = _PAGES_SQL + """,
answers AS (
    SELECT request_id, account_id, MAX(fetched_at) AS fetched_at FROM checked WHERE request_kind = 'service'
    GROUP BY ALL HAVING COUNT(*) = COUNT(j)
),
newest AS (
    SELECT e.account_id, e.period_start, arg_max(a.request_id, (a.fetched_at, a.request_id)) AS request_id
    FROM entries e JOIN answers a ON a.request_id = e.request_id AND a.account_id IS NOT DISTINCT FROM e.account_id
    WHERE day(period_start) = 1 AND period_end = period_start + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT g.account_id, strftime(g.period_start, '%Y-%m') AS month, g.service, SUM(amortized)::DECIMAL(38,10) AS amortized_cost,
       SUM(unblended)::DECIMAL(38,10) AS unblended_cost, SUM(quantity)::DECIMAL(38,10) AS usage_quantity, g.request_id
FROM groups g JOIN newest n ON n.request_id = g.request_id AND n.period_start = g.period_start AND n.account_id IS NOT DISTINCT FROM g.account_id
WHERE g.request_kind = 'service' AND g.period_end = g.period_start + INTERVAL 1 MONTH GROUP BY ALL"""
