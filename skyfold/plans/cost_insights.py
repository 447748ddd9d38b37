"""What drives the bill: shares of untagged cost, sudden spikes, changes from
month to month, and resources without an owner's tag.

Every job chooses the current lines with one shuffle on ``line_id``; what follows
works on sums, combined before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.dates import check_period, month_key
from skyfold.functions.money import SUM_TYPE, money_sum, narrow, zero
from skyfold.operators.lines import current_lines, with_usage_month, within_period
from skyfold.operators.quality import project_of
from skyfold.plans.common import END, START
from skyfold.sources.tables import read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_usage_month(current_lines(read_table(spark, tables_dir, "cost_lines")))


def share_out(cells: DataFrame) -> DataFrame:
    """Bills per ``month`` and ``project`` from their ``direct_cost``.

    The cost of the null project is shared among the month's projects that cost
    something, in proportion. It keeps a row of its own only where there is none.
    """
    month = Window.partitionBy("month")  # one row a project
    charged = F.col("project").isNotNull() & (F.col("direct_cost") > 0)
    direct = F.col("direct_cost").cast("double")
    pool = F.sum(F.when(F.col("project").isNull(), F.col("direct_cost"))).over(month).cast("double")
    base = F.sum(F.when(charged, F.col("direct_cost"))).over(month).cast("double")
    return (cells.withColumn("base", base)
            .withColumn("shared_cost", F.when(charged, F.coalesce(pool, F.lit(0.0)) * (direct / base)).otherwise(F.lit(0.0)))
            .where("project is not null or base is null")
            .select("month", "project", "direct_cost", "shared_cost", (direct + F.col("shared_cost")).alias("total_cost")))


def project_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bill of every project: its own cost and its share of the cost that
    carries no project tag. A month's bills add up to its cost."""
    tagged = _current(spark, tables_dir).withColumn("project", project_of(F.col("tags")))
    return share_out(tagged.groupBy("month", "project").agg(money_sum("unblended_cost").alias("direct_cost")))


def cost_spikes(days: DataFrame, start: dt.date, end: dt.date, window: int = 28, factor: int = 3, least: int = 100) -> DataFrame:
    """Days whose cost is more than ``factor`` times, and at least ``least`` above,
    the mean of the ``window`` calendar days before.

    ``days`` holds ``account_id``, ``service``, ``usage_date`` and ``cost``. Days
    without a row cost 0, and a mean below 0 counts as 0. Sums are compared
    instead of means, so nothing is rounded.
    """
    before = (Window.partitionBy("account_id", "service").orderBy(F.unix_date("usage_date"))
              .rangeBetween(-window, -1))
    earlier = F.greatest(F.coalesce(F.sum(narrow("cost")).over(before), zero()), zero()).cast("decimal(32,10)")
    cost = narrow("cost")
    return (days.withColumn("earlier", earlier)
            .where((F.col("usage_date") >= F.lit(start)) & (F.col("usage_date") < F.lit(end)))
            .where((cost * F.lit(window) > F.col("earlier") * F.lit(factor)) & ((cost - F.lit(least)) * F.lit(window) >= F.col("earlier")))
            .select("account_id", "service", "usage_date", "cost", (F.col("earlier").cast("double") / window).alias("baseline")))


def daily_cost_spikes(spark: SparkSession, tables_dir: str, start=START, end=END, window: int = 28) -> DataFrame:
    """Days on which an account's cost of a service jumped far above its level of
    the four weeks before."""
    start_d, end_d = check_period(start, end)
    lines = within_period(_current(spark, tables_dir), start_d - dt.timedelta(days=window), end_d)
    days = lines.groupBy("account_id", "service", "usage_date").agg(money_sum("unblended_cost").alias("cost"))
    return cost_spikes(days, start_d, end_d, window)


def monthly_cost_changes(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """How far each account's cost of a service changed from the month before, and
    how much of that comes from usage and from rates.

    Each month's sums also count as "previous" sums of the month after, so the two
    months of a row meet in one aggregation instead of a join.
    """
    start_d, end_d = check_period(start, end)
    first = start_d.replace(day=1)
    months = within_period(_current(spark, tables_dir), (first - dt.timedelta(days=1)).replace(day=1), end_d)
    keys = ("account_id", "service", "usage_type", "pricing_unit")
    sums = months.groupBy(F.trunc("usage_date", "month").alias("first"), *keys).agg(
        money_sum("unblended_cost").alias("cost"), money_sum("usage_quantity").alias("quantity"))
    both = F.array(F.struct(F.col("first").alias("at"), F.lit(True).alias("now")),
                   F.struct(F.add_months("first", 1).alias("at"), F.lit(False).alias("now")))
    paired = sums.withColumn("side", F.explode(both)).groupBy(F.col("side.at").alias("at"), *keys).agg(
        *[money_sum(F.when(F.col("side.now") == now, F.col(c))).alias(name) for c, now, name in
          (("cost", True, "c"), ("quantity", True, "q"), ("cost", False, "c0"), ("quantity", False, "q0"))])
    c, q, c0, q0 = (F.col(n).cast("double") for n in ("c", "q", "c0", "q0"))
    used, used_before = F.col("q") > 0, F.col("q0") > 0
    expected = c0 * q / q0
    usage = F.when(used & used_before, expected - c0).when(used | used_before, c - c0).otherwise(0.0)
    rate = F.when(used & used_before, c - expected).otherwise(0.0)
    other = F.when(~used & ~used_before, c - c0).otherwise(0.0)
    return (paired.where((F.col("at") >= F.lit(first)) & (F.col("at") < F.lit(end_d)))
            .groupBy(month_key("at").alias("month"), "account_id", "service")
            .agg(money_sum("c0").alias("previous_cost"), money_sum("c").alias("cost"), F.sum(usage).alias("usage_effect"),
                 F.sum(rate).alias("rate_effect"), F.sum(other).alias("other_effect")))


def untagged_resources(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Billed resources whose last line carries no project tag, with the account,
    service and owner named there and the cost of all their untagged lines."""
    start_d, end_d = check_period(start, end)
    lines = within_period(_current(spark, tables_dir), start_d, end_d).where("resource_id is not null")
    lines = lines.withColumn("untagged", project_of(F.col("tags")).isNull())
    last = F.max_by(F.struct("untagged", "account_id", "service", project_of(F.col("tags"), "owner").alias("owner")), F.struct("usage_start", "line_id"))
    return (lines.groupBy("resource_id")
            .agg(last.alias("last"), money_sum(F.when(F.col("untagged"), F.col("unblended_cost"))).alias("untagged_cost"),
                 F.max("usage_end").alias("last_used"))
            .where("last.untagged").select("resource_id", "last.account_id", "last.service", "last.owner", "untagged_cost", "last_used"))


_CURRENT_SQL = """
WITH lines AS (
    SELECT *, CAST(timezone('UTC', usage_start) AS DATE) AS day,
           list_filter(tags, lambda t: lower(trim(t.key, ' ')) = 'project')[1].value AS project,
           list_filter(tags, lambda t: lower(trim(t.key, ' ')) = 'owner')[1].value AS owner
    FROM cost_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) = 1
)"""

PROJECT_CHARGEBACK_SQL = _CURRENT_SQL + """,
cells AS (SELECT strftime(day, '%Y-%m') AS month, project, SUM(unblended_cost)::DECIMAL(38,10) AS direct_cost FROM lines GROUP BY ALL),
months AS (
    SELECT month, SUM(direct_cost) FILTER (WHERE project IS NULL) AS pool,
           SUM(direct_cost) FILTER (WHERE project IS NOT NULL AND direct_cost > 0) AS base FROM cells GROUP BY month
),
bills AS (
    SELECT month, project, direct_cost, base,
           CASE WHEN project IS NOT NULL AND direct_cost > 0
                THEN COALESCE(pool, 0)::DOUBLE * (direct_cost::DOUBLE / base::DOUBLE) ELSE 0 END::DOUBLE AS shared_cost
    FROM cells JOIN months USING (month)
)
SELECT month, project, direct_cost, shared_cost, direct_cost::DOUBLE + shared_cost AS total_cost
FROM bills WHERE project IS NOT NULL OR base IS NULL"""

DAILY_COST_SPIKES_SQL = _CURRENT_SQL + """,
days AS (SELECT account_id, service, day, SUM(unblended_cost)::DECIMAL(38,10) AS cost FROM lines GROUP BY ALL),
levels AS (
    SELECT d.account_id, d.service, d.day, d.cost, GREATEST(COALESCE(SUM(e.cost), 0), 0)::DECIMAL(38,10) AS earlier
    FROM days d LEFT JOIN days e ON e.account_id = d.account_id AND e.service IS NOT DISTINCT FROM d.service
                                AND e.day < d.day AND e.day >= d.day - 28
    WHERE d.day >= DATE '2025-07-01' AND d.day < DATE '2026-01-01' GROUP BY ALL
)
SELECT account_id, service, day AS usage_date, cost, earlier::DOUBLE / 28 AS baseline
FROM levels WHERE cost * 28 > earlier * 3 AND (cost - 100) * 28 >= earlier"""

MONTHLY_COST_CHANGES_SQL = _CURRENT_SQL + """,
sums AS (
    SELECT date_trunc('month', day)::DATE AS first, account_id, service, usage_type, pricing_unit,
           SUM(unblended_cost) AS c, COALESCE(SUM(usage_quantity), 0) AS q FROM lines GROUP BY ALL
),
pairs AS (
    SELECT first, account_id, service, usage_type, pricing_unit, SUM(c) AS c, SUM(q) AS q, SUM(c0) AS c0, SUM(q0) AS q0 FROM (
        SELECT first, account_id, service, usage_type, pricing_unit, c, q, 0 AS c0, 0 AS q0 FROM sums
        UNION ALL SELECT (first + INTERVAL 1 MONTH)::DATE, account_id, service, usage_type, pricing_unit, 0, 0, c, q FROM sums)
    WHERE first >= DATE '2025-07-01' AND first < DATE '2026-01-01' GROUP BY ALL
),
effects AS (
    SELECT *, CASE WHEN q > 0 AND q0 > 0 THEN c0::DOUBLE * q::DOUBLE / q0::DOUBLE END AS e FROM pairs
)
SELECT strftime(first, '%Y-%m') AS month, account_id, service, SUM(c0)::DECIMAL(38,10) AS previous_cost, SUM(c)::DECIMAL(38,10) AS cost,
       round(SUM(CASE WHEN e IS NOT NULL THEN e - c0::DOUBLE WHEN q > 0 OR q0 > 0 THEN (c - c0)::DOUBLE ELSE 0 END), 6) AS usage_effect,
       round(SUM(CASE WHEN e IS NOT NULL THEN c::DOUBLE - e ELSE 0 END), 6) AS rate_effect,
       round(SUM(CASE WHEN q > 0 OR q0 > 0 THEN 0 ELSE (c - c0)::DOUBLE END), 6) AS other_effect
FROM effects GROUP BY ALL"""

UNTAGGED_RESOURCES_SQL = _CURRENT_SQL + """
SELECT resource_id, arg_max(account_id, (usage_start, line_id)) AS account_id, 
       arg_max({'v': service}, (usage_start, line_id)).v AS service, arg_max({'v': owner}, (usage_start, line_id)).v AS owner,
       COALESCE(SUM(unblended_cost) FILTER (WHERE project IS NULL), 0)::DECIMAL(38,10) AS untagged_cost, MAX(usage_end) AS last_used
FROM lines WHERE resource_id IS NOT NULL AND day >= DATE '2025-07-01' AND day < DATE '2026-01-01'
GROUP BY resource_id HAVING arg_max(project IS NULL, (usage_start, line_id))"""
