"""Cost aggregates: monthly cells, charges and refunds, summaries and KPIs.

A *cell* is one month and service (optionally per account) with its summed
cost. The refund test is applied to summed cells, never to single lines, so a
credit netted by a charge in the same cell gives no refund, and organization
refunds need not equal the sum of account refunds.

All sums are exact ``decimal(38,10)``; a group of nulls sums to 0. Every
aggregate here is a hash aggregate with a map-side partial step, so a hot
account or service is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.dates import calendar_months
from skyfold.functions.money import SUM_TYPE, zero, money_sum, narrow, negate

COST_MEASURES = ("amortized_cost", "unblended_cost", "usage_quantity")
REFUND_SERIES = "Refunds/Credits"


def monthly_service_cost(lines: DataFrame, by: Sequence[str] = (),
                         measures: Sequence[str] = COST_MEASURES) -> DataFrame:
    """Sum each measure per ``by`` keys, month and service (a null service is
    its own group; names compare exactly)."""
    return (lines.groupBy(*by, "month", "service")
                 .agg(*[money_sum(m).alias(m) for m in measures]))


def cost_cells(lines: DataFrame, measure: str = "amortized_cost", by: Sequence[str] = ()) -> DataFrame:
    """Cells ``(*by, month, service, cost)`` summed on one measure."""
    return lines.groupBy(*by, "month", "service").agg(money_sum(measure).alias("cost"))


def refund_of(amount: Column | str) -> Column:
    """``-amount`` when the summed amount is negative, else 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(amount < 0, negate(amount)).otherwise(zero())


def with_refund(cells: DataFrame, amount: str = "amortized_cost") -> DataFrame:
    return cells.withColumn("refund", refund_of(amount))


def with_month_bounds(cells: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``start_date`` and ``end_date`` of each cell's month, clipped to the period."""
    first = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    return (cells.withColumn("start_date", F.greatest(first, F.lit(start)))
                 .withColumn("end_date", F.least(F.add_months(first, 1), F.lit(end))))


def monthly_charges(cells: DataFrame) -> DataFrame:
    """Cells with cost 0 or more, zero cells included."""
    return cells.where(F.col("cost") >= 0).select("month", "service", F.col("cost").alias("charges"))


def monthly_refunds(cells: DataFrame) -> DataFrame:
    """Sum of the negative cells of each month, as one refunds series."""
    return (cells.where(F.col("cost") < 0)
                 .groupBy("month")
                 .agg(money_sum("cost").alias("refunds"))
                 .select("month", F.lit(REFUND_SERIES).alias("category"), "refunds"))


def split_charges_refunds(cells: DataFrame) -> DataFrame:
    """Label every cell ``charge`` (cost >= 0) or ``refund`` (cost < 0)."""
    kind = F.when(F.col("cost") >= 0, F.lit("charge")).otherwise(F.lit("refund"))
    return cells.select("month", "service", "cost", kind.alias("kind"))


def monthly_net_totals(cells: DataFrame, keep_refund_only: bool = False) -> DataFrame:
    """Charges, refunds and net per month.

    By default a month holding only negative cells is left out, as the chart
    series does; ``keep_refund_only`` keeps it (charges 0). Net is summed
    directly rather than added, so it stays exact at full scale.
    """
    is_charge = F.col("cost") >= 0
    totals = (cells.groupBy("month")
                   .agg(money_sum(F.when(is_charge, F.col("cost")).otherwise(zero())).alias("charges"),
                        money_sum(F.when(~is_charge, F.col("cost")).otherwise(zero())).alias("refunds"),
                        money_sum("cost").alias("net"),
                        F.count_if(is_charge).alias("_charge_cells")))
    if not keep_refund_only:
        totals = totals.where(F.col("_charge_cells") > 0)
    return totals.drop("_charge_cells")


def service_summary_with_total(cells: DataFrame) -> DataFrame:
    """Per service: amortized cost, refund (tested per cell) and unblended cost,
    highest amortized first (ties by name, null first), then a ``TOTAL`` row.

    One ``rollup`` gives the service rows and the grand total; ``grouping``
    tells the total apart from a null service. No input rows give no rows.
    """
    rolled = (cells.withColumn("refund", refund_of("amortized_cost"))
                   .rollup("service")
                   .agg(money_sum("amortized_cost").alias("amortized_cost"),
                        money_sum("refund").alias("refund"),
                        money_sum("unblended_cost").alias("unblended_cost"),
                        F.grouping("service").alias("_total")))
    is_total = F.col("_total") == 1
    order = Window.orderBy(F.col("_total").asc(), F.col("amortized_cost").desc(),
                           F.col("service").asc_nulls_first())
    return (rolled.withColumn("rank", F.row_number().over(order).cast("int"))
                  .select("rank",
                          F.when(is_total, F.lit("TOTAL")).otherwise(F.col("service")).alias("service"),
                          is_total.alias("is_total"),
                          "amortized_cost", "refund", "unblended_cost"))


def distinct_with_null(c: str) -> Column:
    """Distinct values of a column, a null counting as one value."""
    return (F.count_distinct(F.col(c))
            + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))).cast("long")


def cost_kpis(lines: DataFrame, start: dt.date, end: dt.date, by: Sequence[str] = ()) -> DataFrame:
    """Total net amortized cost, average per calendar month of the period and
    distinct services (zero-cost and refund services included)."""
    months = calendar_months(start, end)
    return (lines.groupBy(*by)
                 .agg(money_sum("amortized_cost").alias("total_cost"),
                      distinct_with_null("service").alias("services"))
                 .select(*by, "total_cost", F.lit(months).cast("int").alias("months"),
                         (F.col("total_cost").cast("double") / F.lit(months)).alias("average_monthly_cost"),
                         "services"))


def account_kpis(lines: DataFrame, measure: str = "unblended_cost") -> DataFrame:
    """Per account: total, distinct months with lines, average over those
    months, and distinct services (unfolded)."""
    cells = cost_cells(lines, measure, by=("account_id",))
    return (cells.groupBy("account_id")
                 .agg(money_sum("cost").alias("total_cost"),
                      F.count_distinct("month").alias("months"),
                      distinct_with_null("service").alias("services"))
                 .select("account_id", "total_cost", "months",
                         (F.col("total_cost").cast("double") / F.col("months")).alias("average_monthly_cost"),
                         "services"))


def portfolio_kpis(folded: DataFrame) -> DataFrame:
    """Cross-account figures from folded monthly rows ``(month, service,
    account_id, cost)``: total, average per month with data (0 with none),
    distinct accounts and distinct folded labels (``Other`` counts once)."""
    return (folded.agg(money_sum("cost").alias("total_cost"),
                       F.count_distinct("month").alias("months"),
                       F.count_distinct("account_id").alias("accounts"),
                       distinct_with_null("service").alias("services"))
                  .select("total_cost", "months",
                          F.when(F.col("months") > 0, F.col("total_cost").cast("double") / F.col("months"))
                           .otherwise(F.lit(0.0)).alias("average_monthly_cost"),
                          "accounts", "services"))


def significant_segments(cells: DataFrame, by: Sequence[str] = ("account_id",),
                         fractions: Sequence[tuple[str, int]] = (("over_5pct", 20), ("over_10pct", 10))) -> DataFrame:
    """Flag cells worth a chart label: ``cost > peak / d`` for each divisor
    ``d`` (20 is 5 %, 10 is 10 %), strictly, where ``peak`` is the largest
    monthly total of the report (per ``by``). False when the peak is 0 or less.

    The comparison is made as ``cost * d > peak`` on exact decimals.
    """
    per_month = Window.partitionBy(*by, "month")
    per_report = Window.partitionBy(*by)
    out = (cells.withColumn("month_total", F.sum("cost").over(per_month).cast(SUM_TYPE))
                .withColumn("peak", F.max("month_total").over(per_report)))
    for name, divisor in fractions:
        out = out.withColumn(name, (F.col("peak") > 0) & (narrow("cost") * F.lit(divisor) > narrow("peak")))
    return out


def stacked_offsets(series: DataFrame, ranked: DataFrame, label_above: float = 50,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Stacking positions of a monthly chart (one chart per ``by``).

    ``series`` is ``(*by, month, category, cost)`` and ``ranked`` is ``(*by,
    category, rank)``. Every month with data gets every category (cost 0 when
    absent); ``bottom`` is the cost of the categories ranked before it in the
    month and ``middle`` the label position. Both inputs are small aggregates.
    """
    r = ranked.select(*by, F.col("category").alias("_category"), "rank")
    cond = series["category"].eqNullSafe(r["_category"])
    for c in by:
        cond = cond & (series[c] == r[c])
    cells = series.join(r, cond).select(*[series[c] for c in by], "month", "rank", "cost")
    # Every ranked category holds at least one cell, so the largest rank seen
    # in a chart is its number of categories.
    months = (cells.withColumn("_k", F.max("rank").over(Window.partitionBy(*by)))
                   .groupBy(*by, "month").agg(F.max("_k").alias("_k"))
                   .select(*by, "month", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("rank")))
    grid = (months.join(cells, [*by, "month", "rank"], "left")
                  .join(r.withColumnRenamed("_category", "category"), [*by, "rank"])
                  .withColumn("cost", F.coalesce(F.col("cost"), zero())))
    below = Window.partitionBy(*by, "month").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    bottom = F.coalesce(F.sum(narrow("cost")).over(below), F.lit(0)).cast(SUM_TYPE)
    return (grid.withColumn("bottom", bottom)
                .withColumn("middle", (narrow("bottom") + narrow("cost") / F.lit(2)).cast(SUM_TYPE))
                .withColumn("show_label", F.col("cost") > F.lit(label_above))
                .select(*by, "month", "category", "cost", "bottom", "middle", "show_label", "rank"))


def align_monthly_refunds(cells: DataFrame) -> DataFrame:
    """Refunds of each month beside its charges, 0 where a side is absent,
    months holding only refunds kept. One conditional aggregation does what a
    full outer join of the two monthly series would."""
    return monthly_net_totals(cells, keep_refund_only=True)
