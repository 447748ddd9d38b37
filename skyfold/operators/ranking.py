"""Top-N folds and rankings of services and accounts.

Rankings run on small aggregates (one row per service or account). The fold
itself is a join of the cell table with the service-to-label mapping; Spark
turns it into a broadcast join at run time when the mapping is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.money import money_sum, narrow
from skyfold.session import job_dir
from skyfold.sinks.reports import stage

OTHERS = "Others"
OTHER = "Other"


def by_total_then_name(total: str, name: str) -> list[Column]:
    """Highest total first, ties by name ascending with null first."""
    return [F.col(total).desc(), F.col(name).asc_nulls_first()]


def rank_services(cells: DataFrame, measure: str = "cost", key: str = "service",
                  by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, service, total, rank)``, rank 1 the highest total, per ``by``
    (for example per account) or over all cells."""
    totals = cells.groupBy(*by, key).agg(money_sum(measure).alias("total"))
    order = Window.partitionBy(*by).orderBy(*by_total_then_name("total", key))
    return totals.withColumn("rank", F.row_number().over(order))


def _apply_labels(cells: DataFrame, labels: DataFrame, key: str = "service", by: tuple[str, ...] = ()) -> DataFrame:
    cond = cells[key].eqNullSafe(labels["_service"])
    for c in by:
        cond = cond & (cells[c] == labels[f"_{c}"])
    joined = cells.join(labels, cond)
    return joined.drop("_service", *[f"_{c}" for c in by])


def top_services_with_others(cells: DataFrame, n: int = 9, other: str = OTHERS, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly charges of the ``n`` services with the highest charges; the rest
    summed as ``other``. Negative cells are left out entirely. With ``by``
    (such as ``("account_id",)``) every report gets its own top ``n``.

    A service that is itself named ``other`` counts to the rest.

    Returns ``(*by, month, category, cost, is_other)``.
    """
    charges = cells.where(F.col("cost") >= 0)
    ranked = rank_services(charges, by=by)
    labels = ranked.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("service").alias("_service"),
                           F.when(F.col("rank") <= n, F.col("service")).otherwise(F.lit(other)).alias("category"),
                           ((F.col("rank") > n) | F.coalesce(F.col("service") == other, F.lit(False))).alias("is_other"))
    return (_apply_labels(charges, labels, by=by)
            .groupBy(*by, "month", "category", "is_other")
            .agg(money_sum("cost").alias("cost")))


def rank_categories(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Order chart categories by total, highest first and ties by name, with
    the remainder category always last (per ``by``). ``series`` is the output
    of :func:`top_services_with_others`."""
    totals = series.groupBy(*by, "category", "is_other").agg(money_sum("cost").alias("total"))
    order = Window.partitionBy(*by).orderBy(F.col("is_other").asc(), *by_total_then_name("total", "category"))
    return totals.withColumn("rank", F.row_number().over(order).cast("int"))


def fold_labels(cells: DataFrame, n: int = 8, keep_refunds: bool = True, other: str = OTHER,
                measure: str = "cost", per: tuple[str, ...] = ()) -> DataFrame:
    """Map each service to its label: the top ``n`` by total keep their name,
    the rest become ``other``, except (with ``keep_refunds``) names starting
    with ``refund`` in any case. ``per`` ranks within each report (such as
    ``("request_id",)``). Returns ``(*_per, _service, label)``."""
    ranked = rank_services(cells, measure, by=per)
    keep = F.col("rank") <= n
    if keep_refunds:
        keep = keep | F.coalesce(F.lower(F.col("service")).startswith("refund"), F.lit(False))
    return ranked.select(*[F.col(c).alias(f"_{c}") for c in per], F.col("service").alias("_service"),
                         F.when(keep, F.col("service")).otherwise(F.lit(other)).alias("label"))


def fold_services(cells: DataFrame, n: int = 8, keep_refunds: bool = True, other: str = OTHER,
                  by: tuple[str, ...] = ("month", "account_id", "unit"), per: tuple[str, ...] = ()) -> DataFrame:
    """Relabel services by :func:`fold_labels` and re-sum ``cost`` per ``by``
    and label. The label replaces the ``service`` column."""
    labels = fold_labels(cells, n, keep_refunds, other, per=per)
    return (_apply_labels(cells, labels, by=per)
            .groupBy(*per, *by, F.col("label").alias("service"))
            .agg(money_sum("cost").alias("cost")))


def top_labels(folded: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` labels with the highest total, ranked from 1 (ties by label)."""
    totals = folded.groupBy("service").agg(money_sum("cost").alias("cost"))
    order = Window.orderBy(*by_total_then_name("cost", "service"))
    return (totals.withColumn("rank", F.row_number().over(order).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("rank", "service", "cost"))


def shares_of_top(top: DataFrame, decimals: int = 1) -> DataFrame:
    """Share of each top label in the sum of the top labels, in percent,
    rounded half up; null when that sum is 0. ``top`` has at most k rows."""
    whole = F.sum(narrow("cost")).over(Window.partitionBy())
    share = F.round(F.try_divide(narrow("cost") * F.lit(100), whole), decimals).cast("double")
    return top.withColumn("share_pct", share)


def account_top_services(cells: DataFrame, n: int = 8, other: str = OTHER) -> DataFrame:
    """Per account, its ``n`` largest services by total; the rest are added to
    ``other``. A service literally named ``other`` among the first ``n`` is
    merged with the remainder, so per-account totals are conserved."""
    totals = cells.groupBy("account_id", "service").agg(money_sum("cost").alias("total"))
    order = Window.partitionBy("account_id").orderBy(*by_total_then_name("total", "service"))
    label = F.when(F.row_number().over(order) <= n, F.col("service")).otherwise(F.lit(other))
    return (totals.withColumn("label", label)
                  .groupBy("account_id", F.col("label").alias("service"))
                  .agg(money_sum("total").alias("cost")))


def rank_accounts(totals: DataFrame, ascending: bool = False) -> DataFrame:
    """Rank ``(account_id, total_cost)`` rows, 1 the highest total (or the
    lowest with ``ascending``), ties by account id."""
    first = F.col("total_cost").asc() if ascending else F.col("total_cost").desc()
    order = Window.orderBy(first, F.col("account_id").asc())
    return totals.withColumn("rank", F.row_number().over(order).cast("int"))


def account_monthly_top_services(cells: DataFrame, n: int = 8, other: str = OTHER) -> DataFrame:
    """Monthly cells ``(account_id, month, service, cost)`` relabelled by each
    account's own top ``n`` services over the period (the rest as ``other``)
    and re-summed per account, month and label."""
    ranked = rank_services(cells, by=("account_id",))
    labels = ranked.select(F.col("account_id").alias("_account_id"), F.col("service").alias("_service"),
                           F.when(F.col("rank") <= n, F.col("service")).otherwise(F.lit(other)).alias("label"))
    return (_apply_labels(cells, labels, by=("account_id",))
            .groupBy("account_id", "month", F.col("label").alias("service"))
            .agg(money_sum("cost").alias("cost")))


def row_numbers(df: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``row_number``, exact per ``group`` in ``order``, for groups of any size.

    Rows are sorted by range over all tasks, so a large group spreads over many
    of them, also when most of its rows tie in the first column of ``order``.
    Each task numbers its own rows, and the few counts per task and group say
    what to add. The sorted rows are written once under the shared folder.
    """
    keys = [F.col(group).asc(), *order]
    placed = stage(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()),
                   f"{job_dir(df.sparkSession, 'row_numbers', fresh=True)}/rows")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return (placed.join(tasks, placed[group].eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of")))
            .withColumn("row_number", (F.col("_at") - F.col("_first") + F.col("_before") + 1).cast("int"))
            .select(*df.columns, "row_number"))
