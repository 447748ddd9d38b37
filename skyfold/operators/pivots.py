"""Wide report tables.

A pivot's columns depend on the data, so every pivot here is given its values
explicitly: months come from the report period, categories from a ranking of
at most ``n + 1`` rows. Pivots are the last step, on small aggregates; the
chart series stay in long form everywhere else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.money import SUM_TYPE, WORK_TYPE, zero

NO_NAME = "(no service)"


def period_months(start: dt.date, end: dt.date) -> list[str]:
    """``YYYY-MM`` of every month overlapping ``[start, end)``."""
    months, y, m = [], start.year, start.month
    while dt.date(y, m, 1) < end:
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def service_month_pivot(details: DataFrame, start: dt.date, end: dt.date,
                        measure: str = "amortized_cost",
                        heading: str = "{month} (Total Amortized Cost ($))") -> DataFrame:
    """Service by month breakdown; months without cost stay empty (null)."""
    months = period_months(start, end)
    wide = details.groupBy("service").pivot("month", months).agg(F.sum(measure))
    return wide.select("service", *[F.col(f"`{m}`").alias(heading.format(month=m)) for m in months])


def month_category_pivot(series: DataFrame, ranked: DataFrame) -> DataFrame:
    """Month by category chart table, columns in rank order, gaps 0.

    Pivots on the category rank (an integer) and renames afterwards, so names
    with spaces, symbols or a null service are safe as headings.
    """
    order = ranked.orderBy("rank").select("rank", "category").collect()
    ranks = [r["rank"] for r in order]
    cells = series.join(ranked.select("category", "rank"), series["category"].eqNullSafe(ranked["category"]))
    wide = cells.groupBy("month").pivot("rank", ranks).agg(F.sum("cost"))
    columns = [F.coalesce(F.col(f"`{r['rank']}`"), zero()).alias(r["category"] if r["category"] is not None else NO_NAME)
               for r in order]
    return wide.select("month", *columns)


def account_period_pivot(folded: DataFrame, months: list[str], by: tuple[str, ...] = ("account_id", "service"),
                         label_format: str = "MMMM yyyy") -> DataFrame:
    """Per account (and service), one column per month labelled like
    ``November 2024`` with a ``Total`` first; gaps 0."""
    wide = folded.groupBy(*by).pivot("month", months).agg(F.sum("cost"))
    labels = [dt.datetime.strptime(m, "%Y-%m").strftime("%B %Y") for m in months]
    filled = [F.coalesce(F.col(f"`{m}`"), zero()) for m in months]
    total = F.lit(0).cast(WORK_TYPE)
    for c in filled:
        total = (total + c.cast(WORK_TYPE)).cast(WORK_TYPE)
    return wide.select(*by, total.cast(SUM_TYPE).alias("Total"), *[c.alias(label) for c, label in zip(filled, labels)])
