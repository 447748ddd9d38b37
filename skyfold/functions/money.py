"""Exact money arithmetic and the dollar labels the reports print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Result type of every money sum: sum(decimal(28,10)) widens to (38,10).
SUM_TYPE = T.DecimalType(38, 10)
# Operand type for arithmetic between sums. Adding or scaling two (38,10)
# values would make Spark drop scale; narrowing first keeps all 10 decimals.
WORK_TYPE = T.DecimalType(30, 10)



def zero() -> Column:
    """Exact zero of the sum type."""
    return F.lit(0).cast(SUM_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum with nulls as 0; 0 (not null) for a group of nulls."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), zero()).cast(SUM_TYPE)


def narrow(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(WORK_TYPE)


def plus(a: Column | str, b: Column | str) -> Column:
    """Exact ``a + b`` of two sums, typed ``decimal(38,10)``."""
    return (narrow(a) + narrow(b)).cast(SUM_TYPE)


def minus(a: Column | str, b: Column | str) -> Column:
    """Exact ``a - b`` of two sums, typed ``decimal(38,10)``."""
    return (narrow(a) - narrow(b)).cast(SUM_TYPE)


def negate(a: Column | str) -> Column:
    return (-narrow(a)).cast(SUM_TYPE)


def _grouped(amount: Column) -> Column:
    # format_number rounds half-even and groups thousands with commas.
    return F.format_number(amount, 2)


def kpi_label(amount: Column) -> Column:
    """``$1,234.50``; a negative amount prints as ``$-1,234.50``."""
    return F.concat(F.lit("$"), _grouped(amount))


def refund_label(amount: Column) -> Column:
    """``-$12.00``: the absolute amount after a minus and a dollar sign."""
    return F.concat(F.lit("-$"), _grouped(F.abs(amount)))


def whole_dollar_label(amount: Column) -> Column:
    """Whole dollars truncated toward zero, comma grouped: ``$1,234``, ``$-12``."""
    return F.concat(F.lit("$"), F.format_number(amount.cast("long"), 0))
