"""Exact money arithmetic.

Costs are stored as floating point.  Sums are taken as decimals with two
places so that they do not depend on the order rows are added in, and are
returned as double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
TOTAL = "decimal(30,2)"


def to_cents(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts (NULLs add nothing), 0 when there are none."""
    return F.coalesce(F.sum(to_cents(c)).cast(TOTAL), F.lit(0).cast(TOTAL))


def money_times(count: Column, cost: Column) -> Column:
    """count x cost, exact to the cent."""
    return (count.cast("decimal(20,0)") * to_cents(cost)).cast(TOTAL)


def as_double(c: Column) -> Column:
    return c.cast("double")
