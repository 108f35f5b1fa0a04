"""Exact money arithmetic.

Money columns hold doubles with two decimal places. Summing doubles gives results that depend
on the order of the additions, which differs between runs, partitionings and engines. Summing
the values as decimals is exact and order-free; the result is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision and scale of a money value: up to 16 digits before the point, two after.
MONEY = "decimal(18,2)"


def as_money(col: Column | str) -> Column:
    """The value as an exact two-decimal number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def exact_sum(col: Column | str) -> Column:
    """Sum of the non-NULL values, computed exactly and returned as a double; NULL if none."""
    return F.sum(as_money(col)).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Exact sum divided by the number of non-NULL values, as a double; NULL if none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(as_money(c)).cast("double"), F.count(c).cast("double"))
