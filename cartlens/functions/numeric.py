"""Numeric column helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Real division that yields NULL instead of failing when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, exact halves to the even neighbour."""
    return F.bround(x, digits)


def log_strength(count: Column) -> Column:
    """Natural logarithm of a count plus one."""
    return F.log1p(count.cast("double"))


def is_missing(c: Column, floating: bool) -> Column:
    """NULL, or NaN for floating-point columns, as a boolean that is never NULL."""
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()
