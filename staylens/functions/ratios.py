"""Ratio expressions with explicit division-by-zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero (the convention for precision and recall)."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
