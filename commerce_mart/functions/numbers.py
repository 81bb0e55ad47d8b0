"""Sums and ratios that do not depend on row order and never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, defaulting to 0. Decimals stay decimals, so monetary amounts are exact."""
    return coalesce_zero(F.sum(value))


def as_double(value: Column | str) -> Column:
    """Cast a value to double. A column passed by name keeps its name."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def is_finite(col_name: str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(col_name) < float("inf")
