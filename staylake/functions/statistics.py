"""Bivariate aggregates, computed over rows where both values are non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PAIRS = 3

# Relative tolerance below which differences between means are treated as summation-order error.
VARIATION_TOLERANCE = 1e-11


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's correlation, or null for fewer than three pairs or a constant x or y."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.try_divide(_covariance(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def slope(x: Column, y: Column) -> Column:
    """Return the least-squares slope of y on x, or null whenever the correlation is null."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.try_divide(_covariance(x, y), F.var_pop(x))


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def _covariance(x: Column, y: Column) -> Column:
    return F.when(
        (F.count(x) >= MIN_PAIRS) & _has_variation(x) & _has_variation(y),
        F.covar_pop(x, y),
    )


def _has_variation(value: Column) -> Column:
    return F.max(value) - F.min(value) > VARIATION_TOLERANCE * F.max(F.abs(value))
