"""Grid and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snap(coordinate: Column | str, step: float = 0.5) -> Column:
    """Nearest grid point on a ``step``-degree grid, exact halves to even (52.25 -> 52.0)."""
    c = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return F.bround(c / F.lit(step), 0) * F.lit(step)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Capacity-weighted mean as an aggregate.

    The numerator skips rows whose value is NULL, but their weight stays in the
    denominator, so missing values pull the mean toward zero. NULL when every
    value is NULL or the weights sum to zero.
    """
    return F.try_divide(F.sum(value * weight), F.sum(weight))
