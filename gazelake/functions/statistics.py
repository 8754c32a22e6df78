"""Aggregates that return null for undefined statistics, instead of raising an error or returning floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, lit, stddev_pop, try_divide, when

# For groups of bounded size only: Spark's exact median holds a group's distinct values in memory.
DESCRIPTIVE_STATS = {
    "mean": "avg",
    "median": "median",
    "min": "min",
    "max": "max",
    "sd": "stddev_samp",
}


def has_multiple_values(value: Column) -> Column:
    """Return true if the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null with fewer than three pairs or a constant column."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        (count(x) >= 3) & has_multiple_values(x) & has_multiple_values(y),
        clamp(r, lit(-1.0), lit(1.0)),
    )


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
