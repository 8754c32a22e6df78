"""Exact medians, quartiles and moments for groups of any size.

Spark's exact percentile buffers all of a group's values in the memory of one task. This module counts equal
values before the shuffle and ranks only the distinct ones. A group with too many distinct values for one task is
bucketed by value range, so even a skewed group holding a third of all rows is distributed across the cluster.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log2,
    signum,
    sqrt,
    try_divide,
    when,
)

from gazelake.functions.statistics import has_multiple_values
from gazelake.operators.groups import split_by_group_size, task_count
from gazelake.operators.sequences import with_running_count
from gazelake.scratch import materialize, session_settings

Position = Callable[[Column], Column]

MAX_VALUES_PER_TASK = 200_000

_BUCKETS_PER_OCTAVE_AND_PARTITION = 32
_SMALLEST_EXPONENT = -1075

# Spark sizes tasks by shuffle bytes, but a count takes about ten times as much space in a task's hash table.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def quantile(probability: float) -> Position:
    """Return a function that gives the 1-based position of the interpolated quantile among n sorted values."""
    return lambda n: 1 + probability * (n - 1)


def lower_hinge(n: Column) -> Column:
    """Return the position of Tukey's lower hinge: the median of the lower half, including the overall median."""
    return floor((n + 3) / 2) / 2


def upper_hinge(n: Column) -> Column:
    return n + 1 - lower_hinge(n)


def value_counts(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Materialize the ``count`` of each ``value`` per group. Null is counted as a value."""
    value = col(value) if isinstance(value, str) else value
    return materialize_counts(df.groupBy(*keys, value.alias("value")).count())


def materialize_counts(counts: DataFrame) -> DataFrame:
    """Materialize an aggregate using small shuffle partitions, as it may have nearly one group per input row."""
    with session_settings(counts.sparkSession, _SMALL_PARTITION_CONF):
        return materialize(counts)


def describe(
    counts: DataFrame, keys: Sequence[str], **positions: Position
) -> DataFrame:
    """Compute ``n``, ``nulls``, ``mean``, ``sd``, ``min``, ``max`` and ``median`` per group of :func:`value_counts`.

    Each entry in ``positions`` adds a column with the value at that position in sorted order. Nulls are counted
    but excluded from the other statistics. Values must be finite and keys must not be null.
    """
    small_groups, large_groups = split_by_group_size(counts, keys, MAX_VALUES_PER_TASK)
    if num_tasks := task_count(counts.sparkSession, counts.count()):
        small_groups = small_groups.repartition(num_tasks, *keys)
    small_group_stats = _describe_ranked(
        _rank_in_single_window(small_groups, keys), keys, positions
    )
    if large_groups is None:
        return small_group_stats
    return small_group_stats.union(
        _describe_ranked(_rank_in_buckets(large_groups, keys), keys, positions)
    )


def _non_null_weight() -> Column:
    return when(col("value").isNotNull(), col("count")).otherwise(0)


def _rank_in_single_window(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = _non_null_weight()
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "preceding": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
            "value_sum": F.sum(col("value") * weight).over(full_window),
        }
    )


def _rank_in_buckets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank values using log-scale buckets, which suit any unit and get narrower with more shuffle partitions."""
    value = col("value")
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed_log2 = signum(value) * (log2(F.abs(value)) - _SMALLEST_EXPONENT)
    chunk = coalesce(
        floor(signed_log2 * (_BUCKETS_PER_OCTAVE_AND_PARTITION * num_partitions)),
        lit(0),
    )
    return with_running_count(
        counts.withColumn("chunk", chunk),
        keys,
        ["value"],
        _non_null_weight(),
        value_sum=value * _non_null_weight(),
    )


def _describe_ranked(
    ranked: DataFrame, keys: Sequence[str], positions: dict[str, Position]
) -> DataFrame:
    value = col("value")
    weight = _non_null_weight()
    n = col("total")
    mean = try_divide("value_sum", n)
    variance = try_divide(F.sum(weight * (value - mean) * (value - mean)), F.max(n) - 1)
    return ranked.groupBy(*keys).agg(
        F.max(n).alias("n"),
        F.sum(col("count") - weight).alias("nulls"),
        F.max(mean).alias("mean"),
        when(has_multiple_values(value), sqrt(variance))
        .when(F.max(n) > 1, 0.0)
        .alias("sd"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *[
            _value_at(position(n)).alias(name)
            for name, position in {"median": quantile(0.5), **positions}.items()
        ],
    )


def _value_at(position: Column) -> Column:
    """Build an aggregate for the value at ``position``, interpolating linearly if the position is fractional."""
    lower = F.max(when(col("preceding") < floor(position), col("value")))
    upper = F.max(when(col("preceding") < ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Sequence[str],
    name_template: str,
) -> DataFrame:
    """Return one row per group with the selected :func:`describe` statistics for each column.

    ``name_template`` builds the output column names from the ``{stat}`` and ``{column}`` placeholders.
    """
    value_cols = [col(column).cast("double").alias(column) for column in columns]
    long_df = df.unpivot(list(keys), value_cols, "measure", "value")
    stats_df = describe(
        value_counts(long_df, [*keys, "measure"], "value"), [*keys, "measure"]
    )
    return stats_df.groupBy(*keys).agg(
        *[
            F.max(when(col("measure") == column, col(stat))).alias(
                name_template.format(stat=stat, column=column)
            )
            for column in columns
            for stat in statistics
        ]
    )
