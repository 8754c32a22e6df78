"""Iterative outlier removal (sigma clipping)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pandas_udf,
    sqrt,
    struct,
    try_divide,
    when,
)

from gazelake.functions.statistics import has_multiple_values
from gazelake.models.iteration import iterate_until_converged
from gazelake.operators.distributions import MAX_VALUES_PER_TASK, describe
from gazelake.operators.groups import join_group_stats, split_by_group_size
from gazelake.schemas import DOUBLE, INT, LONG, schema
from gazelake.scratch import materialize

# Prevents floating-point error from removing a value that lies exactly on the threshold.
_TOLERANCE = 1e-9

_TRIM_STATS_SCHEMA = schema(
    n=LONG,
    rounds=INT,
    kept=LONG,
    kept_min=DOUBLE,
    kept_max=DOUBLE,
    kept_mean=DOUBLE,
    kept_sd=DOUBLE,
)


def trim_outliers(
    counts: DataFrame,
    keys: Sequence[str],
    num_stddevs: float = 3.0,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Trim each group of value counts until all values are within ``num_stddevs`` of the mean, and summarize them.

    Trackers report pupil size in coarse steps, so a histogram is small regardless of session length and can be
    trimmed in a single UDF call. Histograms too large for one task are trimmed with one Spark pass per iteration.
    """
    keys = list(keys)
    small_groups, large_groups = split_by_group_size(
        counts.dropna(subset="value"), keys, max_values_per_task
    )
    trimmed = _trim_with_udf(small_groups, keys, num_stddevs)
    return (
        trimmed
        if large_groups is None
        else trimmed.unionByName(_trim_iteratively(large_groups, keys, num_stddevs))
    )


def _trim_with_udf(counts: DataFrame, keys: list[str], num_stddevs: float) -> DataFrame:
    def trim_histogram(values: np.ndarray, weights: np.ndarray) -> tuple:
        n, rounds = weights.sum(), 0
        while True:
            kept_count = weights.sum()
            min_value = values.min()
            mean = min_value + np.average(values - min_value, weights=weights)
            sd = np.sqrt(
                (weights * (values - mean) ** 2).sum() / max(kept_count - 1, 1)
            )
            is_inlier = np.abs(values - mean) <= num_stddevs * sd + _TOLERANCE
            if is_inlier.all():
                return (
                    n,
                    rounds,
                    kept_count,
                    min_value,
                    values.max(),
                    mean,
                    sd if kept_count > 1 else None,
                )
            values = values[is_inlier]
            weights = weights[is_inlier]
            rounds = rounds + 1

    @pandas_udf(_TRIM_STATS_SCHEMA)
    def trim_histograms(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(trim_histogram, values, weights), columns=_TRIM_STATS_SCHEMA.names
        )

    histograms = counts.groupBy(keys).agg(
        collect_list(struct("value", "count")).alias("bars")
    )
    return histograms.withColumn(
        "figures", trim_histograms("bars.value", "bars.count")
    ).select(*keys, "figures.*")


def _trim_iteratively(
    counts: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    value, count = col("value"), col("count")

    def is_inlier(candidate: Column) -> Column:
        return (
            F.abs(candidate - col("kept_mean"))
            <= num_stddevs * coalesce("kept_sd", lit(0.0)) + _TOLERANCE
        )

    def trim_once(state: DataFrame) -> DataFrame:
        # Center the values on the median to avoid catastrophic cancellation in the variance.
        offset = value - col("median")
        kept_count = F.sum(count)
        mean_offset = F.sum(count * offset) / kept_count
        variance = try_divide(
            F.sum(count * offset * offset) - kept_count * mean_offset * mean_offset,
            kept_count - 1,
        )
        return (
            join_group_stats(counts, state, keys)
            .where(value.between(col("kept_min"), col("kept_max")) & is_inlier(value))
            .groupBy(*keys, "n", "median")
            .agg(
                (F.max("rounds") + (kept_count < F.max("kept")).cast("int")).alias(
                    "rounds"
                ),
                kept_count.alias("kept"),
                F.min(value).alias("kept_min"),
                F.max(value).alias("kept_max"),
                (col("median") + mean_offset).alias("kept_mean"),
                when(has_multiple_values(value), sqrt(variance))
                .when(kept_count > 1, 0.0)
                .alias("kept_sd"),
            )
            .withColumn(
                "settled", is_inlier(col("kept_min")) & is_inlier(col("kept_max"))
            )
        )

    initial_state = describe(counts, keys).withColumnsRenamed(
        {stat: f"kept_{stat}" for stat in ("min", "max", "mean", "sd")}
    )
    initial_state = materialize(
        initial_state.withColumns({"rounds": lit(0), "kept": col("n")})
    )
    return iterate_until_converged(initial_state, trim_once).select(
        *keys, *_TRIM_STATS_SCHEMA.names
    )
