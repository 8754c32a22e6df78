"""Iteratively fit one model per group, processing all groups together in each iteration."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gazelake.scratch import materialize

MAX_ITERATIONS = 1000


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to the per-group state until it marks every group as converged in the ``settled`` column.

    Converged groups are excluded from later iterations. Each iteration is materialized, so losing an executor
    requires recomputing at most one.
    """
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        state = materialize(step(state))
        converged_dfs.append(state.where("settled"))
        state = state.where(~col("settled"))
        if state.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs).drop("settled")
    raise RuntimeError(f"some groups have not settled after {MAX_ITERATIONS} passes")
