"""Joins and per-group limits that stay parallel under data skew."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gazelake.scratch import materialize

# A task can hash or sort this many samples within a few hundred megabytes.
ROWS_PER_TASK = 500_000

# Above 200 shuffle partitions, every map task sorts its whole output. Let tasks grow up to 8x before exceeding that.
_UNSORTED_RECEIVERS, _MOST_GROWTH = 200, 8

# Number of hash buckets for counting group sizes. Limits memory to a few megabytes per task at any key cardinality.
_SIZE_POOLS = 2**16


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks for ``row_count`` rows, or ``None`` if there are few enough to let Spark decide.

    Spark sizes tasks by shuffle bytes, and samples compress so well that a task would get millions of rows.
    """
    if row_count <= ROWS_PER_TASK:
        return None
    target_tasks = math.ceil(row_count / ROWS_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        min(target_tasks, _UNSORTED_RECEIVERS),
        math.ceil(target_tasks / _MOST_GROWTH),
        num_cores,
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys`` into :func:`task_count` partitions. Assumes few rows per key."""
    num_tasks = task_count(rows.sparkSession, row_count)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group statistics to the rows of each group using null-safe equality.

    Null-safe join keys also give the join its own exchanges, which no adjacent aggregate depends on. Adaptive
    query execution (AQE) requires this to split a skewed partition across multiple tasks.
    """
    key_aliases = {key: f"group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        group_stats.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _will_be_broadcast(table: DataFrame) -> bool:
    """Apply the planner's broadcast size check, which only materialized tables and their projections pass."""
    size_in_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) <= broadcast_limit(table.sparkSession)


def _with_salt(rows: DataFrame, spread: Sequence[Column | str]) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("salt", pmod(xxhash64(*spread), lit(num_salts)))


def join_salted(
    rows: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    spread: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run :func:`join_group_stats` with salted join keys, unless Spark will broadcast ``group_stats``.

    Rows are salted by the ``spread`` columns, and a group's statistics are replicated only for the salts that
    occur in its rows. A skewed group is thus spread across all tasks, while a small group needs at most one
    replica per row. The key and ``spread`` columns of ``rows`` are read twice.
    """
    if _will_be_broadcast(group_stats):
        return join_group_stats(rows, group_stats, keys, how)
    salted = _with_salt(rows, spread)
    replicated_stats = join_group_stats(
        salted.select(*keys, "salt").distinct(), group_stats, keys
    )
    return join_group_stats(salted, replicated_stats, [*keys, "salt"], how).drop("salt")


@contextmanager
def arranged_for_joins(
    rows: DataFrame,
    like: DataFrame,
    keys: Sequence[str],
    spread: Sequence[Column | str],
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that performs :func:`join_salted` against tables about the size of ``like``.

    Unless ``like`` can be broadcast, the rows are shuffled once and cached with that partitioning; lost
    partitions are recomputed. Keys must not be null.
    """
    if _will_be_broadcast(like):
        yield lambda group_stats: rows.join(group_stats, list(keys))
        return
    salted = _with_salt(rows, spread).repartition(*keys, "salt").persist()
    try:
        salted.count()
        salted_keys = materialize(salted.select(*keys, "salt").distinct())
        yield lambda group_stats: salted.join(
            join_group_stats(salted_keys, group_stats, keys).hint("shuffle_hash"),
            salted_keys.columns,
        )
    finally:
        salted.unpersist()


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups with at most ``limit`` rows and larger groups (``None`` if there are none).

    Sizes are counted eagerly, so ``rows`` should be materialized. A group cannot be larger than its hash bucket,
    so only groups in buckets above the limit are counted individually.
    """
    bucket = pmod(xxhash64(*keys), lit(_SIZE_POOLS))
    is_large = col("count") > limit
    large_buckets = [
        bucket_id
        for bucket_id, _ in rows.groupBy(bucket).count().where(is_large).collect()
    ]
    if not large_buckets:
        return rows, None
    large_keys = materialize(
        rows.where(bucket.isin(large_buckets))
        .groupBy(*keys)
        .count()
        .where(is_large)
        .select(*keys)
    )
    if large_keys.isEmpty():
        return rows, None
    return join_group_stats(rows, large_keys, keys, "left_anti"), join_group_stats(
        rows, large_keys, keys, "left_semi"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, as long as it does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= count)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(rows, keys, order_by, 1).drop("place")
