"""Detect runs of consecutive samples that match a condition (gaps and islands) in recordings of any length.

There are three steps, and the caller filters between the first two:

1. :func:`with_chunk_position` marks every sample's position within a chunk of about a minute.
2. :func:`partial_runs` aggregates the matching samples into one partial run per run and chunk.
3. :func:`merge_partial_runs` merges partial runs that are adjacent across chunk boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lag,
    max_by,
    min_by,
    try_subtract,
    when,
)

from gazelake.operators.sequences import SAMPLE_CHUNK_BITS, with_chunk


def with_chunk_position(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``chunk``, the previous sample's timestamp within the chunk, and a flag for the chunk's last sample.

    Rows are deduplicated by keys and timestamp.
    """
    time = col("timestamp_ms")
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(time)
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_chunk(samples)
        .withColumns(
            {
                "previous_ms": lag(time).over(chunk_window),
                "closes_chunk": time == F.max(time).over(full_window),
            }
        )
        .where(~time.eqNullSafe(col("previous_ms")))
    )


def partial_runs(
    matches: DataFrame,
    keys: Sequence[str],
    max_step_ms: int,
    sums: Sequence[str] = (),
    ends: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run and chunk. A run ends at a non-matching sample or at a step above ``max_step_ms``.

    Each partial run has ``start_ms``, ``end_ms``, ``samples``, the total of each column in ``sums``, and the
    ``first_`` and ``last_`` values of each column in ``ends``.
    """
    if max_step_ms >= 2**SAMPLE_CHUNK_BITS:
        raise ValueError(f"a step of {max_step_ms} ms could leap over a whole chunk")
    time = col("timestamp_ms")
    previous = col("previous_ms")
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(time)
    continues_run = (lag(time).over(chunk_window) == previous) & (
        time - previous <= max_step_ms
    )
    return (
        _with_run_start(matches, chunk_window, continues_run, time)
        .groupBy(*keys, "chunk", col("run_start").alias("start_ms"))
        .agg(
            F.max(time).alias("end_ms"),
            count("*").alias("samples"),
            bool_or(previous.isNull()).alias("opens_chunk"),
            bool_or("closes_chunk").alias("closes_chunk"),
            *[F.sum(name).alias(name) for name in sums],
            *[min_by(name, time).alias(f"first_{name}") for name in ends],
            *[max_by(name, time).alias(f"last_{name}") for name in ends],
        )
    )


def merge_partial_runs(
    partials: DataFrame,
    keys: Sequence[str],
    max_step_ms: int,
    sums: Sequence[str] = (),
    ends: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run. Only partial runs at chunk boundaries (at most two per chunk) share a group-wide window."""
    start = col("start_ms")
    opens_chunk = col("opens_chunk")
    closes_chunk = col("closes_chunk")
    keyed_partials = partials.withColumn(
        "lane", when(~opens_chunk & ~closes_chunk, col("chunk"))
    )
    window = Window.partitionBy(*keys, "lane").orderBy(start)
    step = try_subtract(start, lag("end_ms").over(window))
    return (
        _with_run_start(
            keyed_partials,
            window,
            opens_chunk & lag(closes_chunk).over(window) & (step <= max_step_ms),
            start,
        )
        .groupBy(*keys, "lane", "run_start")
        .agg(
            F.max("end_ms").alias("end_ms"),
            *[F.sum(name).alias(name) for name in ("samples", *sums)],
            *[min_by(f"first_{name}", start).alias(f"first_{name}") for name in ends],
            *[max_by(f"last_{name}", start).alias(f"last_{name}") for name in ends],
        )
        .drop("lane")
        .withColumnRenamed("run_start", "start_ms")
    )


def collapse_runs(
    matches: DataFrame,
    keys: Sequence[str],
    max_step_ms: int,
    sums: Sequence[str] = (),
    ends: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`partial_runs` followed by :func:`merge_partial_runs`."""
    return merge_partial_runs(
        partial_runs(matches, keys, max_step_ms, sums, ends),
        keys,
        max_step_ms,
        sums,
        ends,
    )


def _with_run_start(
    df: DataFrame, window: WindowSpec, continues_run: Column, start: Column
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_starts = df.withColumn("run_start", when(continues_run, None).otherwise(start))
    return with_starts.withColumn("run_start", F.max("run_start").over(running_window))
