"""Ordered passes over groups that are too long for one task.

A window partitioned by session sorts the whole session in one task. Here a group is cut into chunks
instead. Each chunk gets a window of its own, and what must cross chunk borders travels in a side table
with one row per chunk.

All functions expect a column ``chunk`` that never decreases along the order, and keys that are not null.
Wrap keys that can be null in a struct.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

SAMPLE_CHUNK_BITS = 16
EVENT_CHUNK_BITS = 20
ROW_CHUNK_BITS = 12


def with_chunk(
    rows: DataFrame, position: str = "timestamp_ms", bits: int = SAMPLE_CHUNK_BITS
) -> DataFrame:
    """Cut a whole-number column into chunks of ``2 ** bits``.

    The presets give a minute of samples, a quarter of an hour of sparse events, or 4,096 numbered rows.
    """
    # A key that cannot be null gets no inferred filter, so a table and its side table share their upstream work.
    return rows.withColumn("chunk", coalesce(shiftright(position, bits), lit(0)))


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_nearest_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    earlier: Mapping[str, Column] | None = None,
    later: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the nearest non-null values strictly before and strictly after each row, however far away."""
    chunk = [*keys, "chunk"]
    position = struct(*order) if len(order) > 1 else col(order[0])
    within, edges, beyond = {}, [], []
    for values, direction, outermost in ((earlier, asc, max_by), (later, desc, min_by)):
        own_chunk = _preceding_window(chunk, [direction(column) for column in order])
        other_chunks = _preceding_window(keys, [direction("chunk")])
        for name, value in (values or {}).items():
            within[name] = last(value, ignorenulls=True).over(own_chunk)
            edges.append(
                outermost(value, when(value.isNotNull(), position)).alias(name)
            )
            beyond.append(last(name, ignorenulls=True).over(other_chunks).alias(name))
    carried = (
        rows.groupBy(chunk).agg(*edges).select(*chunk, struct(*beyond).alias("carried"))
    )
    return (
        rows.withColumns(within)
        .join(carried, chunk)
        .withColumns({name: coalesce(name, f"carried.{name}") for name in within})
        .drop("carried")
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls by the last value before them, each column on its own."""
    earlier = {f"earlier_{column}": col(column) for column in columns}
    filled = {column: coalesce(column, f"earlier_{column}") for column in columns}
    return (
        with_nearest_values(rows, keys, order, earlier)
        .withColumns(filled)
        .drop(*earlier)
    )


def with_running_count(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column | int = 1,
    **sums: Column,
) -> DataFrame:
    """Add ``preceding``, the weight of the group's earlier rows, and ``total``, the weight of all its rows.

    Each of ``sums`` adds a column with the sum of that value over the group.
    """
    chunk = [*keys, "chunk"]
    sums = {"total": lit(weight), **sums}

    def sum_before(value: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    whole_group = _preceding_window(keys, ["chunk"]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunks = (
        rows.groupBy(chunk)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            *chunk,
            sum_before(col("total"), _preceding_window(keys, ["chunk"])).alias(
                "in_earlier_chunks"
            ),
            *[F.sum(name).over(whole_group).alias(name) for name in sums],
        )
    )
    return (
        rows.withColumn(
            "preceding", sum_before(lit(weight), _preceding_window(chunk, order))
        )
        .join(chunks, chunk)
        .withColumn("preceding", col("preceding") + col("in_earlier_chunks"))
        .drop("in_earlier_chunks")
    )
