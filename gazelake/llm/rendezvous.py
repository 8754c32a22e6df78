"""Assign records to weighted shards with rendezvous hashing, using only DataFrame functions.

Each key is scored against every shard and assigned to the highest-scoring one (Thaler and Ravishankar, "Using
Name-Based Mappings to Increase Hit Rates", 1998). The score is ``weight / -ln(u)``, where ``u`` is a hash of the key
and shard in (0, 1), so each shard receives keys in proportion to its weight (Schindelhauer and Schomaker, "Weighted
Distributed Hash Tables", 2005). A shard's score does not depend on other shards, so adding, removing or reweighting
a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from gazelake.functions.numbers import integer_divide
from gazelake.operators.groups import split_by_group_size
from gazelake.operators.sequences import with_running_count
from gazelake.scratch import materialize
from gazelake.sources.outputs import Output, Version

# A mapping from shard id to weight, or the number of equally weighted shards.
ShardWeights = Mapping[int, float] | int

# Skew threshold: larger groups of rows with the same key and tiebreakers are numbered across multiple tasks.
MAX_ROWS_PER_POSITION = 100_000

_FRACTION_BITS = 52
_RANGES_PER_PARTITION = 16


def shard_for_key(key: Column, weights: ShardWeights) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so 7 and "7" are equivalent. Null is a valid key."""
    shards = [
        struct(lit(shard_id).alias("shard"), lit(float(weight)).alias("weight"))
        for shard_id, weight in _normalize_weights(weights).items()
    ]

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            uniform_hash = _hash_to_unit_interval(xxhash64(key_hash, shard["shard"]))
            return struct(
                (shard["weight"] / -ln(uniform_hash)).alias("lot"),
                shard["shard"].alias("shard"),
            )

        return array_max(transform(array(*shards), score_shard))["shard"]

    # Bind the hash to a lambda argument so that a long key is hashed once rather than once per shard.
    return transform(array(xxhash64(key.cast("string"))), select_shard)[0]


def assign_shards(
    df: DataFrame, key: Column, weights: ShardWeights, ties: Sequence[Column] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a 0-based row index within the shard.

    Slots are ordered by a hash of the key and the tiebreaker columns ``ties``, so each shard has a pseudorandom
    order that is independent of the input order. Rows with the same key share a shard, so keying by text co-locates
    exact duplicates. ``ties`` determines the order of such rows. Rows that also match on ``ties``, such as duplicate
    rows, get consecutive slots in arbitrary order.

    Null keys are valid, and other columns may hold null, empty or very long values. Existing ``shard`` and ``slot``
    columns are replaced. Empty input produces empty output. Rows are shuffled once, by hash range, so no task
    holds an entire shard.
    """
    passthrough_cols = df.drop("shard", "slot").columns
    sharded_df = df.select(
        struct("*").alias("record"),
        shard_for_key(key, weights).alias("shard"),
        xxhash64(key.cast("string"), *ties).alias("position"),
    )
    numbered_df = with_running_count(
        _with_range_chunks(sharded_df, len(_normalize_weights(weights))),
        ["shard"],
        ["position"],
    )
    columns = [col("record")[name].alias(name) for name in passthrough_cols]
    return numbered_df.select(*columns, "shard", col("preceding").alias("slot"))


def find_moved_rows(
    df: DataFrame, key: Column, before: ShardWeights, after: ShardWeights
) -> DataFrame:
    """Return the rows that move during resharding, with ``from_shard`` and ``to_shard``. Requires no shuffle.

    Edge cases are handled as in :func:`assign_shards`. Existing columns with those two names are replaced.
    """
    assignments_df = df.withColumns(
        {
            "from_shard": shard_for_key(key, before),
            "to_shard": shard_for_key(key, after),
        }
    )
    return assignments_df.where(col("from_shard") != col("to_shard"))


def write_shards(
    assigned_df: DataFrame, folder: str, slots_per_file: int = 100_000
) -> Version:
    """Publish the result of :func:`assign_shards` as ``records``, with per-shard row and file counts in ``manifest``.

    Each partition ``shard=S/slot_page=P`` holds one file, sorted by slot and starting at ``P * slots_per_file``.
    """
    paged_df = assigned_df.withColumn(
        "slot_page", integer_divide(col("slot"), slots_per_file)
    )
    sorted_df = paged_df.repartition("shard", "slot_page").sortWithinPartitions(
        "shard", "slot_page", "slot"
    )
    with Output(assigned_df.sparkSession, folder).publish() as version:
        records = version.write("records", sorted_df, "shard", "slot_page")
        file_count = (F.max("slot_page") + 1).alias("files")
        version.write(
            "manifest",
            records.groupBy("shard").agg(count("*").alias("rows"), file_count),
        )
    return version


def _normalize_weights(weights: ShardWeights) -> Mapping[int, float]:
    weights_by_shard = (
        dict.fromkeys(range(weights), 1.0) if isinstance(weights, int) else weights
    )
    if not weights_by_shard or not all(
        0 < weight < math.inf for weight in weights_by_shard.values()
    ):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    return weights_by_shard


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash monotonically to the open interval (0, 1)."""
    return (shiftright(hash_col, 64 - _FRACTION_BITS) + 0.5) / 2.0**_FRACTION_BITS + 0.5


def _with_range_chunks(sharded_df: DataFrame, num_shards: int) -> DataFrame:
    """Add the ``chunk`` in which each row is numbered: a range of positions, or one split of a skewed position.

    Skewed positions sort last within their shard.
    """

    def build_chunk_key(is_skewed: bool, start: Column, part: Column) -> Column:
        return struct(
            lit(is_skewed).alias("is_flood"),
            start.alias("start"),
            part.cast("long").alias("part"),
        )

    num_partitions = int(
        sharded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = math.ceil(_RANGES_PER_PARTITION * num_partitions / num_shards)
    position = col("position")
    regular_df, skewed_df = split_by_group_size(
        sharded_df, ["position"], MAX_ROWS_PER_POSITION
    )
    regular_df = regular_df.withColumn(
        "chunk",
        build_chunk_key(
            False, floor(_hash_to_unit_interval(position) * num_ranges), lit(0)
        ),
    )
    if skewed_df is None:
        return regular_df
    # Generated ids are stable only once materialized.
    part = integer_divide(monotonically_increasing_id(), MAX_ROWS_PER_POSITION)
    return regular_df.union(
        materialize(
            skewed_df.withColumn("chunk", build_chunk_key(True, position, part))
        )
    )
