"""Helpers for reading a corpus and distributing it to tasks in shards and batches of bounded size."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from gazelake.llm.arrays import flatten_bytes, iter_chunk_slices
from gazelake.scratch import scratch_scope, session_settings

MIB = 2**20

# Per-row overhead added to the text size, so that a shard cannot hold an unbounded number of empty texts.
_ROW_BYTES = 64

# Cap the groups per task so that the cost of a task retry does not grow with the size of the corpus.
_GROUPS_PER_TASK = 64


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def row_key() -> Column:
    """Return a hash that distinguishes texts sharing a ``doc_id`` and gives rows a deterministic pseudorandom order."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("row_key")


@dataclass(frozen=True)
class Shards:
    """Documents hash-partitioned into ``count`` shards of similar size. ``rows`` adds ``row_key`` and ``shard``.

    A shard's content is independent of the order and partitioning of the input, so task retries are
    deterministic. Sources and groups of duplicates are distributed evenly, as long as their ids differ.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts: DataFrame, shard_bytes: int) -> "Shards":
        num_shards = compute_shard_count(texts, "text", shard_bytes)
        shard_id = pmod("row_key", lit(num_shards)).cast("int")
        return cls(
            texts.select("*", row_key()).withColumn("shard", shard_id), num_shards
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to each non-empty shard."""
        shards = group_round_robin(self.rows, "shard", self.count)
        return shards.applyInArrow(lambda shard: func(sort_shard(shard)), schema)


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an int column with values in ``[0, num_groups)``. Groups are assigned to partitions round-robin, because
    hash partitioning on so few keys would cause heavy skew."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(num_groups, shuffle_partitions), math.ceil(num_groups / _GROUPS_PER_TASK)
    )
    return df.repartitionById(num_partitions, group_col).groupBy(group_col)


def compute_shard_count(df: DataFrame, content_col: str, shard_bytes: int) -> int:
    """Return the number of shards of the given size needed for a string or binary column. This scans the column."""
    total_bytes = df.agg(F.sum(octet_length(content_col) + _ROW_BYTES)).first()[0] or 0
    return max(1, math.ceil(total_bytes / shard_bytes))


def sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by(
        [("row_key", "ascending"), ("doc_id", "ascending")]
    ).combine_chunks()


def map_texts(
    texts: DataFrame, func: Callable[[pa.RecordBatch], dict[str, Any]], schema: str
) -> DataFrame:
    """Map batches of a few megabytes of ``text`` to the columns of ``schema``, without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(flatten_bytes(batch["text"])[1], 4 * MIB):
                yield pa.record_batch(func(batch[chunk]))

    return texts.mapInArrow(map_batches, schema)


def _release_memory_on_load(model: Any) -> Any:
    """Release unused allocator memory. A worker loading a new model has finished the earlier work that needed it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return model


@dataclass(frozen=True)
class _LoadHookWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return _release_memory_on_load, (self.value,)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(_LoadHookWrapper(self.value)),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model together with its class, so that each worker deserializes it only once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope in which each step also deletes its shuffle files as soon as its table is written."""
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, eager_cleanup), scratch_scope() as keep:
        yield keep
