"""Merge-on-read tables that are upserted a few keys at a time. Each output version stores only its changes."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, lit, pmod, struct
from pyspark.sql.types import StructType

from gazelake.operators.groups import join_group_stats, task_count
from gazelake.sources.outputs import Output, Version

# Each row's key is hashed to a bucket (``spot``), and bucket ranges form the partitions (``shelf``). Existing outputs
# depend on both counts.
SPOTS, SHELVES = 2**20, 16

# Maximum number of bucket ranges that a lookup pushes down to the scan.
MAX_RANGES = 512

# Number of similarly sized versions that triggers their compaction into one.
FOLD = 8

_METADATA_COLUMNS = ("version", "cleared", "spot", "shelf")


class Compactable(Protocol):
    def fold(
        self, versions: Sequence[Version], snapshot: Version, holds_all: bool
    ) -> None:
        """Compact one table's versions into the snapshot. ``holds_all`` is true if no older version remains."""


@dataclass(frozen=True)
class KeyedTable:
    """A table in which each key's rows come from the latest version that updated it, which may have deleted them.

    If ``accumulates`` is set, rows from all versions are kept. Rows are partitioned and sorted by a hash of the
    ``shelved_by`` keys (all keys by default). A lookup pushes the requested keys' hashes down to the scan, however
    scattered they are, so Parquet's indexes limit reads to about one page of ``rows_per_page`` rows per key and file.
    """

    output: Output
    name: str
    keys: Sequence[str]
    accumulates: bool = False
    shelved_by: Sequence[str] = ()
    rows_per_page: int = 100

    def write(
        self, version: Version, rows: DataFrame, touched: DataFrame | None = None
    ) -> DataFrame:
        """Write and return the new rows for the ``touched`` keys, which default to the keys in ``rows``."""
        entries = rows.withColumn("cleared", lit(False))
        if touched is not None:
            entries = entries.unionByName(
                touched.select(*self.keys, lit(True).alias("cleared")).distinct(), True
            )
        partition_id = (self._spot() / (SPOTS // SHELVES)).cast("int")
        bucketed_entries = entries.withColumns(
            {
                "version": lit(version.number),
                "spot": self._spot(),
                "shelf": partition_id,
            }
        )
        saved = self._save(version, bucketed_entries)
        return saved.where(~col("cleared")).drop(*_METADATA_COLUMNS)

    def write_evenly(self, version: Version, rows: DataFrame) -> DataFrame:
        """Repartition and :meth:`write` a large input with few rows per key, so no task sorts a whole input split.

        The rows are counted first. Each task gets one bucket range, so it usually writes to a single partition.
        """
        if num_tasks := task_count(version.spark, rows.count()):
            rows = rows.repartitionById(
                num_tasks, (self._spot() / SPOTS * num_tasks).cast("int")
            )
        return self.write(version, rows)

    def read(self) -> DataFrame:
        """Read the whole table as of the latest committed version, even if a concurrent writer commits another."""
        return (
            self._current(self.output.require_versions())
            .where(~col("cleared"))
            .drop(*_METADATA_COLUMNS)
        )

    def lookup(self, lookup_keys: DataFrame, schema: StructType) -> DataFrame:
        """Return the schema's columns for the rows that match ``lookup_keys`` on the key columns it contains.

        These must include the keys that the table is partitioned by. The result is empty if no version exists yet.
        """
        versions = self.output.versions()
        if not versions:
            # The limit lets the optimizer see that the table is empty and eliminate joins with it.
            return self.output.spark.createDataFrame([], schema).limit(0)
        lookup_keys = lookup_keys.select(
            [key for key in self.keys if key in lookup_keys.columns]
        )
        rows = self._current(versions, self._within_reach(lookup_keys)).where(
            ~col("cleared")
        )
        return join_group_stats(
            rows, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        ).select(schema.names)

    def fold(
        self, versions: Sequence[Version], snapshot: Version, holds_all: bool
    ) -> None:
        """Compact the versions' current entries into the snapshot. Tombstones must be kept while older versions remain."""
        entries = self._current(versions).where(~(col("cleared") & holds_all))
        self._save(snapshot, entries.hint("rebalance", "shelf"))

    def _spot(self) -> Column:
        return pmod(
            F.hash(*[col(key).cast("string") for key in self.shelved_by or self.keys]),
            lit(SPOTS),
        )

    def _save(self, version: Version, entries: DataFrame) -> DataFrame:
        # Store the schema separately, as an empty partitioned table has no file to infer it from.
        version.write_note(f"{self.name}.schema", entries.schema.json())
        sorted_entries = entries.sortWithinPartitions("shelf", "spot", *self.keys)
        return version.write(
            self.name,
            sorted_entries,
            "shelf",
            **{"parquet.page.row.count.limit": self.rows_per_page},
        )

    def _within_reach(self, lookup_keys: DataFrame) -> Column:
        """Build a pushdown filter from literals: the keys' partitions and buckets, and each key column's range."""
        bound_aggs = [
            struct(F.min(key), F.max(key), bool_or(col(key).isNull()))
            for key in lookup_keys.columns
        ]
        buckets, *key_bounds = lookup_keys.agg(
            collect_set(self._spot()), *bound_aggs
        ).first()
        condition = col("shelf").isin(
            {bucket // (SPOTS // SHELVES) for bucket in buckets}
        ) & _key_range_filter(buckets)
        for key, (min_value, max_value, has_null) in zip(
            lookup_keys.columns, key_bounds
        ):
            if not has_null:
                condition &= col(key).between(min_value, max_value)
        return condition

    def _current(
        self, versions: Sequence[Version], condition: Column | str = "true"
    ) -> DataFrame:
        reader = self.output.spark.read.schema(
            StructType.fromJson(
                json.loads(versions[-1].read_note(f"{self.name}.schema"))
            )
        )
        entries = reduce(
            DataFrame.union,
            [reader.parquet(version.path(self.name)) for version in versions],
        )
        entries = entries.where(condition)
        if self.accumulates or len(versions) == 1:
            return entries
        latest_versions = entries.groupBy(*self.keys).agg(
            F.max("version").alias("version")
        )
        return join_group_stats(
            entries, latest_versions, latest_versions.columns, "left_semi"
        )


def _key_range_filter(buckets: Sequence[int]) -> Column:
    """Build a range filter that covers the buckets, merging the closest ranges to stay within ``MAX_RANGES``."""
    if not buckets:
        return lit(False)
    sorted_buckets = np.sort(buckets)
    widest_gaps = np.sort(np.argsort(-np.diff(sorted_buckets))[: MAX_RANGES - 1])
    ranges = np.split(sorted_buckets, widest_gaps + 1)
    return expr(
        " OR ".join(
            f"(spot >= {bucket_range[0]} AND spot <= {bucket_range[-1]})"
            for bucket_range in ranges
        )
    )


def compact(
    output: Output, tables: Sequence[Compactable], num_versions: int | None = None
) -> None:
    """Compact the latest ``num_versions`` versions of an output's tables (all by default) into one snapshot.

    Concurrent writes to the output are not allowed. The compacted versions are unused afterwards and can be deleted.
    """
    active_versions = output.require_versions()
    versions = active_versions[-(num_versions or 0) :]
    with output.publish(
        versions[-1].number, versions[0].since, versions[-1].writer
    ) as snapshot:
        for table in tables:
            table.fold(versions, snapshot, holds_all=versions == active_versions)


def compact_if_needed(output: Output, tables: Sequence[Compactable]) -> None:
    """Run tiered compaction. After n batches, about log n versions are active, and each
    row has been rewritten about log n times."""

    def get_tier(version: Version) -> int:
        return int(math.log(version.number - version.since + 1.5, FOLD))

    while len(versions := output.versions()) >= FOLD and get_tier(
        versions[-FOLD]
    ) <= get_tier(versions[-1]):
        compact(output, tables, FOLD)
