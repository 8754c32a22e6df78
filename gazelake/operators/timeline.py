"""Samples paired with a small interval table that maps time ranges to labels.

Each session's time axis is split into buckets of about one second, and each bucket into *intervals*: the
samples in it that share the same labels, such as trial and block. There are a few hundred times fewer intervals
than samples. Trial- and session-level data (labels, baselines, epoch boundaries) is computed on the intervals
or joined to them. The samples then need only a single join, on session and bucket, a key that cannot be
skewed by a long session or trial.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from gazelake.functions.ticks import (
    floor_to_bucket,
    collect_ticks,
    collect_word,
    floor_to_word,
)
from gazelake.operators.columns import with_column_computed_once
from gazelake.operators.groups import (
    broadcast_limit,
    repartition_by_row_count,
    join_group_stats,
    join_salted,
    task_count,
)
from gazelake.operators.sequences import EVENT_CHUNK_BITS
from gazelake.schemas import SAMPLE_KEYS, SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize

# Per-row overhead in a broadcast hash table, and per-column size excluding variable-width data.
_ROW_BYTES, _COLUMN_BYTES = 64, 8

# Skew threshold: a bucket with more duplicate rows than this is too large for a single task.
FLOOD_ROWS = 1_000_000

BUCKET_KEYS = ["session_id", "bucket"]
INTERVAL_COLUMNS = ("bucket", "first_ms", "last_ms", "samples", "ticks", "repeats")

_WITHIN_INTERVAL = "timestamp_ms BETWEEN first_ms AND last_ms"


def clock_buckets(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per session, bucket and combination of ``labels``, without reading measure columns.

    ``samples`` is the number of distinct timestamps, and ``repeats`` the number of duplicate rows.
    """
    timestamp = col("timestamp_ms")
    word_stats = samples.groupBy(
        "session_id", floor_to_word(timestamp).alias("word"), *labels
    ).agg(
        F.min(timestamp).alias("first_ms"),
        F.max(timestamp).alias("last_ms"),
        collect_word(timestamp).alias("bits"),
        count("*").alias("rows"),
    )
    distinct_count = F.sum(bit_count("bits"))
    return word_stats.groupBy(
        "session_id", floor_to_bucket(col("word")).alias("bucket"), *labels
    ).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        distinct_count.alias("samples"),
        collect_ticks("word", "bits").alias("ticks"),
        (F.sum("rows") - distinct_count).alias("repeats"),
    )


@dataclass(frozen=True)
class Timeline:
    """Samples and their labelled time intervals.

    ``samples`` may contain duplicates. ``stretches`` is the interval table, with ``session_id``, the labels and
    ``INTERVAL_COLUMNS``.

    A sample belongs to every interval that covers its timestamp and matches it on the ``shared`` labels, which
    exist in both tables. The intervals are broadcast if their estimated size, including attached columns,
    is within the Spark session's ``spark.sql.autoBroadcastJoinThreshold``. Sample shuffles are sized by
    ``row_count``, the total number of rows, or by ``repeating_row_count``, the number of rows in buckets with
    duplicates. ``repeating_slot_count`` is the approximate number of such buckets.
    """

    samples: DataFrame
    stretches: DataFrame
    shared: tuple[str, ...]
    repeating_slots: DataFrame
    most_repeats: int
    stretch_count: int
    stretch_bytes: int
    row_count: int
    repeating_row_count: int
    repeating_slot_count: int
    is_arranged: bool = False

    @classmethod
    def of(cls, samples: DataFrame, labels: Sequence[str] = ()) -> Timeline:
        """Build a timeline from samples that already have non-null labels, or that need no labels."""
        return cls.store(samples, clock_buckets(samples, labels), labels)

    @classmethod
    def store(
        cls,
        samples: DataFrame,
        stretches: DataFrame,
        shared_labels: Sequence[str] = (),
        kept: Column | bool = True,
    ) -> Timeline:
        """Materialize the intervals and collect the statistics that determine whether they can be broadcast.

        ``stretches`` must cover all samples. The timeline retains only the intervals that match ``kept``.
        """
        intervals = materialize(stretches)
        kept = lit(kept)
        duplicate_count = col("repeats")
        row_bytes = _ROW_BYTES + _estimate_row_bytes(intervals.drop("ticks"))
        total_rows = col("samples") + duplicate_count
        join_key = _bucket_join_key(col("bucket"))
        stats_df = intervals.agg(
            F.max(duplicate_count).alias("most_repeats"),
            count_if(kept).alias("stretch_count"),
            F.sum(when(kept, row_bytes)).alias("stretch_bytes"),
            F.sum(total_rows).alias("row_count"),
            F.sum(when(duplicate_count > 0, total_rows)).alias("repeating_row_count"),
            approx_count_distinct(when(duplicate_count > 0, join_key), 0.1).alias(
                "repeating_slot_count"
            ),
        )
        stats = {name: value or 0 for name, value in stats_df.first().asDict().items()}
        keys_with_duplicates = intervals.where(duplicate_count > 0).select(
            join_key.alias("slot")
        )
        return cls(
            _with_join_key(samples),
            intervals.where(kept),
            tuple(shared_labels),
            keys_with_duplicates,
            **stats,
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.stretch_bytes <= broadcast_limit(self.samples.sparkSession)

    def over(self, samples: DataFrame) -> Timeline:
        """Reuse the intervals with a different subset of the samples they were built from."""
        return replace(self, samples=_with_join_key(samples))

    def where(self, condition: Column) -> Timeline:
        """Filter the intervals by a condition on their labels."""
        return replace(self, stretches=self.stretches.where(condition))

    def blocks(self, *names: str) -> Timeline:
        return self.where(col("block").isin(*names))

    def attach(self, table: DataFrame, keys: Sequence[str] = TRIAL_KEYS) -> Timeline:
        """Left-join a table with at most one row per key to the intervals, adding its columns as labels."""
        added_row_bytes = _COLUMN_BYTES * len(table.drop(*keys).columns)
        if _variable_width_columns(table.drop(*keys)):
            table = materialize(table)
            added_row_bytes = (
                table.agg(F.max(_estimate_row_bytes(table.drop(*keys)))).first()[0]
                or added_row_bytes
            )
        if list(keys) == SESSION_KEYS:
            intervals = join_salted(
                self.stretches,
                table,
                keys,
                [shiftright("bucket", EVENT_CHUNK_BITS)],
                "left",
            )
        else:
            intervals = join_group_stats(self.stretches, table, keys, "left")
        return replace(
            self,
            stretches=intervals,
            stretch_bytes=self.stretch_bytes + self.stretch_count * added_row_bytes,
        )

    def rows(self, condition: Column | None = None) -> DataFrame:
        """Return the deduplicated samples whose measures match the condition, joined to their labels."""
        intervals = self.stretches.withColumn(
            "slot", _bucket_join_key(col("bucket"))
        ).drop("session_id")
        samples = self._distinct_samples(condition)
        needs_shuffle = not (
            self.fits_broadcast or self.is_arranged or self._repeats_meet_in_join
        )
        if needs_shuffle and task_count(samples.sparkSession, self.row_count):
            samples = self._by_slot(samples, self.row_count)
        return (
            samples.join(
                intervals.hint("broadcast" if self.fits_broadcast else "shuffle_hash"),
                ["slot", *self.shared],
            )
            .where(_WITHIN_INTERVAL)
            .drop("slot", *INTERVAL_COLUMNS)
        )

    def unlabelled_rows(self, for_sorting: bool = False) -> DataFrame:
        """Return all deduplicated samples, including those outside any interval.

        The result may keep the input partitioning. With ``for_sorting``, large inputs are split into smaller partitions.
        """
        should_repartition = for_sorting and task_count(
            self.samples.sparkSession, self.row_count
        )
        return (
            self._arranged_samples()
            if should_repartition
            else self._distinct_samples(None)
        ).drop("slot")

    def shuffled_once(
        self, columns: Sequence[str] | None = None, condition: Column | None = None
    ) -> Timeline:
        """Return a timeline that lets multiple reads of the samples within one query reuse a single exchange.

        Only the given sample columns (all by default) and the rows that match the condition are shuffled.
        """
        if self.fits_broadcast or self.is_arranged:
            return self
        key_columns = ["slot", *self.shared, *SAMPLE_KEYS]
        samples = self.samples if condition is None else self.samples.where(condition)
        packed = samples.select(
            *key_columns,
            struct(*columns or samples.drop(*key_columns).columns).alias("packed"),
        )
        # Unpack through a generator: predicate pushdown or column pruning below the exchange would prevent its reuse.
        partitioned = with_column_computed_once(
            replace(self, samples=packed)._arranged_samples(), "packed", col("packed")
        )
        return replace(
            self,
            samples=partitioned.select(*key_columns, "packed.*"),
            most_repeats=0,
            is_arranged=True,
        )

    @contextmanager
    def for_several_passes(self, columns: Sequence[str]) -> Iterator[Timeline]:
        """Yield a timeline with only the given sample columns, for running several queries in the ``with`` block.

        If the intervals cannot be broadcast, every query would shuffle the samples. Instead, they are shuffled
        once and those within an interval are cached with that partitioning. Lost partitions are recomputed from the input.
        """
        projected = replace(
            self,
            samples=self.samples.select("slot", *self.shared, *SAMPLE_KEYS, *columns),
        )
        if self.fits_broadcast:
            yield projected
            return
        join_keys = ["slot", *self.shared]
        intervals = self.stretches.select(
            _bucket_join_key(col("bucket")), *self.shared, "first_ms", "last_ms"
        )
        intervals = intervals.toDF(
            *[f"span_{key}" for key in join_keys], "first_ms", "last_ms"
        ).hint("shuffle_hash")
        join_condition = [col(key) == col(f"span_{key}") for key in join_keys] + [
            expr(_WITHIN_INTERVAL)
        ]
        partitioned = projected._arranged_samples().join(
            intervals, join_condition, "left_semi"
        )
        try:
            partitioned.persist().count()
            yield replace(self, samples=partitioned, most_repeats=0, is_arranged=True)
        finally:
            partitioned.unpersist()

    def _arranged_samples(self) -> DataFrame:
        """Return the deduplicated samples, partitioned for the join with the intervals."""
        deduplicated = self._distinct_samples(None)
        return (
            deduplicated
            if self._repeats_meet_in_join
            else self._by_slot(deduplicated, self.row_count)
        )

    def _by_slot(self, samples: DataFrame, row_count: int) -> DataFrame:
        return repartition_by_row_count(samples, row_count, "slot", *self.shared)

    @property
    def _repeats_are_set_aside(self) -> bool:
        """Whether to broadcast the keys of buckets with duplicates, so that all other rows skip deduplication.

        These keys still fit in a broadcast when the intervals are far too large. A shuffle join then shuffles
        the affected rows a second time, which is only worthwhile if they are at most half of all rows.
        """
        key_bytes = self.repeating_slot_count * (_ROW_BYTES + _COLUMN_BYTES)
        few_rows_affected = 2 * self.repeating_row_count <= self.row_count
        return self.fits_broadcast or (
            few_rows_affected
            and key_bytes <= broadcast_limit(self.samples.sparkSession)
        )

    @property
    def _repeats_meet_in_join(self) -> bool:
        """Whether deduplication reuses the shuffle join's exchange. Heavily skewed buckets rule this out."""
        return 0 < self.most_repeats <= FLOOD_ROWS and not self._repeats_are_set_aside

    def _distinct_samples(self, condition: Column | None) -> DataFrame:
        """Deduplicate the samples using the cheapest safe strategy."""
        samples = self.samples if condition is None else self.samples.where(condition)
        key_columns = ["slot", *self.shared, *SAMPLE_KEYS]
        if self.most_repeats == 0:
            return samples
        if self._repeats_are_set_aside:
            # Shuffle only the rows in buckets that contain duplicates.
            affected_keys = broadcast(
                self.repeating_slots
                if self.fits_broadcast
                else self.repeating_slots.distinct()
            )
            affected_rows = samples.join(affected_keys, "slot", "left_semi")
            if self.most_repeats <= FLOOD_ROWS:
                affected_rows = self._by_slot(affected_rows, self.repeating_row_count)
            return samples.join(affected_keys, "slot", "left_anti").union(
                affected_rows.dropDuplicates(key_columns)
            )
        if self._repeats_meet_in_join:
            samples = self._by_slot(samples, self.row_count)
        return samples.dropDuplicates(key_columns)


def _variable_width_columns(table: DataFrame) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "array", "map", "struct"))
    }


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size of a row's values in bytes. Nested values are sized by their JSON representation."""
    text_columns = [
        name if dtype == "string" else to_json(name)
        for name, dtype in _variable_width_columns(table).items()
    ]
    return _COLUMN_BYTES * len(table.columns) + octet_length(
        concat_ws("", *text_columns)
    )


def _with_join_key(samples: DataFrame) -> DataFrame:
    return samples.withColumn(
        "slot", _bucket_join_key(floor_to_bucket(col("timestamp_ms")))
    )


def _bucket_join_key(bucket: Column) -> Column:
    """Combine session and bucket into one numeric join key (``slot``), which Spark joins on much faster than two.

    Collisions are harmless: different buckets can share a key, but the join also compares timestamps, and
    within one bucket every session has a distinct key.
    """
    return xxhash64(bucket.cast("long")).bitwiseXOR(col("session_id"))


def deduplicate_if_skewed(samples: DataFrame) -> DataFrame:
    """Deduplicate the samples only if some bucket has too many duplicates for a single task."""
    max_duplicates = clock_buckets(samples).agg(F.max("repeats")).first()[0] or 0
    return (
        samples.dropDuplicates(SAMPLE_KEYS) if max_duplicates > FLOOD_ROWS else samples
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Remove duplicate samples from complete recordings."""
    buckets = clock_buckets(samples).select(*BUCKET_KEYS, "samples", "repeats")
    return Timeline.store(samples, buckets, kept=col("repeats") > 0).unlabelled_rows()
