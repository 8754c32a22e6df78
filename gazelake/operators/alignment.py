"""Alignment of samples to the trials and blocks in the trial log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, lead, lit, struct, when

from gazelake.functions.ticks import (
    floor_to_bucket,
    first_tick,
    has_tick,
    last_tick,
    tick_count,
    ticks_from,
    ticks_through,
)
from gazelake.operators.columns import with_column_computed_once
from gazelake.operators.markers import trial_markers
from gazelake.operators.sequences import EVENT_CHUNK_BITS, forward_fill, with_chunk
from gazelake.operators.timeline import Timeline, clock_buckets
from gazelake.schemas import SESSION_KEYS
from gazelake.settings import StudySettings

# Bucket-start events have a null row number, so they sort before markers with the same timestamp.
_EVENT_ORDER = ["from_ms", "row_no", "block_pos"]


def align(
    samples: DataFrame,
    trial_log: DataFrame,
    settings: StudySettings = StudySettings(),
    clock: DataFrame | None = None,
) -> Timeline:
    """Label each sample with the latest marker at or before it: ``row_no``, ``block``, ``trial``, ``marker_ms`` and
    the trial attributes. Samples before the first marker or in an ``off`` block belong to no interval.

    With exact matching, a marker between two samples is dropped and the previous block continues, and a
    sample at the timestamp of tied markers is assigned to each of them. As-of matching uses the last tied marker.

    Markers are forward-filled over clock buckets, which avoids sorting the samples. The ``clock`` buckets are
    computed from the samples if not provided.
    """
    inherited_columns = settings.log.attributes if settings.inherit_attributes else ()
    marker_columns = [
        name for name in settings.log.attributes if name not in inherited_columns
    ]
    clock = clock_buckets(samples) if clock is None else clock
    intervals = label_clock_buckets(
        clock,
        trial_markers(trial_log, settings.log),
        settings.match == "exact",
        marker_columns,
        inherited_columns,
    )
    return Timeline.store(samples, intervals, kept=is_kept_block())


def label_clock_buckets(
    clock: DataFrame,
    markers: DataFrame,
    exact_match: bool,
    marker_columns: Sequence[str],
    inherited_columns: Sequence[str] = (),
) -> DataFrame:
    """Split clock buckets into labelled intervals at the markers.

    ``marker_columns`` come from the interval's own marker. ``inherited_columns`` are forward-filled across markers.
    """
    events = clock_events(clock, markers)
    if exact_match:
        events = events.where(
            ~_is_marker() | has_tick(col("clock.ticks"), col("from_ms"))
        )
    events = events.withColumn(
        "marker",
        when(
            _is_marker(),
            struct("row_no", "block", "trial", "marker_ms", *marker_columns),
        ),
    )
    events = forward_fill(
        events, SESSION_KEYS, _EVENT_ORDER, ["marker", *inherited_columns]
    )
    return _spans_to_intervals(
        _with_event_end(events, ties_share_their_sample=exact_match),
        ["marker.*", *inherited_columns],
    )


def is_kept_block() -> Column:
    return ~col("block").contains("off")


def _is_marker() -> Column:
    return col("row_no").isNotNull()


def clock_events(clock: DataFrame, markers: DataFrame) -> DataFrame:
    """Union the markers with a start event for each non-empty bucket, partitioned by session and chunk. Each event
    has its timestamp in ``from_ms`` and its bucket's ticks in ``clock``."""
    bucket_starts = clock.select(
        "session_id",
        col("bucket").alias("from_ms"),
        struct("ticks", "repeats").alias("clock"),
    )
    marker_events = markers.where(col("marker_ms").isNotNull()).withColumn(
        "from_ms", col("marker_ms")
    )
    events = with_chunk(
        marker_events.unionByName(bucket_starts, allowMissingColumns=True),
        "from_ms",
        EVENT_CHUNK_BITS,
    )
    bucket_window = Window.partitionBy("session_id", "chunk", "bucket")
    return (
        events.repartition("session_id", "chunk")
        .withColumn("bucket", floor_to_bucket(col("from_ms")))
        .withColumn("clock", first("clock", ignorenulls=True).over(bucket_window))
    )


def _with_event_end(events: DataFrame, ties_share_their_sample: bool) -> DataFrame:
    """Add ``to_ms``, the inclusive end time of each event. It is null for the last event of a chunk."""
    next_ms = col("next_ms")
    is_shared_tie = (
        lit(ties_share_their_sample) & _is_marker() & (next_ms == col("from_ms"))
    )
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy(*_EVENT_ORDER)
    events = events.withColumn("next_ms", lead("from_ms").over(chunk_window))
    return events.withColumn(
        "to_ms", when(is_shared_tie, next_ms).otherwise(next_ms - 1)
    )


def _spans_to_intervals(spans: DataFrame, label_columns: list[str]) -> DataFrame:
    """Restrict the bucket's ticks to each span's time range, and drop spans with no ticks."""
    ticks = col("ticks")
    spans = with_column_computed_once(
        spans, "ticks", ticks_through(col("clock.ticks"), col("to_ms"))
    )
    spans = with_column_computed_once(spans, "ticks", ticks_from(ticks, col("from_ms")))
    return spans.select(
        "session_id",
        *label_columns,
        "bucket",
        first_tick(ticks).alias("first_ms"),
        last_tick(ticks).alias("last_ms"),
        tick_count(ticks).alias("samples"),
        "ticks",
        "clock.repeats",
    ).dropna(subset="first_ms")
