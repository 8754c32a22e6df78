"""Upsample recordings from lower-rate trackers to the one-millisecond resolution that the main job expects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    try_subtract,
    when,
)

from gazelake.functions.numbers import finite_or_null
from gazelake.operators.columns import require_columns
from gazelake.operators.sequences import SAMPLE_CHUNK_BITS
from gazelake.operators.timeline import deduplicate_if_skewed
from gazelake.schemas import SAMPLE_KEYS, TRACKER_MEASURES, is_flag
from gazelake.settings import require_positive

# A larger gap between samples indicates a pause or data loss rather than a low sampling rate.
MAX_GAP_MS = 10

_INTERPOLATED_COLUMNS = [name for name in TRACKER_MEASURES if not is_flag(name)]


def upsample_to_milliseconds(
    samples: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Deduplicate the samples and fill gaps of up to ``max_gap_ms`` with one row per millisecond.

    Original samples are flagged as ``measured``. Added rows linearly interpolate gaze, pupil size and acceleration,
    and forward-fill the flags and the label. A measure that is missing from either neighbour stays null, so
    tracking loss is never interpolated over.

    The samples are shuffled once, by session and chunk of about one minute. The first few samples of each chunk
    are also copied to the previous chunk, where they serve only as the ``lead`` value for its last sample.
    """
    require_positive(max_gap_ms=max_gap_ms)
    require_columns(samples, [*SAMPLE_KEYS, *TRACKER_MEASURES], "the gaze samples")
    value_columns = [
        name
        for name in ("recording_session_label", *TRACKER_MEASURES)
        if name in samples.columns
    ]
    ts = col("timestamp_ms")
    step = col("step")
    gap = col("gap")
    own_chunk = shiftright(ts, SAMPLE_CHUNK_BITS)
    lookback_ts = coalesce(try_subtract(ts, lit(max_gap_ms)), ts)
    chunked = deduplicate_if_skewed(samples).select(
        *SAMPLE_KEYS,
        *[
            finite_or_null(name).alias(name) if name in _INTERPOLATED_COLUMNS else name
            for name in value_columns
        ],
        explode(sequence(shiftright(lookback_ts, SAMPLE_CHUNK_BITS), own_chunk)).alias(
            "chunk"
        ),
    )
    next_sample = lead(struct(ts, *_INTERPOLATED_COLUMNS)).over(
        Window.partitionBy("session_id", "chunk").orderBy(ts)
    )

    def fill_column(name: str) -> Column:
        interpolated = col(name) + (col(f"next.{name}") - col(name)) * step / gap
        return (
            when(step == 0, col(name)).otherwise(interpolated).alias(name)
            if name in _INTERPOLATED_COLUMNS
            else col(name)
        )

    return (
        chunked.withColumn("next", next_sample)
        .withColumn("gap", try_subtract("next.timestamp_ms", ts))
        # Dropping zero gaps deduplicates: every copy but the last is followed by a row with the same timestamp.
        .where((col("chunk") == own_chunk) & ~gap.eqNullSafe(0))
        .withColumn(
            "step",
            explode(sequence(lit(0), when(gap <= max_gap_ms, gap - 1).otherwise(0))),
        )
        .select(
            "session_id",
            (ts + step).alias("timestamp_ms"),
            (step == 0).alias("measured"),
            *map(fill_column, value_columns),
        )
    )
