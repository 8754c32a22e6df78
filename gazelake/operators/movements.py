"""Detect blinks, saccades and dwells, and interpolate gaps in the pupil signal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, hypot, lit, when

from gazelake.functions.gaze import gaze, is_tracked
from gazelake.operators.columns import stack
from gazelake.operators.runs import collapse_runs, with_chunk_position
from gazelake.operators.sequences import (
    EVENT_CHUNK_BITS,
    with_nearest_values,
    with_running_count,
    with_chunk,
)
from gazelake.schemas import EYES, SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize

# Maximum interval between consecutive samples. A longer gap indicates a tracker dropout.
MAX_STEP_MS = 10
MIN_DWELL_MS = 60
MAX_INTERPOLATION_GAP_MS = 250

_EPISODE_TYPES = ("blink", "saccade")


def blink_saccade_episodes(
    samples: DataFrame, max_step_ms: int = MAX_STEP_MS
) -> DataFrame:
    """Group each eye's consecutive samples that the tracker flagged as a blink or saccade into episodes."""
    keys = ["session_id", "eye", "kind"]
    columns_by_eye = {
        eye: {
            **dict(zip("xy", gaze(eye))),
            **{kind: col(f"{eye}_in_{kind}") for kind in _EPISODE_TYPES},
        }
        for eye in EYES
    }
    flagged_samples = (
        with_chunk_position(samples, SESSION_KEYS)
        .where(
            greatest(*[f"{eye}_in_{kind}" for eye in EYES for kind in _EPISODE_TYPES])
        )
        .select("*", stack("eye", columns_by_eye))
        .select(
            "*",
            stack("kind", {kind: {"is_flagged": col(kind)} for kind in _EPISODE_TYPES}),
        )
        .where("is_flagged")
    )
    amplitude = hypot(col("last_x") - col("first_x"), col("last_y") - col("first_y"))
    return collapse_runs(flagged_samples, keys, max_step_ms, ends=["x", "y"]).select(
        *keys,
        "start_ms",
        "end_ms",
        "samples",
        when(col("kind") == "saccade", amplitude).alias("amplitude"),
    )


def gaze_dwells(
    df: DataFrame, min_dwell_ms: int = MIN_DWELL_MS, max_step_ms: int = MAX_STEP_MS
) -> DataFrame:
    """Return the intervals of tracked, stationary gaze in each trial, numbered chronologically."""
    is_moving = greatest("comb_in_saccade", "comb_in_blink", lit(False))
    stationary_samples = with_chunk_position(df, TRIAL_KEYS).where(
        is_tracked() & ~is_moving
    )
    dwells = collapse_runs(
        stationary_samples, TRIAL_KEYS, max_step_ms, sums=["comb_gaze_x", "comb_gaze_y"]
    )
    dwells = materialize(dwells.where(col("end_ms") - col("start_ms") >= min_dwell_ms))
    return with_running_count(
        with_chunk(dwells, "start_ms", EVENT_CHUNK_BITS), TRIAL_KEYS, ["start_ms"]
    ).select(
        *TRIAL_KEYS,
        (col("preceding") + 1).cast("int").alias("dwell_no"),
        "start_ms",
        "end_ms",
        "samples",
        (col("comb_gaze_x") / col("samples")).alias("mean_x"),
        (col("comb_gaze_y") / col("samples")).alias("mean_y"),
    )


def interpolate_pupil_gaps(
    samples: DataFrame, max_gap_ms: int = MAX_INTERPOLATION_GAP_MS
) -> DataFrame:
    """Linearly interpolate each distinct sample without a positive pupil size from the nearest valid samples.

    The estimate is null if those samples are more than ``max_gap_ms`` apart, or at either end of a recording.
    """
    timestamp = col("timestamp_ms")
    size = col("size")
    pupil_sizes = samples.select(
        "session_id",
        timestamp,
        when(col("comb_pupil_size") > 0, col("comb_pupil_size")).alias("size"),
    )
    measured_at = when(size.isNotNull(), timestamp)
    gaps = with_nearest_values(
        with_chunk(pupil_sizes),
        SESSION_KEYS,
        ["timestamp_ms"],
        earlier={"before_ms": measured_at, "size_before": size},
        later={"after_ms": measured_at, "size_after": size},
    ).where(size.isNull())
    gap_ms = col("after_ms") - col("before_ms")
    size_delta = col("size_after") - col("size_before")
    estimate = when(
        gap_ms <= max_gap_ms,
        col("size_before") + size_delta * (timestamp - col("before_ms")) / gap_ms,
    )
    return gaps.select(
        "session_id", timestamp, "before_ms", "after_ms", estimate.alias("pupil_size")
    )
