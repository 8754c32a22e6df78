"""Per-recording audits of data completeness and tracking quality."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    hypot,
    lit,
    max_by,
    median,
    struct,
    transform,
)

from gazelake.functions.gaze import gaze, is_in_region, is_tracked, is_gaze_in_region
from gazelake.functions.statistics import pearson
from gazelake.functions.ticks import tick_offsets
from gazelake.operators.baselines import baseline_window
from gazelake.operators.distributions import describe, value_counts
from gazelake.operators.groups import join_group_stats
from gazelake.operators.markers import log_rows
from gazelake.operators.sequences import (
    EVENT_CHUNK_BITS,
    with_nearest_values,
    with_chunk,
)
from gazelake.operators.timeline import Timeline, clock_buckets
from gazelake.schemas import SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize
from gazelake.settings import LogLayout, StudySettings

# Subtracting an offset introduces floating-point error, which must not move gaze outside the region.
_EDGE_TOLERANCE_PX = 1e-6


def sample_counts(samples: DataFrame) -> DataFrame:
    """Count distinct samples and duplicate rows per session."""
    totals = [
        F.sum("samples").alias("samples"),
        F.sum("repeats").alias("repeated_samples"),
    ]
    return clock_buckets(samples).groupBy(SESSION_KEYS).agg(*totals)


def session_inventory(
    samples: DataFrame,
    trial_log: DataFrame,
    recordings: DataFrame,
    deliveries: DataFrame,
    layout: LogLayout = LogLayout(),
) -> DataFrame:
    """Return one row per session found in any input table, with its registration status and record counts."""
    summaries = [
        recordings.select(
            "session_id", lit(True).alias("registered"), "participant_id"
        ),
        sample_counts(samples),
        log_rows(trial_log, layout)
        .groupBy(SESSION_KEYS)
        .agg(
            F.count("*").alias("log_rows"),
            count_distinct("trial").alias("logged_trials"),
            (F.max("trial").cast("long") + 1).alias("trial_count"),
        ),
        deliveries.groupBy(SESSION_KEYS).agg(F.count("*").alias("delivery_count")),
    ]
    count_cols = [
        "samples",
        "repeated_samples",
        "log_rows",
        "logged_trials",
        "delivery_count",
    ]
    joined = reduce(
        lambda left, right: left.join(right, SESSION_KEYS, "full"), summaries
    )
    return joined.fillna(0, count_cols).fillna(False, ["registered"])


def find_empty_columns(samples: DataFrame) -> DataFrame:
    """Return one row per session and all-null column, as occurs when only one eye was recorded."""
    columns = samples.drop("session_id", "timestamp_ms").columns
    counts = samples.groupBy(SESSION_KEYS).agg(
        *[F.count(name).alias(name) for name in columns]
    )
    return (
        counts.unpivot(SESSION_KEYS, columns, "column_name", "filled")
        .where(col("filled") == 0)
        .drop("filled")
    )


def _step_counts(buckets: DataFrame) -> DataFrame:
    """Count occurrences of each time step between consecutive samples, per session.

    A stable clock repeats the same tick pattern, so steps are computed only once per distinct pattern.
    """

    def step_from_previous(offset: Column, index: Column) -> Column:
        return coalesce(offset - get("offsets", index - 1), "entry_step")

    chunked = with_chunk(buckets, "bucket", EVENT_CHUNK_BITS)
    return (
        with_nearest_values(
            chunked, SESSION_KEYS, ["bucket"], earlier={"previous_ms": col("last_ms")}
        )
        .groupBy(
            "session_id",
            "ticks.words",
            (col("first_ms") - col("previous_ms")).alias("entry_step"),
        )
        .count()
        .withColumn("offsets", tick_offsets(col("words")))
        .withColumn("step", explode(transform("offsets", step_from_previous)))
        .dropna(subset="step")
        .groupBy("session_id", "step")
        .agg(F.sum("count").alias("count"))
    )


def _most_frequent_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy(SESSION_KEYS).agg(
        max_by("step", struct("count", -col("step"))).alias("period_ms")
    )


def sample_periods(buckets: DataFrame) -> DataFrame:
    """Return the most frequent step (shortest on ties) as ``period_ms`` for each session with at least two samples."""
    return _most_frequent_steps(_step_counts(buckets))


def audit_sample_clock(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """Report each recording's sampling period, its gaps, and whether the period matches the registered rate."""
    step, count = col("step"), col("count")
    buckets = materialize(clock_buckets(samples))
    steps = materialize(_step_counts(buckets))
    periods = _most_frequent_steps(steps)
    excess_ms = greatest(step - col("period_ms"), lit(0))
    gap_stats = (
        join_group_stats(steps, periods, SESSION_KEYS)
        .groupBy("session_id", "period_ms")
        .agg(
            F.max(step).alias("longest_step_ms"),
            F.sum(count * (excess_ms > 0).cast("int")).alias("gaps"),
            F.sum(count * excess_ms).alias("gap_ms"),
        )
    )
    return (
        buckets.groupBy(SESSION_KEYS)
        .agg(
            F.sum("samples").alias("samples"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
        .join(gap_stats, SESSION_KEYS, "left")
        .fillna(0, ["gaps", "gap_ms"])
        .join(recordings.select("session_id", "sample_rate_hz"), SESSION_KEYS, "left")
        .withColumn(
            "rate_agrees",
            col("period_ms").cast("double") * col("sample_rate_hz") == 1000,
        )
        .drop("sample_rate_hz")
    )


def binocular_agreement(samples: DataFrame) -> DataFrame:
    """Compute tracking counts, median gaze disparity and pupil correlation per session from deduplicated samples."""
    left_tracked = is_tracked("left")
    right_tracked = is_tracked("right")
    (left_x, left_y), (right_x, right_y) = gaze("left"), gaze("right")
    disparities = value_counts(
        samples, SESSION_KEYS, hypot(left_x - right_x, left_y - right_y)
    )
    medians = describe(disparities, SESSION_KEYS).select(
        "session_id", col("median").alias("median_disparity")
    )
    states = {
        "both_eyes": left_tracked & right_tracked,
        "left_only": left_tracked & ~right_tracked,
        "right_only": ~left_tracked & right_tracked,
        "neither": ~left_tracked & ~right_tracked,
    }
    return (
        samples.groupBy(SESSION_KEYS)
        .agg(
            *[count_if(condition).alias(state) for state, condition in states.items()],
            pearson(col("left_pupil_size"), col("right_pupil_size")).alias("pupil_r"),
        )
        .join(medians, SESSION_KEYS)
        .select("session_id", *states, "median_disparity", "pupil_r")
    )


def calibration_offsets(timeline: Timeline, settings: StudySettings) -> DataFrame:
    """Compute the median gaze position in each baseline window, and count the stimulus samples on the picture
    before and after correcting for that position's offset from the fixation cross."""
    (x, y), (cross_x, cross_y) = gaze("comb"), settings.screen.center
    window = baseline_window(
        timeline.blocks("fixation"), settings.baseline_window, settings.screen
    )
    medians = materialize(
        window.groupBy(TRIAL_KEYS).agg(
            median(x).alias("median_x"), median(y).alias("median_y")
        )
    )
    corrected = x - (col("median_x") - cross_x), y - (col("median_y") - cross_y)
    counts = (
        timeline.blocks("stimulus")
        .attach(medians)
        .rows(is_tracked())
        .groupBy(TRIAL_KEYS)
        .agg(
            count_if(is_gaze_in_region(settings.stimulus_area)).alias("inside_before"),
            count_if(
                is_in_region(
                    settings.stimulus_area.widened(_EDGE_TOLERANCE_PX), *corrected
                )
            ).alias("inside_after"),
        )
    )
    return medians.join(counts, TRIAL_KEYS, "left").fillna(
        0, ["inside_before", "inside_after"]
    )
