"""Per-trial pupil baselines (resting pupil size) and baseline normalization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    collect_list,
    desc,
    first,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    regr_slope,
    stddev_samp,
    try_divide,
    when,
)

from gazelake.functions.gaze import is_gaze_in_region
from gazelake.functions.numbers import integer_divide
from gazelake.functions.statistics import DESCRIPTIVE_STATS
from gazelake.functions.ticks import tick_count, ticks_through
from gazelake.operators.columns import build_aggregates, relocate_columns
from gazelake.operators.groups import join_group_stats, top_n_per_group
from gazelake.operators.sequences import ROW_CHUNK_BITS, with_running_count, with_chunk
from gazelake.operators.timeline import Timeline
from gazelake.schemas import EYES, SESSION_KEYS, TRACKER_EYES, TRIAL_KEYS
from gazelake.scratch import materialize
from gazelake.settings import SCREEN, Region

# Maps each ratio column prefix to the baseline statistic used as its divisor.
RATIO_KINDS = {"med": "median", "mean": "mean"}

_LONG_TRIAL_SPLITS = 1024


def baseline_divisor_columns(eyes: Sequence[str] = EYES) -> list[str]:
    """Return the names of the baseline columns used to normalize each eye's pupil size."""
    return [
        f"fix_{stat}_{eye}_pupil_size" for eye in eyes for stat in RATIO_KINDS.values()
    ]


def last_samples(df: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` rows of each trial, ranked latest first in ``place``."""
    latest_first = [desc("timestamp_ms")]
    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark does not push a limit this large below the shuffle, so take a salted top-N first to shrink long trials.
        salted = df.withColumn("salt", pmod(F.hash("timestamp_ms"), _LONG_TRIAL_SPLITS))
        df = top_n_per_group(salted, [*TRIAL_KEYS, "salt"], latest_first, count).drop(
            "salt"
        )
    return top_n_per_group(df, TRIAL_KEYS, latest_first, count)


def baseline_window(
    fixation: Timeline, size: int, screen: Region = SCREEN, eye: str = "comb"
) -> DataFrame:
    """Return the last ``size`` samples with on-screen gaze in each trial's fixation block."""
    return last_samples(fixation.rows(is_gaze_in_region(screen, eye)), size)


def _pupil_statistics(prefix: str, eyes: Sequence[str]) -> list[Column]:
    return build_aggregates(
        [f"{eye}_pupil_size" for eye in eyes],
        DESCRIPTIVE_STATS,
        prefix + "_{stat}_{column}",
    )


def summarize_baselines(
    window: DataFrame, keys: Sequence[str] = TRIAL_KEYS, eyes: Sequence[str] = EYES
) -> DataFrame:
    """Aggregate each baseline window into five pupil statistics per eye, its start time, and its row count at that
    time. Tied markers duplicate a sample into several rows, of which the window may include only some.
    """
    timestamps = collect_list("timestamp_ms")
    start_ms = F.min("timestamp_ms")
    rows_at_start = F.size(timestamps) - F.size(array_remove(timestamps, start_ms))
    return window.groupBy(*keys).agg(
        *_pupil_statistics("fix", eyes),
        start_ms.alias("window_start_ms"),
        rows_at_start.alias("rows_at_start"),
    )


def with_missing_samples(
    baselines: DataFrame,
    fixation: Timeline,
    size: Column | int,
    keys: Sequence[str] = TRIAL_KEYS,
) -> DataFrame:
    """Add ``missing_samples``, the number of fixation samples skipped to fill each window.

    It is negative if the window is shorter than ``size`` even when the skipped samples are counted.
    """
    passthrough_columns = [
        name
        for name in baselines.columns
        if name not in (*keys, "window_start_ms", "rows_at_start")
    ]
    samples_after_start = col("samples") - tick_count(
        ticks_through(col("ticks"), col("window_start_ms"))
    )
    return (
        join_group_stats(
            fixation.stretches.select(*TRIAL_KEYS, "samples", "ticks"),
            baselines,
            TRIAL_KEYS,
        )
        .groupBy(*keys)
        .agg(
            *[first(name).alias(name) for name in passthrough_columns],
            (first("rows_at_start") + F.sum(samples_after_start) - size).alias(
                "missing_samples"
            ),
        )
    )


def with_pupil_ratios(df: DataFrame, eyes: Sequence[str] = EYES) -> DataFrame:
    """Divide each eye's pupil size by the :func:`baseline_divisor_columns` in ``df``, then drop those columns.

    The ratio is null if the baseline is null or zero.
    """
    ratios = {
        f"{kind}_{eye}_pupil_norm_fix": try_divide(
            f"{eye}_pupil_size", f"fix_{stat}_{eye}_pupil_size"
        )
        for eye in eyes
        for kind, stat in RATIO_KINDS.items()
    }
    columns_by_anchor = {
        f"{eye}_pupil_size": [f"{kind}_{eye}_pupil_norm_fix" for kind in RATIO_KINDS]
        for eye in eyes
    }
    return relocate_columns(
        df.withColumns(ratios).drop(*baseline_divisor_columns(eyes)), columns_by_anchor
    )


def _legacy_baselines(df: DataFrame, size: int, prefix: str) -> DataFrame:
    window = last_samples(df, size).where(col("average_gaze_x").isNotNull())
    non_null_count = F.count("average_pupil_size").alias(f"{prefix}_n")
    return window.groupBy(TRIAL_KEYS).agg(
        *_pupil_statistics(prefix, TRACKER_EYES), non_null_count
    )


def legacy_fixation_baselines(timeline: Timeline, size: int) -> DataFrame:
    """Compute baselines by the legacy rule: take the last samples, then drop untracked ones without replacing them."""
    return _legacy_baselines(timeline.blocks("fixationtime").rows(), size, "fix")


def legacy_prefixation_baselines(timeline: Timeline, size: int) -> DataFrame:
    """Apply the legacy rule to the screen before each fixation: the previous trial's text, or the instructions.

    The last such screen of a session precedes no trial and is excluded.
    """
    screens = timeline.blocks("instructions", "texttime")
    next_trial = when(col("block") == "instructions", 0).otherwise(
        col("trial").cast("long") + 1
    )
    trial_bounds = materialize(
        screens.stretches.groupBy(SESSION_KEYS).agg(
            F.max(next_trial).alias("unplayed_trial")
        )
    )
    samples = (
        screens.attach(trial_bounds, SESSION_KEYS)
        .where(next_trial < col("unplayed_trial"))
        .rows()
    )
    return _legacy_baselines(
        samples.withColumn("trial", next_trial.cast("int")), size, "pf"
    )


def baseline_panels(baselines: DataFrame, num_panels: int = 3) -> DataFrame:
    """Return each trial's baseline with a one-standard-deviation band, binned into equal-width panels by position."""
    ranked = with_running_count(
        with_chunk(baselines, "trial", ROW_CHUNK_BITS), SESSION_KEYS, ["trial"]
    )
    last_position = col("total") - 1
    panel = least(
        integer_divide(num_panels * col("preceding"), last_position) + 1,
        lit(num_panels),
    )
    median = col("fix_median_comb_pupil_size")
    sd = col("fix_sd_comb_pupil_size")
    return ranked.select(
        *TRIAL_KEYS,
        when(last_position > 0, panel)
        .otherwise(num_panels // 2 + 1)
        .cast("int")
        .alias("panel"),
        median.alias("pupil_median"),
        col("fix_mean_comb_pupil_size").alias("pupil_mean"),
        (median - sd).alias("band_low"),
        (median + sd).alias("band_high"),
        "missing_samples",
    )


def baseline_drift(baselines: DataFrame) -> DataFrame:
    """Summarize each session's baseline variability and linear trend, in tracker units per trial."""
    baseline = col("fix_median_comb_pupil_size")
    return (
        baselines.where(baseline.isNotNull())
        .groupBy(SESSION_KEYS)
        .agg(
            F.count("*").alias("trials"),
            avg(baseline).alias("mean_baseline"),
            stddev_samp(baseline).alias("sd_baseline"),
            min_by(baseline, "trial").alias("first_baseline"),
            max_by(baseline, "trial").alias("last_baseline"),
            regr_slope(baseline, "trial").alias("slope"),
        )
    )
