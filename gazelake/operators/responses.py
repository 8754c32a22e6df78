"""Aggregate epochs into pupil response metrics per trial, session, participant and picture.

*Dilation* is an epoch's median pupil size relative to the trial's baseline, so 1 means no change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    regr_slope,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from gazelake.functions.numbers import finite_or_null
from gazelake.functions.statistics import pearson, has_multiple_values
from gazelake.operators.columns import stack
from gazelake.operators.distributions import describe, value_counts
from gazelake.operators.groups import (
    first_row_per_group,
    join_group_stats,
    top_n_per_group,
)
from gazelake.schemas import EPOCH_KEYS, SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize

DILATION_COLUMN = "stim_med_comb_pupil_norm_fix"

# A standard deviation below this is floating-point error and yields a null t statistic.
MIN_STDDEV = 1e-12

_PEAK_TOLERANCE = 1e-9
_TRIAL_ATTRIBUTES = ("stimuli", "trial_type", "key_resp_corr")


def epoch_dilations(epochs: DataFrame) -> DataFrame:
    """Return the epochs with a non-null ``dilation``, along with their trial attributes."""
    return epochs.select(
        *EPOCH_KEYS, *_TRIAL_ATTRIBUTES, col(DILATION_COLUMN).alias("dilation")
    ).dropna(subset="dilation")


def trial_dilations(dilations: DataFrame) -> DataFrame:
    """Compute each trial's mean and peak of :func:`epoch_dilations`, weighting all epochs equally."""
    return dilations.groupBy(TRIAL_KEYS).agg(
        *[F.min(name).alias(name) for name in _TRIAL_ATTRIBUTES],
        F.count("*").alias("epochs"),
        avg("dilation").alias("mean_dilation"),
        F.max("dilation").alias("peak_dilation"),
    )


def trial_responses(dilations: DataFrame) -> DataFrame:
    """Return :func:`trial_dilations` with the first epoch that reaches the peak."""
    dilations = materialize(dilations)
    trials = trial_dilations(dilations)
    return (
        join_group_stats(dilations.select(*EPOCH_KEYS, "dilation"), trials, TRIAL_KEYS)
        .where(col("peak_dilation") - col("dilation") <= _PEAK_TOLERANCE)
        .groupBy(trials.columns)
        .agg(F.min("epoch").alias("peak_epoch"))
    )


def participant_time_courses(dilations: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute each participant's mean dilation per trial type and epoch, pooled over all their sessions and trials."""
    session_participants = recordings.select("session_id", "participant_id").dropna()
    return (
        dilations.groupBy("session_id", "trial_type", "epoch")
        .agg(F.sum("dilation").alias("total"), F.count("*").alias("trials"))
        .join(session_participants, SESSION_KEYS)
        .groupBy("participant_id", "trial_type", "epoch")
        .agg(
            (F.sum("total") / F.sum("trials")).alias("dilation"),
            F.sum("trials").alias("trials"),
        )
    )


def with_cohort(df: DataFrame, participants: DataFrame) -> DataFrame:
    return df.join(
        participants.select("participant_id", "cohort"), "participant_id", "left"
    )


def grand_average(time_courses: DataFrame) -> DataFrame:
    """Compute the mean and standard error of :func:`participant_time_courses` per cohort, trial type and epoch."""
    return time_courses.groupBy("cohort", "trial_type", "epoch").agg(
        F.count("*").alias("participant_count"),
        F.sum("trials").alias("trial_count"),
        avg("dilation").alias("mean_dilation"),
        (stddev_samp("dilation") / sqrt(F.count("*"))).alias("sem"),
    )


def old_new_differences(time_courses: DataFrame) -> DataFrame:
    """Compute dilation to old pictures minus dilation to new pictures, per participant and epoch."""
    old, new = (
        F.max(when(col("trial_type") == kind, col("dilation")))
        for kind in ("old", "new")
    )
    return (
        time_courses.groupBy("participant_id", "epoch")
        .agg((old - new).alias("difference"))
        .dropna(subset="difference")
    )


def t_statistic(mean: Column, stddev: Column, count: Column) -> Column:
    return when(stddev >= MIN_STDDEV, mean / (stddev / sqrt(count)))


def paired_contrast(differences: DataFrame) -> DataFrame:
    """Compute the paired t statistic of :func:`old_new_differences` for each epoch."""
    return (
        differences.groupBy("epoch")
        .agg(
            F.count("*").alias("participant_count"),
            avg("difference").alias("mean_diff"),
            stddev_samp("difference").alias("sd_diff"),
        )
        .withColumn(
            "t", t_statistic(col("mean_diff"), col("sd_diff"), col("participant_count"))
        )
    )


def trial_usability(
    logged_trials: DataFrame, block_counts: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Label each logged trial as usable, or with the first exclusion reason that applies.

    ``block_counts`` comes from the tracking tables.
    """
    stimulus_counts = block_counts.where(col("block") == "stimulus").select(
        *TRIAL_KEYS,
        col("n").alias("stimulus_rows"),
        col("comb_in_stimulus").alias("kept_rows"),
    )
    status = (
        when(col("stimulus_rows") == 0, "no_stimulus")
        .when(col("fix_median_comb_pupil_size") == 0, "no_baseline")
        .when(2 * col("kept_rows") < col("stimulus_rows"), "little_gaze")
        .otherwise("usable")
    )
    return (
        logged_trials.select(TRIAL_KEYS)
        .distinct()
        .join(stimulus_counts, TRIAL_KEYS, "left")
        .join(baselines, TRIAL_KEYS, "left")
        .fillna(0, ["stimulus_rows", "kept_rows", "fix_median_comb_pupil_size"])
        .select(*TRIAL_KEYS, "stimulus_rows", "kept_rows", status.alias("status"))
    )


def answer_summary(logged_trials: DataFrame, trials: DataFrame) -> DataFrame:
    """Summarise accuracy, response time and dilation on correct and incorrect answers, per session and trial type.

    Logged trials are deduplicated by keeping the latest row. ``trials`` is the output of :func:`trial_dilations`.
    """
    answers = first_row_per_group(
        logged_trials, TRIAL_KEYS, [desc("row_no")]
    ).withColumn("group", struct("session_id", "trial_type"))
    is_answered = col("key_resp_rt").isNotNull()
    marked_correct = col("key_resp_corr").eqNullSafe(1)
    is_correct = is_answered & marked_correct
    is_incorrect = is_answered & ~marked_correct
    rt_stats = describe(
        value_counts(answers.where(is_correct), ["group"], "key_resp_rt"), ["group"]
    )
    return (
        answers.join(trials.select(*TRIAL_KEYS, "mean_dilation"), TRIAL_KEYS, "left")
        .groupBy("group")
        .agg(
            F.count("*").alias("trials"),
            count_if(is_answered).alias("answered"),
            try_divide(count_if(is_correct), count_if(is_answered)).alias("accuracy"),
            avg(when(is_correct, col("mean_dilation"))).alias("dilation_right"),
            avg(when(is_incorrect, col("mean_dilation"))).alias("dilation_wrong"),
        )
        .join(
            rt_stats.select("group", col("median").alias("median_rt")), "group", "left"
        )
        .select(
            "group.*",
            "trials",
            "answered",
            "accuracy",
            "median_rt",
            "dilation_right",
            "dilation_wrong",
        )
    )


def retest_reliability(sessions: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute each measure's test-retest reliability from each participant's first two sessions with a non-null value.

    ``sessions`` has ``session_id`` and one column per measure. The result has exactly one row per measure.
    """
    measures = sessions.drop("session_id").columns
    values = sessions.unpivot(SESSION_KEYS, measures, "measure", "value").dropna()
    visits = values.join(
        recordings.select("session_id", "participant_id", "recorded_at").dropna(),
        SESSION_KEYS,
    )
    first, second = (F.max(when(col("place") == rank, col("value"))) for rank in (1, 2))
    pairs = (
        top_n_per_group(
            visits, ["measure", "participant_id"], ["recorded_at", "session_id"], 2
        )
        .groupBy("measure", "participant_id")
        .agg(first.alias("first"), second.alias("second"))
        .dropna()
    )

    def build_aggregates(measure: str) -> dict[str, Column]:
        first, second = (
            when(col("measure") == measure, col(visit)) for visit in ("first", "second")
        )
        return {
            "participant_count": F.count(first),
            "mean_first": avg(first),
            "mean_second": avg(second),
            "r": pearson(first, second),
        }

    return pairs.select(
        stack("measure", {measure: build_aggregates(measure) for measure in measures})
    )


def picture_effects(trials: DataFrame, pictures: DataFrame) -> DataFrame:
    """Compute each picture's mean of :func:`trial_dilations`, both raw and adjusted for the linear effect of luminance."""
    picture_stats = trials.groupBy("stimuli").agg(
        F.count("*").alias("trials"),
        count_distinct("session_id").alias("session_count"),
        avg("mean_dilation").alias("mean_dilation"),
    )
    catalogue = pictures.select(
        "stimuli", "category", finite_or_null("luminance").alias("luminance")
    )
    effects = materialize(
        catalogue.join(picture_stats, "stimuli", "left").fillna(
            0, ["trials", "session_count"]
        )
    )
    luminance = col("luminance")
    dilation = col("mean_dilation")
    slope, mean_luminance = (
        effects.dropna(subset=["luminance", "mean_dilation"])
        .agg(
            when(has_multiple_values(luminance), regr_slope(dilation, luminance)),
            avg(luminance),
        )
        .first()
    )
    return effects.withColumn(
        "adjusted_dilation", dilation - lit(slope) * (luminance - lit(mean_luminance))
    )
