"""Queries for pupil responses per trial, participant, cohort and picture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from gazelake.models import resampling
from gazelake.operators import baselines, responses
from gazelake.operators.markers import trial_rows
from gazelake.plans import modelling
from gazelake.plans.study import Study
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import new_temp_path
from gazelake.sources.tables import read_table, read_tables


def _load_dilations(spark: SparkSession, folder: str) -> DataFrame:
    return responses.epoch_dilations(Study.load(spark, folder).epochs(["comb"]))


def _load_participant_time_courses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.participant_time_courses(
        _load_dilations(spark, folder), read_table(spark, folder, "recordings")
    )


def _load_cohort_time_courses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.with_cohort(
        _load_participant_time_courses(spark, folder),
        read_table(spark, folder, "participants"),
    )


def trial_pupil_response(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each trial's pupil time course to its mean, peak and peak epoch."""
    return responses.trial_responses(_load_dilations(spark, folder))


def grand_average_time_course(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean pupil time course per cohort and trial type, weighting participants equally."""
    return responses.grand_average(_load_cohort_time_courses(spark, folder))


def old_new_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare dilation for old (previously seen) and new pictures with a paired t-statistic per epoch."""
    return responses.paired_contrast(
        responses.old_new_differences(_load_participant_time_courses(spark, folder))
    )


def response_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise accuracy, response time and dilation on correct and incorrect answers per session and trial type."""
    trials_df = trial_rows(read_table(spark, folder, "trial_log"))
    return responses.answer_summary(
        trials_df, responses.trial_dilations(_load_dilations(spark, folder))
    )


def baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure baseline pupil variability and drift per session, which can indicate fatigue or lighting changes."""
    return baselines.baseline_drift(Study.load(spark, folder).baseline_statistics())


def retest_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test-retest reliability of baseline pupil size and dilation across participants' first two sessions."""
    study = Study.load(spark, folder)
    drift_df = baselines.baseline_drift(study.baseline_statistics())
    trial_dilations_df = responses.trial_dilations(
        responses.epoch_dilations(study.epochs(["comb"]))
    )
    session_means_df = drift_df.select(
        "session_id", col("mean_baseline").alias("baseline")
    ).join(
        trial_dilations_df.groupBy(SESSION_KEYS).agg(
            avg("mean_dilation").alias("dilation")
        ),
        SESSION_KEYS,
        "left",
    )
    return responses.retest_reliability(
        session_means_df, read_table(spark, folder, "recordings")
    )


def picture_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each picture's mean dilation before and after adjusting for brightness."""
    trial_dilations_df = responses.trial_dilations(_load_dilations(spark, folder))
    return responses.picture_effects(
        trial_dilations_df, read_table(spark, folder, "pictures")
    )


def bootstrap_time_course(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence bands for the mean pupil time course per cohort and trial type."""
    return resampling.bootstrap_bands(_load_cohort_time_courses(spark, folder))


def cluster_permutation_test(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of epochs in which old and new pictures differ, correcting for multiple comparisons."""
    return resampling.cluster_test(
        responses.old_new_differences(_load_participant_time_courses(spark, folder))
    )


def cohort_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare patients and controls on baseline pupil size, dilation and the old-new effect, adjusting for age."""
    metadata_dfs = read_tables(spark, folder, "recordings", "participants")
    version = modelling.compare_cohorts(
        Study.load(spark, folder), *metadata_dfs, new_temp_path(spark, "cohorts")
    )
    return version.read("comparison")
