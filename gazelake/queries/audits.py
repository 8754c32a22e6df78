"""Data quality checks on logs and recordings, to run before or alongside the main job."""

from pyspark.sql import DataFrame, SparkSession

from gazelake.operators import log_audits, recording_audits, sketches
from gazelake.operators.samples import clean_samples
from gazelake.operators.timeline import Timeline, deduplicate_samples
from gazelake.plans import raw_study, reports
from gazelake.plans.study import Study
from gazelake.scratch import new_temp_path
from gazelake.sources.tables import read_table, read_tables


def study_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return a per-session inventory of the recordings, samples, trial log and deliveries tables."""
    tables = read_tables(
        spark, folder, "gaze_samples", "trial_log", "recordings", "deliveries"
    )
    return recording_audits.session_inventory(*tables)


def marker_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each session's logged block timestamps are non-decreasing."""
    return log_audits.audit_marker_order(read_table(spark, folder, "trial_log"))


def raw_log_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each delivered log's block timestamps are non-decreasing, using the markers in its header."""
    return raw_study.log_order(read_table(spark, folder, "deliveries"))


def sorted_marker_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return marker timestamps in both logged and sorted order to show where a log is out of order."""
    return log_audits.sorted_marker_times(read_table(spark, folder, "trial_log"))


def marker_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the markers that exact matching drops or duplicates, with each one's offset to the next sample."""
    return log_audits.audit_marker_matches(
        *read_tables(spark, folder, "gaze_samples", "trial_log")
    )


def inherited_attribute_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log rows whose samples inherited an attribute from an earlier trial."""
    samples, trial_log = read_tables(spark, folder, "gaze_samples", "trial_log")
    return log_audits.audit_inherited_attributes(
        Study.of(samples, trial_log).timeline, trial_log
    )


def trial_log_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate or skipped trial numbers, missing or out-of-order markers, and unknown pictures."""
    version = reports.check_logs(
        *read_tables(spark, folder, "trial_log", "pictures"),
        new_temp_path(spark, "log-check")
    )
    return version.read("problems")


def sample_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each recording's observed sampling period and gaps with the rate in the recordings table."""
    return recording_audits.audit_sample_clock(
        *read_tables(spark, folder, "gaze_samples", "recordings")
    )


def empty_sample_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measure columns that are entirely null for each stored recording."""
    return recording_audits.find_empty_columns(
        clean_samples(read_table(spark, folder, "gaze_samples"))
    )


def binocular_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eye's tracking rate and the agreement between the two eyes, per recording."""
    samples = clean_samples(read_table(spark, folder, "gaze_samples"))
    return recording_audits.binocular_agreement(deduplicate_samples(samples))


def calibration_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's gaze offset from the fixation cross and the improvement from correcting it."""
    study = Study.load(spark, folder)
    return recording_audits.calibration_offsets(study.timeline, study.settings)


def approx_pupil_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate pupil size quantiles per site and eye, for comparing trackers."""
    samples, recordings = read_tables(spark, folder, "gaze_samples", "recordings")
    return sketches.pupil_quantiles(Timeline.of(clean_samples(samples)), recordings)
