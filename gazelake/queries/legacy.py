"""Queries for the legacy study, whose samples were labelled before archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gazelake.operators import log_audits
from gazelake.operators.samples import parse_legacy_samples
from gazelake.plans.legacy import (
    LegacyStudy,
    explore_legacy,
    preprocess_legacy,
    read_epoch_series,
)
from gazelake.schemas import LEGACY_ATTRIBUTES
from gazelake.scratch import new_temp_path
from gazelake.sources.tables import read_table


def _read_legacy_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_samples")


def legacy_prepare_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed legacy samples with default labels and gaze distance from the screen centre."""
    return LegacyStudy.load(spark, folder).samples()


def legacy_fixation_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each legacy trial's baseline from the last 100 samples of its fixation block."""
    return LegacyStudy.load(spark, folder).fixation_baselines()


def legacy_prefixation_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each legacy trial's baseline from the last 200 samples of its prefixation screen."""
    return LegacyStudy.load(spark, folder).prefixation_baselines()


def legacy_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Compute legacy epoch statistics, normalised against both the fixation and prefixation baselines."""
    return preprocess_legacy(
        _read_legacy_samples(spark, folder), new_temp_path(spark, "legacy")
    ).read("epochs")


def legacy_epoch_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each legacy trial's normalised pupil time series, read back from the saved epoch CSV."""
    return read_epoch_series(
        preprocess_legacy(
            _read_legacy_samples(spark, folder), new_temp_path(spark, "legacy")
        )
    )


def legacy_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploratory tables and return metrics for gaze centrality and pupil-distance correlation."""
    return explore_legacy(
        _read_legacy_samples(spark, folder), new_temp_path(spark, "exploration")
    ).read("figures")


def legacy_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find legacy trials whose attributes change during the stimulus; the summaries assume they are constant."""
    stimulus_df = parse_legacy_samples(_read_legacy_samples(spark, folder)).where(
        col("block") == "stimulustime"
    )
    return log_audits.find_attribute_conflicts(stimulus_df, LEGACY_ATTRIBUTES)


def legacy_under_current_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compare legacy dilations under the legacy and current baseline rules, as a check before pooling the studies."""
    return LegacyStudy.load(spark, folder).under_current_rules()


def gaze_pupil_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of pupil size on gaze distance per legacy session, with a 95% confidence band."""
    return LegacyStudy.load(spark, folder).pupil_fit()


def gaze_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the smoothed density of horizontal and vertical gaze position per legacy session."""
    return LegacyStudy.load(spark, folder).gaze_density()
