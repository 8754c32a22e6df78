"""Queries that fit and apply statistical models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gazelake.models import hotspots, robust_line, trimming
from gazelake.operators.distributions import value_counts
from gazelake.plans import modelling
from gazelake.plans.legacy import LegacyStudy
from gazelake.plans.study import Study
from gazelake.schemas import EYES, SESSION_KEYS
from gazelake.scratch import new_temp_path
from gazelake.sources.tables import read_table, read_tables


def gaze_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find four gaze hotspots for each picture."""
    return hotspots.find_gaze_hotspots(Study.load(spark, folder).picture_rows())


def robust_gaze_pupil_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Huber regression of pupil size on gaze distance per legacy session to limit the influence of artefacts."""
    return robust_line.fit_huber_lines(
        LegacyStudy.load(spark, folder).distance_pupil_pairs()
    )


def trim_pupil_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively trim pupil size outliers and return the plausible range per session and eye."""
    study = Study.load(spark, folder)
    pupil_columns = [col(f"{eye}_pupil_size").alias(eye) for eye in EYES]
    pupil_sizes_df = study.stimulus_rows(study.settings.screen).unpivot(
        SESSION_KEYS, pupil_columns, "eye", "size"
    )
    return trimming.trim_outliers(
        value_counts(pupil_sizes_df, ["session_id", "eye"], "size"),
        ["session_id", "eye"],
    )


def pupil_position_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Correct each sample's pupil size for gaze position, using a model trained on the same session."""
    study = Study.load(spark, folder)
    surfaces_df = modelling.train_pupil_surfaces(
        study, new_temp_path(spark, "pupil-surfaces")
    ).read("surfaces")
    return modelling.correct_pupils(study, surfaces_df)


def decode_trial_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each trial's picture was old, using a pupil model trained on other sessions."""
    return modelling.train_trial_decoder(
        Study.load(spark, folder), new_temp_path(spark, "decoder")
    ).read("scores")


def saccade_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict saccades from gaze movement and return the predictions alongside the tracker's saccade flag."""
    version = modelling.train_saccade_classifier(
        read_table(spark, folder, "gaze_samples"), new_temp_path(spark, "saccades")
    )
    return version.read("predictions")


def mixed_growth_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit pupil growth curves per cohort and trial type, accounting for participant, picture and trial effects."""
    metadata_dfs = read_tables(spark, folder, "recordings", "participants")
    version = modelling.train_growth_curves(
        Study.load(spark, folder), *metadata_dfs, new_temp_path(spark, "growth-curves")
    )
    return version.read("curves")


def gaze_state_model(spark: SparkSession, folder: str) -> DataFrame:
    """Label each dwell with its most likely hidden viewing state."""
    version = modelling.train_viewing_states(
        Study.load(spark, folder), new_temp_path(spark, "viewing-states")
    )
    return version.read("dwells")
