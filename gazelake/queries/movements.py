"""Queries for eye movements: blinks, saccades, dwells and visits to interest areas."""

from pyspark.sql import DataFrame, SparkSession

from gazelake.operators import interest_areas, movements
from gazelake.operators.samples import clean_samples
from gazelake.operators.timeline import deduplicate_samples
from gazelake.plans.study import Study
from gazelake.sources.tables import read_table


def _load_distinct_samples(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_samples(clean_samples(read_table(spark, folder, "gaze_samples")))


def blink_saccade_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the tracker's blink and saccade flags into episodes with a start, end and amplitude."""
    return movements.blink_saccade_episodes(_load_distinct_samples(spark, folder))


def bridge_pupil_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate pupil size across blinks and other short gaps. The main job does not apply this step."""
    return movements.interpolate_pupil_gaps(_load_distinct_samples(spark, folder))


def gaze_dwells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's scan path: the ordered dwells (periods of stable gaze) during picture presentation."""
    return movements.gaze_dwells(Study.load(spark, folder).stimulus_rows())


def interest_area_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dwell time, first-look latency and pupil dilation per trial and interest area."""
    study = Study.load(spark, folder)
    areas_df = read_table(spark, folder, "interest_areas")
    return interest_areas.area_dwell(
        study.stimulus_rows(), study.baseline_statistics(), areas_df
    )


def interest_area_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count gaze transitions between each picture's interest areas across the whole study."""
    areas_df = read_table(spark, folder, "interest_areas")
    return interest_areas.area_transitions(
        Study.load(spark, folder).stimulus_rows(), areas_df
    )
