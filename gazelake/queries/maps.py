"""Queries for spatial maps of gaze and pupil size over the screen and the pictures."""

from pyspark.sql import DataFrame, SparkSession

from gazelake.functions.hexgrid import HexGrid
from gazelake.operators import hexmaps, sketches
from gazelake.operators.tracking import is_scored_block
from gazelake.plans.study import Study
from gazelake.settings import SCREEN, STIMULUS_AREA

_SCREEN_GRID = HexGrid(SCREEN)
_PICTURE_GRID = HexGrid(STIMULUS_AREA)
_PUPIL_MAP_COLUMNS = [
    "session_id",
    "eye",
    "cell_id",
    "hex_x",
    "hex_y",
    "pupil_med",
    "pupil_sd",
]


def _load_scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Study.load(spark, folder).timeline.where(is_scored_block()).rows()


def hex_density_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hex-binned gaze density over the screen per session and eye, excluding sparse cells."""
    return hexmaps.gaze_maps(_load_scored_rows(spark, folder), _SCREEN_GRID)


def hex_density_stimulus(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hex-binned gaze density per eye over the stimulus area during picture presentation."""
    return hexmaps.gaze_maps(Study.load(spark, folder).stimulus_rows(), _PICTURE_GRID)


def hex_dense_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stimulus samples in dense hex cells, with each cell's centre, count and normalised count."""
    stimulus_df = Study.load(spark, folder).stimulus_rows(STIMULUS_AREA)
    sample_columns = [
        "session_id",
        "timestamp_ms",
        "row_no",
        "trial",
        "comb_gaze_x",
        "comb_gaze_y",
        "comb_pupil_size",
    ]
    return hexmaps.samples_in_dense_cells(stimulus_df, _PICTURE_GRID).select(
        *sample_columns, "cell_id", "hex_x", "hex_y", "count", "hex_ncount"
    )


def hex_pupil_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and standard deviation of raw pupil size per session, eye and picture hex cell."""
    return hexmaps.pupil_maps(
        Study.load(spark, folder).stimulus_rows(), _PICTURE_GRID, ["raw"]
    ).select(_PUPIL_MAP_COLUMNS)


def hex_pupil_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and standard deviation of baseline-normalised pupil size per picture hex cell."""
    normalized_df = Study.load(spark, folder).normalized_stimulus_rows()
    return hexmaps.pupil_maps(normalized_df, _PICTURE_GRID, ["normalized"]).select(
        _PUPIL_MAP_COLUMNS
    )


def hex_value_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp each pupil map to the middle 60% of its range for use with a colour scale."""
    return hexmaps.clamp_maps(
        hexmaps.pupil_maps(
            Study.load(spark, folder).normalized_stimulus_rows(), _PICTURE_GRID
        )
    )


def hex_map_by_picture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a gaze map for each picture, aggregated across all sessions."""
    return hexmaps.picture_maps(Study.load(spark, folder).picture_rows(), _PICTURE_GRID)


def gaze_map_typicality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the similarity of each session's screen gaze map to the other sessions' to detect bad calibrations."""
    return hexmaps.map_similarity(
        hexmaps.gaze_maps(_load_scored_rows(spark, folder), _SCREEN_GRID, ["comb"])
    )


def approx_gaze_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of viewed pixels and sessions for each picture."""
    return sketches.gaze_coverage(Study.load(spark, folder).picture_rows())
