"""Helpers for building small test inputs."""

from collections.abc import Iterable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gazelake.plans.study import Study
from gazelake.schemas import TRACKER_EYES
from gazelake.settings import LogLayout, StudySettings
from tests.odd_study import SCHEMAS, make_arrow_table


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, list(rows)), SCHEMAS[name])


def sample(
    time: int,
    pupil: float | None = 500.0,
    x: float | None = 960.0,
    y: float | None = 300.0,
) -> dict:
    """Build a sample row for session 1 with the same values for every eye."""
    measures = {"gaze_x": x, "gaze_y": y, "pupil_size": pupil}
    return {"session_id": 1, "timestamp_ms": time} | {
        f"{eye}_{name}": value
        for eye in TRACKER_EYES
        for name, value in measures.items()
    }


def logged(trial: int, **fields: object) -> dict:
    """Build a trial log row for session 1. Markers are passed by block name."""
    marker_columns = dict(zip(LogLayout().blocks, LogLayout.markers))
    keys = {"session_id": 1, "row_no": trial + 1, LogLayout.trial: trial}
    return keys | {
        marker_columns.get(name, name): value for name, value in fields.items()
    }


def make_study(
    spark: SparkSession,
    samples: Iterable[dict],
    log_rows: Iterable[dict],
    settings: StudySettings = StudySettings(),
) -> Study:
    return Study.of(
        table(spark, "gaze_samples", samples),
        table(spark, "trial_log", log_rows),
        settings,
    )


def write_recording_files(
    folder: Path, participant: str, valence: str, pupil: int
) -> None:
    """Write a recording with a custom marker, condition and measure that the library does not define."""
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        f"{time},900,300,{400 if time < 300 else pupil},{time / 2}"
        for time in range(702)
    ]
    header = (
        "TIMESTAMP,AVERAGE_GAZE_X,AVERAGE_GAZE_Y,AVERAGE_PUPIL_SIZE,AVERAGE_VELOCITY_X"
    )
    (folder / f"{participant}_et.csv").write_text("\n".join([header, *lines]))
    (folder / f"{participant}_stim.csv").write_text(
        f'stimuli,Valence,loop.thisN,et_fixationtime,et_stimulustime,et_ratingtime\n"a,b.png",{valence},0.0,0,300,700\n'
    )


def mount_folder(spark: SparkSession, folder: Path) -> str:
    """Mount the folder in Hadoop ViewFS and return its URI, which neither Python nor PyArrow can open."""
    mount_table = f"lab{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./study", folder.as_uri()
    )
    return f"viewfs://{mount_table}/study"


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]
