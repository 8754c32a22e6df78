"""Jobs for the legacy study, whose samples were archived as text and are already labelled."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, try_divide
from pyspark.sql.types import StructType

from gazelake.functions.csv_text import join_fields
from gazelake.functions.gaze import is_gaze_in_region
from gazelake.operators import baselines, density, epochs, regression
from gazelake.operators.groups import join_group_stats
from gazelake.operators.samples import parse_legacy_samples
from gazelake.operators.timeline import Timeline
from gazelake.schemas import (
    DOUBLE,
    EPOCH_KEYS,
    INT,
    LEGACY_ATTRIBUTES,
    LONG,
    SESSION_KEYS,
    SUMMARY_MEASURES,
    TEXT,
    TRACKER_EYES,
    TRIAL_KEYS,
    schema,
)
from gazelake.scratch import materialize, run_concurrently
from gazelake.settings import LegacySettings, StudySettings
from gazelake.sources.csv_files import read_by_header
from gazelake.sources.file_trees import FileTree
from gazelake.sources.legacy_files import LegacyFiles
from gazelake.sources.outputs import Output, Version
from gazelake.sources.stage_csv import read_csv, write_csv
from gazelake.sources.tables import read_table
from gazelake.sources.text_files import find_common_folder, write_csv_files

_FILE_NAMES = {
    "epochs": "epoch_summary.csv",
    "fixation": "fixation_summary.csv",
    "prefixation": "prefixation_summary.csv",
}

EPOCH_CSV_SCHEMA: StructType = schema(
    session_id=LONG,
    trial=INT,
    epoch=INT,
    stimuli=TEXT,
    group_label=TEXT,
    key_resp_rt=DOUBLE,
    key_resp_corr=INT,
    correct_ans=TEXT,
    **{
        f"stim_{stat}_{eye}_{measure}": DOUBLE
        for measure in SUMMARY_MEASURES
        for eye in TRACKER_EYES
        for stat in ("mean", "med", "sd")
    },
    stim_n=LONG,
    **{
        f"stim_med_{eye}_pupil_norm_{baseline}": DOUBLE
        for eye in TRACKER_EYES
        for baseline in ("fix", "pf")
    },
)


@dataclass(frozen=True)
class LegacyStudy:
    """The stages of the legacy job. Each stage parses only the measure columns needed downstream."""

    timeline: Timeline
    settings: LegacySettings

    @classmethod
    def of(
        cls, samples: DataFrame, settings: LegacySettings = LegacySettings()
    ) -> LegacyStudy:
        return cls(
            Timeline.of(
                parse_legacy_samples(samples, settings.screen), ["trial", "block"]
            ),
            settings,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        settings: LegacySettings = LegacySettings(),
    ) -> LegacyStudy:
        return cls.of(read_table(spark, folder, "legacy_samples"), settings)

    @contextmanager
    def for_several_passes(self) -> Iterator[LegacyStudy]:
        """Yield a study with only the attribute, gaze and pupil columns, whose stages share a single shuffle."""
        measures = [
            f"{eye}_{measure}" for measure in SUMMARY_MEASURES for eye in TRACKER_EYES
        ]
        columns = [*LEGACY_ATTRIBUTES, *measures, "average_gaze_dist"]
        with self.timeline.for_several_passes(columns) as timeline:
            yield LegacyStudy(timeline, self.settings)

    def samples(self) -> DataFrame:
        """Return the typed, deduplicated samples."""
        return self.timeline.unlabelled_rows()

    def fixation_baselines(self) -> DataFrame:
        return baselines.legacy_fixation_baselines(
            self.timeline, self.settings.fixation_window
        )

    def prefixation_baselines(self) -> DataFrame:
        return baselines.legacy_prefixation_baselines(
            self.timeline, self.settings.prefixation_window
        )

    def raw_epochs(self) -> DataFrame:
        """Compute gaze and pupil statistics per stimulus epoch, before normalization."""
        in_stimulus_area = is_gaze_in_region(self.settings.stimulus_area, "average")
        epoch_samples = epochs.epoch_rows(
            self.timeline.blocks("stimulustime"),
            self.settings.epoch_ms,
            in_stimulus_area,
        )
        return epochs.summarize_epochs(epoch_samples, LEGACY_ATTRIBUTES, TRACKER_EYES)

    def under_current_rules(
        self, window: int = StudySettings.baseline_window
    ) -> DataFrame:
        """Compare each epoch's pupil dilation under the legacy baseline and the main job's baseline rule."""
        fixation = self.timeline.blocks("fixationtime")
        median = col("fix_median_average_pupil_size")
        current_window = baselines.baseline_window(
            fixation, window, self.settings.screen, "average"
        )
        current_baselines = baselines.summarize_baselines(
            current_window, eyes=["average"]
        )
        joined_baselines = (
            self.fixation_baselines()
            .select(*TRIAL_KEYS, median.alias("legacy_baseline"))
            .join(
                current_baselines.select(*TRIAL_KEYS, median.alias("current_baseline")),
                TRIAL_KEYS,
                "full",
            )
        )
        return join_group_stats(
            self.raw_epochs(), joined_baselines, TRIAL_KEYS, "left"
        ).select(
            *EPOCH_KEYS,
            "legacy_baseline",
            "current_baseline",
            try_divide("stim_med_average_pupil_size", "legacy_baseline").alias(
                "legacy_norm"
            ),
            try_divide("stim_med_average_pupil_size", "current_baseline").alias(
                "current_norm"
            ),
        )

    def center_figures(self) -> DataFrame:
        """Compute each session's share of gaze near the center, and the correlation of pupil size with gaze distance."""
        return regression.center_gaze_and_correlation(
            self.samples(), self.settings.screen, self.settings.stimulus_area
        )

    def distance_pupil_pairs(self) -> DataFrame:
        return regression.distance_pupil_pairs(self.timeline, self.settings.screen)

    def pupil_fit(self) -> DataFrame:
        """Fit a least-squares regression of pupil size on gaze distance per session, with its confidence band."""
        return regression.confidence_bands(
            regression.fit_least_squares_lines(self.distance_pupil_pairs())
        )

    def gaze_density(self) -> DataFrame:
        """Compute gaze position density curves per session, excluding the instructions block."""
        task_timeline = self.timeline.where(col("block") != "instructions")
        return density.gaze_density(
            task_timeline.rows(col("average_gaze_x").isNotNull())
        )


def preprocess_legacy(
    samples: DataFrame, output_folder: str, settings: LegacySettings = LegacySettings()
) -> Version:
    """Publish the ``epochs``, ``fixation`` and ``prefixation`` tables as CSV in the ``preprocessed`` folder.

    ``settings`` specifies both baseline windows and the epoch width.
    """
    output = Output(samples.sparkSession, output_folder)
    with output.publish() as version, LegacyStudy.of(
        samples, settings
    ).for_several_passes() as study:
        _write_preprocessed(study, version)
    return version


def preprocess_legacy_files(
    spark: SparkSession,
    root: str,
    output_folder: str,
    settings: LegacySettings = LegacySettings(),
    explore: bool = False,
) -> Version:
    """The legacy job on one combined CSV file, or on every ``raw_combined.csv`` below a folder.

    Each recording gets ``epoch_summary.csv``, ``fixation_summary.csv`` and ``prefixation_summary.csv`` in a folder
    ``preprocessed`` beside its folder ``raw``. Files of an earlier run stay, and the new ones then get a tag in their
    names. The output folder gets the ``epochs``, ``fixation`` and ``prefixation`` of the whole study, the list of
    ``saved_files`` and the ``rejected_records``. Their ``session_id`` is the name of the recording's folder.
    With ``explore`` it also gets the tables of :func:`explore_legacy`.
    """
    with Output(spark, output_folder).publish() as version:
        files = LegacyFiles(spark, root)

        def write_with_recording_names(
            name: str, build_table: Callable[[], DataFrame]
        ) -> None:
            joined = join_group_stats(
                build_table(),
                files.manifest.select("session_id", "recording"),
                SESSION_KEYS,
            )
            version.write(
                name,
                joined.withColumn("session_id", col("recording")).drop("recording"),
            )

        with LegacyStudy.of(files.samples(), settings).for_several_passes() as study:
            summaries = _build_summary_tables(study)
            saved_files = _write_by_recording(summaries, files.manifest)
            builders = {name: partial(summaries.get, name) for name in summaries}
            builders |= {
                "saved_files": lambda: saved_files,
                "rejected_records": files.rejected,
            }
            if explore:
                builders |= _exploration_builders(study) | {
                    "epoch_series": lambda: _epoch_series(
                        _read_saved_epochs(saved_files)
                    )
                }
            run_concurrently(
                spark,
                *[
                    partial(write_with_recording_names, name, builder)
                    for name, builder in builders.items()
                ],
            )
    return version


def _build_summary_tables(study: LegacyStudy) -> dict[str, DataFrame]:
    raw_epochs, fixation, prefixation = run_concurrently(
        study.timeline.samples.sparkSession,
        lambda: materialize(study.raw_epochs()),
        lambda: materialize(study.fixation_baselines()),
        lambda: materialize(study.prefixation_baselines()),
    )
    normalized = epochs.normalize_legacy_epochs(raw_epochs, fixation, prefixation)
    return {"epochs": normalized, "fixation": fixation, "prefixation": prefixation}


def _write_preprocessed(study: LegacyStudy, version: Version) -> None:
    tables = _build_summary_tables(study)
    run_concurrently(
        version.spark,
        # CSV cannot distinguish a stimulus named "NA" from null, so also write the epochs as Parquet.
        partial(version.write, "epochs", tables["epochs"]),
        *[
            partial(write_csv, table, version.path(f"preprocessed/{name}"))
            for name, table in tables.items()
        ],
    )


def _write_by_recording(tables: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Write one CSV file per recording and table. These summaries are hundreds of times smaller than the recording."""
    file_dfs, record_dfs = [], []
    for index, (name, df) in enumerate(tables.items()):
        file_id, columns = (col("session_id") * len(tables) + index).alias(
            "file_id"
        ), df.columns[1:]
        path = concat("folder", lit(f"/preprocessed/{_FILE_NAMES[name]}"))
        file_metadata = {"table": lit(name), "file": path, "names": lit(columns)}
        file_dfs.append(
            manifest.withColumns(file_metadata).select(
                file_id, "session_id", *file_metadata
            )
        )
        fields = array(*[col(column).cast("string") for column in columns])
        sort_key = array(*[key for key in EPOCH_KEYS if key in columns]).alias(
            "position"
        )
        record_dfs.append(
            df.select(file_id, sort_key, join_fields(fields).alias("line"))
        )
    saved_files = write_csv_files(
        reduce(DataFrame.union, file_dfs), reduce(DataFrame.union, record_dfs)
    )
    return saved_files.select("session_id", "table", "file")


def _read_saved_epochs(saved_files: DataFrame) -> DataFrame:
    files = saved_files.where(col("table") == "epochs").drop("table")
    if (root := find_common_folder(files)) is None:
        return files.sparkSession.createDataFrame([], EPOCH_CSV_SCHEMA)
    return read_by_header(
        FileTree(files.sparkSession, root, "epoch_summary*.csv"),
        files,
        EPOCH_CSV_SCHEMA[1:],
        EPOCH_KEYS[1:],
    )


def read_epoch_series(version: Version) -> DataFrame:
    """Read each trial's time series of normalized pupil size from the epoch CSV of a legacy run."""
    return _epoch_series(
        read_csv(version.spark, version.path("preprocessed/epochs"), EPOCH_CSV_SCHEMA)
    )


def _epoch_series(saved_epochs: DataFrame) -> DataFrame:
    dilation_column = "stim_med_average_pupil_norm_fix"
    return saved_epochs.select(
        *EPOCH_KEYS, dilation_column, "stim_med_average_pupil_norm_pf", "stim_n"
    ).dropna(subset=dilation_column)


def _exploration_builders(study: LegacyStudy) -> dict[str, Callable[[], DataFrame]]:
    return {
        "figures": study.center_figures,
        "gaze_density": study.gaze_density,
        "pupil_fit": study.pupil_fit,
    }


def explore_legacy(
    samples: DataFrame, output_folder: str, settings: LegacySettings = LegacySettings()
) -> Version:
    """Publish the preprocessed tables and the per-session exploratory tables: ``figures`` (central gaze and pupil
    correlation metrics), ``gaze_density``, ``pupil_fit`` and ``epoch_series``."""
    output = Output(samples.sparkSession, output_folder)
    with output.publish() as version, LegacyStudy.of(
        samples, settings
    ).for_several_passes() as study:

        def build_epoch_series() -> DataFrame:
            _write_preprocessed(study, version)
            return read_epoch_series(version)

        version.write_all(
            _exploration_builders(study) | {"epoch_series": build_epoch_series}
        )
    return version
