"""Queries for the main preprocessing job and its stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gazelake.operators import baselines, blocks, epochs, markers
from gazelake.plans import preprocess
from gazelake.plans.resume import ResumableRun
from gazelake.plans.study import Study
from gazelake.schemas import TRIAL_KEYS
from gazelake.scratch import new_temp_path, materialize
from gazelake.settings import AS_OF_SETTINGS
from gazelake.sources.tables import read_table, read_tables

_INPUT_TABLES = ("gaze_samples", "trial_log")


def preprocess_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline-normalised gaze and pupil statistics for each stimulus epoch of each session."""
    version = preprocess.preprocess(
        *read_tables(spark, folder, *_INPUT_TABLES), new_temp_path(spark, "preprocess")
    )
    return version.read("epochs")


def combine_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Return the samples that fall within a trial, labelled with their block, trial and trial attributes."""
    return preprocess.combine(*read_tables(spark, folder, *_INPUT_TABLES))


def normalize_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled samples with pupil sizes normalised to the trial's fixation baseline."""
    return preprocess.normalize(*read_tables(spark, folder, *_INPUT_TABLES))


def trial_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide trial log into one row per block start."""
    return markers.trial_markers(read_table(spark, folder, "trial_log"))


def align_samples_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join samples to the latest marker without dropping markers, duplicating samples or forward-filling attributes."""
    return (
        Study.load(spark, folder, AS_OF_SETTINGS)
        .timeline.rows()
        .select(
            "session_id",
            "timestamp_ms",
            "row_no",
            "trial",
            "block",
            (col("timestamp_ms") - col("marker_ms")).alias("ms_in_block"),
            *AS_OF_SETTINGS.log.attributes,
            "comb_gaze_x",
            "comb_gaze_y",
            "comb_pupil_size",
            "left_pupil_size",
            "right_pupil_size",
        )
    )


def preprocess_study_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the epoch summary with as-of labelling, which keeps trials whose markers fall between two samples."""
    return Study.load(spark, folder, AS_OF_SETTINGS).epochs()


def fixation_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trial's baseline pupil size from the last on-screen samples of its fixation block."""
    return Study.load(spark, folder).baselines()


def baseline_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's baseline and its dispersion, bucketed into three plot panels per session."""
    return baselines.baseline_panels(materialize(Study.load(spark, folder).baselines()))


def summarize_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sample count, time span and pupil statistics per trial and block."""
    return blocks.summarize_blocks(Study.load(spark, folder).timeline)


def epoch_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each stimulus sample to an epoch and flag the tail samples after the last full epoch."""
    study = Study.load(spark, folder)
    epoch_samples_df = epochs.epoch_rows(
        study.timeline.blocks("stimulus"), study.settings.epoch_ms
    )
    return epoch_samples_df.select(
        "session_id", "timestamp_ms", "row_no", "trial", "epoch", "is_tail"
    )


def epoch_tail_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of stimulus samples after each trial's last full epoch and the epoch assigned to them."""
    study = Study.load(spark, folder)
    layouts_df = epochs.epoch_layouts(
        study.timeline.blocks("stimulus"), [study.settings.epoch_ms]
    )
    return layouts_df.select(
        *TRIAL_KEYS, "n", "span_ms", "num_na", "max_epoch", "na_rep"
    )


def epoch_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and normalised pupil time series per trial and eye, in long format."""
    return epochs.epoch_series(Study.load(spark, folder).epochs())


def parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job with two baseline windows and three epoch widths as a sensitivity analysis."""
    return Study.load(spark, folder).sweep(windows=(100, 200), widths=(100, 200, 400))


def resample_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Resample recordings to 1 ms intervals so that windows and exact marker matching also work for slower trackers."""
    version = preprocess.resample(
        read_table(spark, folder, "gaze_samples"), new_temp_path(spark, "resampled")
    )
    return read_table(spark, version.folder, "gaze_samples")


def export_stage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the combined and normalised samples to CSV per session and return a manifest of the data read back."""
    return preprocess.export_stages(
        Study.load(spark, folder), new_temp_path(spark, "export")
    ).read("manifest")


def resume_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after half the sessions, resume it and return its ledger."""
    input_dfs = read_tables(spark, folder, *_INPUT_TABLES)
    output_folder = new_temp_path(spark, "resume")
    ResumableRun(*input_dfs, output_folder).start(waves=2, stop_after=1)
    resumed_run = ResumableRun(*input_dfs, output_folder)
    resumed_run.start(waves=1)
    return resumed_run.read("ledger")
