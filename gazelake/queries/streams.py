"""Queries that run the streaming jobs until all available data in the stored tables has been processed."""

from pyspark.sql import DataFrame, SparkSession

from gazelake.schemas import EPOCH_KEYS, EYES
from gazelake.scratch import new_temp_path
from gazelake.sources.tables import read_table, stream_table
from gazelake.streaming.monitoring import (
    LossAlerts,
    SampleStore,
    SiteGazeMaps,
    TrackingWindows,
)
from gazelake.streaming.preprocessing import (
    DeliveryInbox,
    EpochTable,
    LabelledSamples,
    RunningBaselines,
)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "gaze_samples")


def stream_sample_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store incoming samples exactly once, handling duplicates, late data and restarts."""
    return SampleStore(spark, new_temp_path(spark, "sample-store")).catch_up(
        _samples(spark, folder)
    )


def stream_tracking_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gaze loss, blinks and pupil size over two-second sliding windows."""
    return TrackingWindows(spark, new_temp_path(spark, "tracking-windows")).catch_up(
        _samples(spark, folder)
    )


def stream_loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit alerts for prolonged periods of gaze tracking loss."""
    return LossAlerts(spark, new_temp_path(spark, "loss-alerts")).catch_up(
        _samples(spark, folder)
    )


def stream_gaze_map(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running screen gaze map per site to detect miscalibrated trackers."""
    job = SiteGazeMaps(
        read_table(spark, folder, "recordings"), new_temp_path(spark, "site-maps")
    )
    return job.catch_up(_samples(spark, folder))


def stream_label_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Label samples using the trial log, reading both inputs as streams."""
    job = LabelledSamples(spark, new_temp_path(spark, "labels"))
    return job.catch_up(
        _samples(spark, folder), stream_table(spark, folder, "trial_log")
    )


def stream_fixation_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each trial's pupil baseline as its fixation samples arrive."""
    job = RunningBaselines(
        read_table(spark, folder, "trial_log"), new_temp_path(spark, "baselines")
    )
    return job.catch_up(_samples(spark, folder))


def stream_epoch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-epoch pupil medians, recomputing the trials affected by new or late samples."""
    job = EpochTable(
        read_table(spark, folder, "trial_log"), new_temp_path(spark, "epochs")
    )
    median_columns = [
        f"stim_med_{eye}_pupil_{measure}"
        for measure in ("size", "norm_fix")
        for eye in EYES
    ]
    return job.catch_up(_samples(spark, folder)).select(
        *EPOCH_KEYS, "stim_n", *median_columns
    )


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job on each session's latest incoming delivery and return the status per session."""
    job = DeliveryInbox(
        read_table(spark, folder, "delivery_lines"), new_temp_path(spark, "inbox")
    )
    return job.catch_up(stream_table(spark, folder, "deliveries"))
