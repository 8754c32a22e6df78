"""The main job: label, baseline, normalise and summarise every session of a study."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from gazelake.operators import tracking
from gazelake.operators.upsampling import MAX_GAP_MS, upsample_to_milliseconds
from gazelake.plans.study import Study
from gazelake.scratch import session_settings, run_concurrently
from gazelake.settings import StudySettings
from gazelake.sources.outputs import Output, Version
from gazelake.sources.stage_csv import read_csv, write_session_csv

# Approximate number of samples per export batch. Shuffle files are cleaned up before the next batch starts.
ROWS_PER_BATCH = 25_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def preprocess(
    samples: DataFrame,
    trial_log: DataFrame,
    output_folder: str,
    settings: StudySettings = StudySettings(),
    save_samples: bool = False,
) -> Version:
    """Publish ``epochs``, per-session ``quality`` metrics, and any ``unnumbered_trials``.

    ``settings`` configures the baseline window and the epoch width. If ``save_samples`` is set, the ``combined``
    and ``normalized`` samples are also written as per-session CSV files.
    """
    with Output(samples.sparkSession, output_folder).publish() as version:
        study = Study.of(samples, trial_log, settings)
        with study.for_several_passes() as shared_study:
            version.write_all(
                {
                    "epochs": shared_study.epochs,
                    "quality": lambda: tracking.session_tracking_summary(
                        shared_study.block_counts()
                    ),
                    "unnumbered_trials": study.unnumbered_trials,
                }
            )
        if save_samples:
            _write_stages(
                version,
                {"combined": study.combined(), "normalized": study.normalized()},
            )
    return version


def combine(
    samples: DataFrame,
    trial_log: DataFrame,
    output_folder: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Return the labelled samples, also publishing them as per-session CSV files if ``output_folder`` is set."""
    return _publish_stage(
        "combined", Study.of(samples, trial_log, settings).combined(), output_folder
    )


def normalize(
    samples: DataFrame,
    trial_log: DataFrame,
    output_folder: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Return the normalised samples, also publishing them as per-session CSV files if ``output_folder`` is set."""
    return _publish_stage(
        "normalized", Study.of(samples, trial_log, settings).normalized(), output_folder
    )


def resample(
    samples: DataFrame,
    output_folder: str,
    max_gap_ms: int = MAX_GAP_MS,
    trial_log: DataFrame | None = None,
) -> Version:
    """Publish the samples on a one-millisecond clock, as the table ``gaze_samples.parquet``.

    Given the trial log, the version holds that too and is a study folder that the main job can run on.
    """
    with Output(samples.sparkSession, output_folder).publish() as version:
        version.write(
            "gaze_samples.parquet", upsample_to_milliseconds(samples, max_gap_ms)
        )
        if trial_log is not None:
            version.write("trial_log.parquet", trial_log)
    return version


def export_stages(study: Study, output_folder: str, compress: bool = True) -> Version:
    """Publish the ``combined`` and ``normalized`` samples as per-session CSV files, replacing any previous export.

    The ``manifest`` is computed by reading the written files back, so recipients can use it to verify their copy.
    Uncompressed CSV is dozens of times larger than the stored samples, so the files are written as ``.csv.gz``
    unless ``compress`` is false.
    """
    schemas = {}
    with Output(study.spark, output_folder).publish() as version, session_settings(
        study.spark, _SHUFFLE_CLEANUP_CONF
    ):
        for batch in study.in_waves(ROWS_PER_BATCH):
            for stage, rows in {
                "combined": batch.combined(),
                "normalized": batch.normalized(),
            }.items():
                write_session_csv(rows, version.path(stage), compress, mode="append")
                schemas[stage] = rows.schema
        exported_dfs = [
            read_csv(study.spark, version.path(stage), schema).withColumn(
                "stage", lit(stage)
            )
            for stage, schema in schemas.items()
        ]
        version.write(
            "manifest",
            reduce(DataFrame.unionByName, map(_build_manifest, exported_dfs)),
        )
    return version


def _publish_stage(stage: str, rows: DataFrame, output_folder: str | None) -> DataFrame:
    if output_folder is not None:
        with Output(rows.sparkSession, output_folder).publish() as version:
            _write_stages(version, {stage: rows})
    return rows


def _write_stages(version: Version, stages: dict[str, DataFrame]) -> None:
    run_concurrently(
        version.spark,
        *[
            partial(write_session_csv, rows, version.path(stage))
            for stage, rows in stages.items()
        ],
    )


def _build_manifest(rows: DataFrame) -> DataFrame:
    # Pre-aggregate by trial and picture so the two distinct counts process only a few rows per session.
    trial_picture_stats = rows.groupBy("stage", "session_id", "trial", "stimuli").agg(
        count("*").alias("row_count"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        count_if(col("comb_pupil_size").isNull()).alias("null_pupils"),
        F.sum("comb_pupil_size").alias("pupil_sum"),
        count_if("comb_in_blink").alias("blink_rows"),
    )
    return trial_picture_stats.groupBy("stage", "session_id").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("trial").alias("trials"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *[
            F.sum(name).alias(name)
            for name in ("null_pupils", "pupil_sum", "blink_rows")
        ],
        count_distinct("stimuli").alias("picture_count"),
    )
