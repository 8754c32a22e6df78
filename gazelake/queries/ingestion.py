"""Queries that ingest delivered CSV files into typed tables and epoch summaries."""

from pyspark.sql import DataFrame, SparkSession

from gazelake.plans import ingest, raw_study
from gazelake.plans.study import Study
from gazelake.schemas import EPOCH_KEYS
from gazelake.scratch import new_temp_path, run_concurrently
from gazelake.sources.deliveries import (
    LogFiles,
    SampleFiles,
    profile_columns,
    get_header_fields,
)
from gazelake.sources.tables import read_table, read_tables

_INPUT_TABLES = ("deliveries", "delivery_lines")


def _files(spark: SparkSession, folder: str) -> tuple[SampleFiles, LogFiles]:
    deliveries_df, lines_df = read_tables(spark, folder, *_INPUT_TABLES)
    return SampleFiles(deliveries_df, lines_df), LogFiles(deliveries_df)


def clean_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map the header fields of each delivered file to snake_case column names."""
    return get_header_fields(*_files(spark, folder))


def empty_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile column completeness for each delivered file and flag empty columns."""
    return profile_columns(*_files(spark, folder))


def ingest_sample_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered sample files into one typed table, regardless of header style and column order."""
    return ingest.ingest_samples(
        *read_tables(spark, folder, *_INPUT_TABLES), new_temp_path(spark, "samples")
    ).read("samples")


def rejected_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined sample lines with their rejection reasons."""
    version = ingest.quarantine_lines(
        *read_tables(spark, folder, *_INPUT_TABLES), new_temp_path(spark, "quarantine")
    )
    return version.read("rejected_lines")


def ingest_trial_log_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered trial logs into one typed table."""
    return ingest.ingest_logs(
        read_table(spark, folder, "deliveries"), new_temp_path(spark, "logs")
    ).read("trial_log")


def preprocess_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the epoch summary from each session's latest delivered sample file and trial log."""
    version = ingest.preprocess_deliveries(
        *read_tables(spark, folder, *_INPUT_TABLES), new_temp_path(spark, "delivered")
    )
    return version.read("epochs")


def upsert_delivered_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered recordings into the study's epoch store by whole session and return the merged epochs."""
    store = ingest.EpochStore(spark, new_temp_path(spark, "epoch-store"))
    _, delivered_epochs_df = run_concurrently(
        spark,
        lambda: store.merge(Study.load(spark, folder).epochs()),
        lambda: preprocess_delivered_files(spark, folder),
    )
    store.merge(delivered_epochs_df)
    return store.read().select(
        *EPOCH_KEYS,
        "delivery_id",
        "stimuli",
        "stim_n",
        "stim_med_comb_pupil_size",
        "stim_med_comb_pupil_norm_fix"
    )


def combine_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's labelled samples, using the markers, attributes and measures present in its files."""
    version = raw_study.combine_deliveries(
        *read_tables(spark, folder, *_INPUT_TABLES), new_temp_path(spark, "combined")
    )
    return version.read("combined")


def save_normalized_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each delivery's normalised samples to CSV with its own schema and return a read-back column summary."""
    input_dfs = read_tables(spark, folder, *_INPUT_TABLES)
    version = raw_study.save_deliveries(
        *input_dfs, new_temp_path(spark, "normalized-files"), normalized=True
    )
    return version.read("normalized_columns").drop("session_id")
