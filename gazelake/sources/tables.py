"""Readers for the study's tables, each stored as a Parquet file or directory in a common folder."""

from pyspark.sql import DataFrame, SparkSession

from gazelake import schemas
from gazelake.scratch import hadoop_path

_STREAM_SCHEMAS = {
    "gaze_samples": schemas.GAZE_SAMPLES_SCHEMA,
    "trial_log": schemas.TRIAL_LOG_SCHEMA,
    "deliveries": schemas.DELIVERIES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's existing and future files. A partitioned table must already contain at least one file."""
    path = f"{folder}/{name}.parquet"
    schema = _STREAM_SCHEMAS[name]
    fs, jvm_path = hadoop_path(spark, path)
    # The file source needs a plain path for partition discovery, but a glob pattern to read a single file.
    source_path = path if fs.isDirectory(jvm_path) else f"{folder}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_path).select(schema.names)
