"""Write text files to caller-specified paths on any file system that Spark can write to.

Spark's writer commits the files to a hidden staging folder, so failed or retried tasks leave no partial output.
The files are then renamed into place. Readers never see a partial file, and existing files are never overwritten.
"""

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, regexp_replace

from gazelake.functions.csv_text import join_fields
from gazelake.scratch import hadoop_path, materialize
from gazelake.sources.file_trees import FileTree

_RENAMING_THREADS, _RENAMES_AT_ONCE = 16, 4096


def write_text_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Write each file in ``files``, a materialized table with a long ``file_id`` and a fully qualified ``file`` path.

    ``lines`` holds each ``line`` with its ``file_id`` and ``position`` in the file. A single task writes each file,
    so split a large table across several files. If a path already exists, the new file gets a unique suffix before
    its extension. Returns the files that have lines, with their final paths.
    """
    spark = files.sparkSession
    root = find_common_folder(files)
    write_id = uuid.uuid4().hex[:12]
    if root is None:
        return files
    staging = f"{root}/_gazelake-{write_id}"
    sorted_df = (
        lines.repartition("file_id")
        .sortWithinPartitions("file_id", "position")
        .select("file_id", "line")
    )
    try:
        sorted_df.write.partitionBy("file_id").options(
            maxRecordsPerFile=0, compression="none"
        ).text(f"{staging}/files")
        file_id = (
            regexp_extract("file", r"/file_id=(-?\d+)/[^/]*\z", 1)
            .cast("long")
            .alias("file_id")
        )
        staged_df = (
            FileTree(spark, f"{staging}/files")
            .files()
            .select(file_id, col("file").alias("staged"))
        )
        suffixed_path = regexp_replace(
            "file", r"(?s)\A(.*?)(\.[^./]*|)\z", f"$1-{write_id}$2"
        )
        existing_df = FileTree(spark, root).files().withColumn("tagged", suffixed_path)
        moves_df = files.join(staged_df, "file_id").join(existing_df, "file", "left")
        moves_df = materialize(moves_df.withColumn("file", coalesce("tagged", "file")))
        pending = moves_df.select("staged", "file").toLocalIterator()
        move_file = _make_file_mover(spark, staging)
        with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
            while batch := list(islice(pending, _RENAMES_AT_ONCE)):
                list(pool.map(move_file, batch))
        return moves_df.select(files.columns)
    finally:
        fs, staging_path = hadoop_path(spark, staging)
        fs.delete(staging_path, True)


def write_csv_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Like :func:`write_text_files`, but give each file a header of its column ``names``, even with no records."""
    headers = files.select("file_id", join_fields(col("names")).alias("line"))
    return write_text_files(
        files, records.unionByName(headers, allowMissingColumns=True)
    )


def find_common_folder(files: DataFrame) -> str | None:
    """Return the deepest folder containing every ``file``, or ``None`` if there are no files."""
    min_path, max_path = files.agg(F.min("file"), F.max("file")).first()
    return min_path and os.path.commonprefix([min_path, max_path]).rpartition("/")[0]


def _make_file_mover(spark: SparkSession, staging: str) -> Callable[[Row], None]:
    """Return a function that renames a ``staged`` file to its target path. JVM calls are slow, so objects shared
    by all files are looked up only once."""
    fs, path_cls = hadoop_path(spark, staging)[0], spark._jvm.org.apache.hadoop.fs.Path
    if staging.startswith("file:"):
        # Use the raw file system so the checksum file is not moved; it would make the file unreadable once edited.
        fs = fs.getRawFileSystem()

    def move_file(row: Row) -> None:
        target = path_cls(row.file)
        if fs.exists(target):
            raise FileExistsError(f"{row.file} is in the way")
        fs.mkdirs(target.getParent())
        if not fs.rename(path_cls(row.staged), target):
            raise OSError(f"could not move a finished file to {row.file}")

    return move_file
