"""Read directory trees of text files as DataFrames without collecting the full file listing into Python."""

from __future__ import annotations

import re
import threading
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    unix_millis,
    url_decode,
    xxhash64,
)

from gazelake.operators.groups import join_group_stats
from gazelake.scratch import hadoop_path, materialize, session_settings

SPLIT_KEY = ["file", "split"]

# Cap listing parallelism: Spark would run one task per directory, with reporting overhead far larger than the listing.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 2
# The setting is session-wide, so a lock prevents concurrent listings.
_listing_lock = threading.Lock()


class AmbiguousParticipantError(ValueError):
    """Raised when files in different locations have the same participant id."""


@dataclass(frozen=True)
class FileTree:
    """The files under ``root`` whose names match a glob pattern. If ``root`` is a file, the pattern is ignored.

    As usual in Spark, files and directories whose names start with an underscore or a dot are hidden.
    """

    spark: SparkSession
    root: str
    name_pattern: str = "*"
    condition: str = "true"

    def only(self, files: DataFrame) -> FileTree:
        """Return a tree restricted to the paths in the ``file`` column, which should number a few thousand at most.

        The filter is pushed down to Spark's file listing, so other files are never opened.
        """
        hashes = [str(row[0]) for row in files.select(xxhash64("file")).collect()]
        return replace(
            self,
            condition=f"({self.condition}) AND xxhash64(file) IN ({', '.join(hashes) or 'NULL'})",
        )

    @property
    def folder(self) -> str:
        """The root, or its parent directory if the root is a file."""
        fs, root_path = hadoop_path(self.spark, self.root)
        return (
            fs.makeQualified(root_path).getParent().toString()
            if fs.isFile(root_path)
            else self.root
        )

    def files(self) -> DataFrame:
        """Return the fully qualified path of each ``file``."""
        # A scan would skip empty files, so convert Spark's own listing to a DataFrame inside the JVM.
        jvm = self.spark._jvm
        listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._read("text")._jdf.inputFiles()
        )
        paths = self.spark._jsparkSession.createDataset(
            listing, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return (
            DataFrame(paths.toDF(), self.spark)
            .select(_url_to_path("value"))
            .where(self.condition)
        )

    def stamps(self) -> DataFrame:
        """Return each non-empty ``file`` with its size and modification time as ``stamp``, without opening it."""
        fingerprint = concat_ws(" ", "length", unix_millis("modificationTime")).alias(
            "stamp"
        )
        return self._by_file(self._read("binaryFile"), fingerprint)

    def texts(self) -> DataFrame:
        """Return each ``file`` with its full contents as ``text``."""
        contents = self._by_file(
            self._read("text", wholetext=True), col("value").alias("text")
        )
        return self.files().join(contents, "file", "left").fillna("", "text")

    def lines(self, line_end: str | None = None) -> DataFrame:
        """Return each ``line_text`` with its ``file``, the input ``split`` it was read from, and a ``serial``
        number that is consecutive within that split."""
        split = col("_metadata.file_block_start").alias("split")
        text = col("value").alias("line_text")
        lines = self._by_file(self._read("text", lineSep=line_end), split, text)
        return lines.select(
            *SPLIT_KEY, monotonically_increasing_id().alias("serial"), "line_text"
        )

    def _read(self, file_format: str, **options: str | bool | None) -> DataFrame:
        fs, root_path = hadoop_path(self.spark, self.root)
        glob_filter = "*" if fs.isFile(root_path) else self.name_pattern
        reader_options = {
            name: value for name, value in options.items() if value is not None
        }
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_filter, **reader_options
        )
        num_tasks = _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        with _listing_lock, session_settings(
            self.spark, {_LISTING_TASKS: str(num_tasks)}
        ):
            return reader.load(escape_glob(self.root), file_format)

    def _by_file(self, scan: DataFrame, *columns: Column) -> DataFrame:
        return scan.select(_url_to_path("_metadata.file_path"), *columns).where(
            self.condition
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def dirname(path: Column | str) -> Column:
    return regexp_replace(path, r"/[^/]*\z", "")


def basename(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def build_manifest(
    files: DataFrame, participant_column: str, location: Column, id_column: str
) -> DataFrame:
    """Materialize a manifest with one row per recording and a unique id in ``id_column``.

    Raises ``AmbiguousParticipantError`` if two rows have the same participant, reporting the ``location`` of each.
    """
    manifest = materialize(files.withColumn(id_column, monotonically_increasing_id()))
    participant_counts = manifest.groupBy(participant_column).agg(
        F.count("*").alias("claims"), F.min(location), F.max(location)
    )
    if (
        duplicate := participant_counts.where("claims > 1")
        .orderBy(participant_column)
        .first()
    ):
        participant_id, count, first_location, last_location = duplicate
        raise AmbiguousParticipantError(
            f"the id {participant_id!r} is claimed {count} times, as by {first_location} and by {last_location}"
        )
    return manifest


def with_line_numbers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each ``line_text`` from :meth:`FileTree.lines` with a 1-based ``line_no`` and its file's other columns.

    Offsets come from a running total of line counts per split, so no file is sorted or held by a single task.
    """
    lines = materialize(lines)
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets = (
        lines.groupBy(SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*SPLIT_KEY, (cumulative_lines - col("last_serial")).alias("offset"))
        .join(files, "file")
    )
    line_no = (col("serial") + col("offset")).alias("line_no")
    return join_group_stats(lines, materialize(offsets), SPLIT_KEY).select(
        *files.drop("file").columns, line_no, "line_text"
    )


def _url_to_path(url: str) -> Column:
    """Decode and normalise a path. Listings URL-encode paths and may report the same file as file:/a or file:///a."""
    path = url_decode(F.replace(url, lit("+"), lit("%2B")))
    return F.replace(path, lit(":///"), lit(":/")).alias("file")
