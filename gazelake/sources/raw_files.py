"""Reader for raw CSV files: each participant's sample file and trial log, paired by folder and file name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, length, lit, struct, to_json

from gazelake.scratch import materialize
from gazelake.sources.file_trees import (
    FileTree,
    escape_glob,
    basename,
    with_line_numbers,
    build_manifest,
)

SAMPLE_SUFFIX = "_et.csv"
LOG_SUFFIX = "_stim.csv"

_PATH_COLUMNS = ("sample_file", "log_file")


@dataclass(frozen=True)
class RawFiles:
    """Paired raw files. The ``manifest`` has one row per ``participant`` (any string id), with a numeric
    ``delivery_id`` and the ``sample_file`` and ``log_file`` paths. One of the two paths may be null.
    """

    manifest: DataFrame
    samples: FileTree
    logs: FileTree

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        root: str,
        sample_suffix: str = SAMPLE_SUFFIX,
        log_suffix: str = LOG_SUFFIX,
    ) -> RawFiles:
        """Discover file pairs under ``root``. Paired files share a folder; the participant id is the file name minus
        the suffix. Raises ``AmbiguousParticipantError``, before reading any file, if an id occurs in two folders.
        """
        suffixes = (sample_suffix, log_suffix)
        file = col("file")
        trees = [
            FileTree(spark, root, "*" + escape_glob(suffix)) for suffix in suffixes
        ]
        samples, logs = (
            tree.files()
            .where(file.endswith(suffix))
            .withColumn("stem", left(file, length(file) - len(suffix)))
            for tree, suffix in zip(trees, suffixes)
        )
        return cls(
            _build_pair_manifest(
                _pair_files(samples, logs).withColumn("participant", basename("stem"))
            ),
            *trees,
        )

    @classmethod
    def of_pair(
        cls, spark: SparkSession, participant: str, sample_file: str, log_file: str
    ) -> RawFiles:
        """Create an instance from a single pair of files, regardless of their names."""
        trees = [FileTree(spark, path) for path in (sample_file, log_file)]
        samples, logs = (
            tree.files().withColumn("stem", lit(participant)) for tree in trees
        )
        if (samples.count(), logs.count()) != (1, 1):
            raise ValueError(f"{sample_file} and {log_file} must be one file each")
        return cls(
            _build_pair_manifest(
                _pair_files(samples, logs).withColumn("participant", col("stem"))
            ),
            *trees,
        )

    def stamps(self) -> DataFrame:
        """Return a ``stamp`` per ``participant`` that fingerprints both files by path, size and modification time."""
        stamps_df = self.manifest
        for column, tree in zip(_PATH_COLUMNS, (self.samples, self.logs)):
            stamps_df = stamps_df.join(
                tree.stamps().toDF(column, f"{column}_stamp"), column, "left"
            )
        file_metadata = struct(
            *_PATH_COLUMNS, *[f"{column}_stamp" for column in _PATH_COLUMNS]
        )
        return stamps_df.select("participant", to_json(file_metadata).alias("stamp"))

    def only(self, participants: DataFrame) -> RawFiles:
        """Filter to the given participants (a few thousand at most). Other participants' files are never opened."""
        manifest = materialize(
            self.manifest.join(participants, "participant", "left_semi")
        )
        samples, logs = (
            manifest.select(column).dropna().toDF("file") for column in _PATH_COLUMNS
        )
        return RawFiles(manifest, self.samples.only(samples), self.logs.only(logs))

    def deliveries(self) -> DataFrame:
        """Return the manifest with each log's contents as ``log_csv``. Each pair is a separate session."""
        logs = self.logs.texts().toDF("log_file", "log_csv")
        return materialize(
            self.manifest.withColumn("session_id", col("delivery_id")).join(
                logs, "log_file", "left"
            )
        )

    def lines(self) -> DataFrame:
        """Read sample files as ``delivery_id``, ``line_no`` and ``line_text``, splitting large files across tasks."""
        files = self.manifest.select("delivery_id", col("sample_file").alias("file"))
        return with_line_numbers(self.samples.lines(), files)


def _pair_files(samples: DataFrame, logs: DataFrame) -> DataFrame:
    files = samples.toDF("sample_file", "stem").unionByName(
        logs.toDF("log_file", "stem"), allowMissingColumns=True
    )
    return files.groupBy("stem").agg(
        *[F.max(column).alias(column) for column in _PATH_COLUMNS]
    )


def _build_pair_manifest(pairs: DataFrame) -> DataFrame:
    return build_manifest(
        pairs.select("participant", *_PATH_COLUMNS),
        "participant",
        coalesce(*_PATH_COLUMNS),
        "delivery_id",
    )
