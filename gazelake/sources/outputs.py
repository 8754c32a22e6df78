"""Versioned output folders with atomic commits.

Each job run writes its tables to a new numbered *version* in the output folder and commits it with a marker
file as its last step. Readers only see committed versions, so the tables of a run are always consistent and
a failed run leaves the previous result in place. Nothing is ever overwritten or deleted.
An output folder supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gazelake.scratch import hadoop_path, scratch_scope, run_concurrently

_COMPLETE = "_COMPLETE"
_SINCE_MARKER = ".since"


class CheckpointMismatchError(RuntimeError):
    """Raised when a streaming query's checkpoint does not match the output it is about to write to."""


@dataclass(frozen=True)
class Version:
    """The tables of one run or micro-batch, or a snapshot that supersedes the versions from ``since`` onward."""

    spark: SparkSession
    folder: str

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def number(self) -> int:
        return int(self.name.split("-")[1])

    @property
    def is_snapshot(self) -> bool:
        return _SINCE_MARKER in self.name

    @property
    def since(self) -> int:
        return int(self.name.partition(_SINCE_MARKER)[2] or self.number)

    @property
    def writer(self) -> str:
        """The id of the streaming query that wrote this version; empty for non-streaming writes."""
        return self.read_note(_COMPLETE)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(
        self, table: str, df: DataFrame, *partition_by: str, **options: int | str
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads it back."""
        df.write.partitionBy(*partition_by).options(**options).parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back.

        If building a table triggers Spark actions, pass it as a callable so that those run concurrently too.
        """

        def write_table(table: str) -> DataFrame:
            source = tables[table]
            return self.write(
                table, source if isinstance(source, DataFrame) else source()
            )

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *[partial(write_table, table) for table in tables]
                ),
            )
        )

    def read(self, table: str, **filters: int | str) -> DataFrame:
        """Read a table, applying optional equality filters such as ``session_id=7``."""
        df = self.spark.read.parquet(self.path(table))
        for column, value in filters.items():
            df = df.where(col(column) == value)
        return df

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file alongside the tables."""
        fs, path = hadoop_path(self.spark, self.path(name))
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        fs, path = hadoop_path(self.spark, self.path(name))
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()


class Output:
    """A folder of versions on any file system that Spark can write to. The folder is created lazily."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._remembered: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions that are not superseded by a snapshot, oldest first."""
        if self._remembered is not None:
            return list(self._remembered)
        fs, pattern = hadoop_path(self.spark, f"{self.folder}/version-*/{_COMPLETE}")
        folders = [
            marker.getPath().getParent().toString() for marker in fs.globStatus(pattern)
        ]
        return _get_active_versions([Version(self.spark, folder) for folder in folders])

    def latest(self) -> Version:
        """Return the latest version, which is the current result of a job that does a full refresh on each run."""
        return self.require_versions()[-1]

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only table across all active versions."""
        return self.spark.read.parquet(
            *[version.path(table) for version in self.require_versions()]
        )

    def require_versions(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no run has completed in {self.folder}")
        return versions

    @contextmanager
    def publish(
        self, number: int | None = None, since: int | None = None, writer: str = ""
    ) -> Iterator[Version]:
        """Open the next version, or the one with the given number, and commit it if the block succeeds.

        If ``since`` is set, the version is a snapshot that supersedes the versions from that number onward.
        """
        if number is None:
            number = (
                max((version.number for version in self.versions()), default=-1) + 1
            )
        attempt_suffix = uuid.uuid4().hex[:8] + (
            "" if since is None else f"{_SINCE_MARKER}{since}"
        )
        version = Version(
            self.spark, f"{self.folder}/version-{number:06d}-{attempt_suffix}"
        )
        with scratch_scope():
            yield version
        # Write the commit marker under a temporary name and rename it, so it is never seen partially written.
        version.write_note(f"{_COMPLETE}.unfinished", writer)
        fs, marker = hadoop_path(self.spark, version.path(_COMPLETE))
        if not fs.rename(marker.suffix(".unfinished"), marker):
            raise OSError(f"could not mark {version.folder} as complete")
        if self._remembered is not None:
            self._remembered[:] = _get_active_versions([*self._remembered, version])

    @contextmanager
    def remembering(self, versions: list[Version]) -> Iterator[None]:
        """Within the block, use ``versions`` as a cache instead of listing the folder, and update it in place."""
        self._remembered = versions
        try:
            yield
        finally:
            self._remembered = None

    def has_batch(self, batch_id: int, writer: str) -> bool:
        """Return whether a batch is already committed, as when Spark replays the last batch after a restart.

        Batch ids are only meaningful within one checkpoint. If it is lost, replaced or rolled back, new input would
        be mistaken for a replay, so this raises ``CheckpointMismatchError`` unless the batch continues the history.
        """
        versions = self.versions()
        last_id = versions[-1].number if versions else -1
        if (versions and versions[-1].writer != writer) or (
            writer and batch_id not in (last_id, last_id + 1)
        ):
            raise CheckpointMismatchError(
                f"batch {batch_id} does not go on from the {last_id + 1} batches in {self.folder}: "
                "restore the checkpoint that wrote them, or start in a new folder"
            )
        return batch_id <= last_id


def get_streaming_query_id(batch_df: DataFrame) -> str:
    """Return the query id assigned when the checkpoint was created. Only valid inside ``foreachBatch``."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _get_active_versions(versions: list[Version]) -> list[Version]:
    active: list[Version] = []
    for version in sorted(
        versions,
        key=lambda version: (-version.number, version.since, not version.is_snapshot),
    ):
        if not active or version.number < active[-1].since:
            active.append(version)
    return active[::-1]
