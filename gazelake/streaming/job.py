"""Shared building blocks for streaming jobs: exactly-once batch processing and sample deduplication.

Each session has its own clock and samples can arrive arbitrarily late, so no watermark could ever close a
window. The jobs therefore keep their state in tables instead of the state store. Each micro-batch looks up
the state of the affected keys and commits their new state as one version of the output.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from gazelake.functions.ticks import tick_offsets
from gazelake.operators.sequences import with_chunk
from gazelake.operators.timeline import BUCKET_KEYS, Timeline
from gazelake.sources.keyed_tables import KeyedTable, compact, compact_if_needed
from gazelake.sources.outputs import Output, Version, get_streaming_query_id

# State is keyed by session and minute, so a batch's cost scales with the affected minutes, not the session length.
MINUTE_KEY = ("session_id", "chunk")

_SAMPLES_PER_PAGE = 20_000


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables of one output folder from a stream."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        self.output = Output(spark, output_folder)
        self._tables: list[KeyedTable] = []

    def table(
        self,
        name: str,
        keys: Sequence[str],
        **table_options: bool | int | Sequence[str],
    ) -> KeyedTable:
        """Register a state table for this job. ``table_options`` are passed to ``KeyedTable``."""
        self._tables.append(KeyedTable(self.output, name, keys, **table_options))
        return self._tables[-1]

    def sample_table(
        self, name: str, keys: Sequence[str], accumulates: bool = True
    ) -> KeyedTable:
        """Register a state table with enough rows per key to suit regular-sized pages."""
        return self.table(
            name, keys, accumulates=accumulates, rows_per_page=_SAMPLES_PER_PAGE
        )

    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Apply row-level transformations and combine the inputs into a single stream.

        This runs before ``foreachBatch``, so filters and column pruning can still be pushed down to the scan.
        """
        (df,) = inputs
        return df

    @abstractmethod
    def update(self, batch_df: DataFrame, version: Version) -> None:
        """Write the changes from one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the last committed batch."""

    def process(self, *inputs: DataFrame, batch_id: int) -> None:
        """Process a batch manually, in a folder no stream writes to. A non-increasing id is skipped as a replay."""
        self._apply(self.prepare(*inputs), batch_id, writer="")

    def _apply(self, batch_df: DataFrame, batch_id: int, writer: str) -> None:
        if not self.output.has_batch(batch_id, writer):
            with self.output.publish(batch_id, writer=writer) as version:
                self.update(batch_df, version)
        compact_if_needed(self.output, self._tables)

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        The query fails with ``CheckpointMismatchError`` if its checkpoint is not the one that wrote the output.
        """
        versions = self.output.versions()
        checkpoint = f"{self.output.folder}/checkpoint"

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.output.remembering(versions):
                self._apply(batch_df, batch_id, get_streaming_query_id(batch_df))

        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact all batches into one version while the job is stopped. A running job compacts automatically."""
        compact(self.output, self._tables)


class SampleDeduplicator:
    """Tracks the timestamp of every sample seen, so duplicates are detected no matter how late they arrive."""

    def __init__(self, job: StreamJob) -> None:
        self._ticks = job.table("seen", MINUTE_KEY, accumulates=True)

    def admit(
        self, samples: DataFrame, version: Version, for_sorting: bool = False
    ) -> DataFrame:
        """Mark samples as seen and return the new ones, deduplicated. ``for_sorting`` uses small partitions."""
        timeline = Timeline.of(samples)
        new_ticks = self._ticks.write(
            version,
            with_chunk(timeline.stretches.select(*BUCKET_KEYS, "ticks"), "bucket"),
        )
        stored_ticks = self._ticks.lookup(new_ticks, new_ticks.schema).join(
            new_ticks, BUCKET_KEYS, "left_semi"
        )
        offsets = stored_ticks.withColumn(
            "offset", explode(tick_offsets(col("ticks.words")))
        )
        seen_keys = offsets.select(
            "session_id", (col("bucket") + col("offset")).alias("timestamp_ms")
        )
        return timeline.unlabelled_rows(for_sorting).join(
            seen_keys, seen_keys.columns, "left_anti"
        )
