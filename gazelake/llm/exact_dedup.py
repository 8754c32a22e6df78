"""Incremental exact deduplication of a growing corpus, as a stateful stream over a directory of Parquet files.

State is stored in RocksDB and never expires. For each digest it holds the id and the locator (file and row index)
of the first document seen with that digest. Texts are never stored in the state or included in its shuffle. When a
document matches an existing digest, it is compared byte for byte with the text that the locator points to.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from gazelake.llm.corpus import text_or_empty
from gazelake.llm.locators import locator, select_by_locators
from gazelake.operators.groups import join_salted
from gazelake.scratch import hadoop_path, materialize, session_settings
from gazelake.sources.file_trees import escape_glob
from gazelake.sources.keyed_tables import compact_if_needed
from gazelake.sources.outputs import Output, Version, get_streaming_query_id

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}

_LEDGER_SCHEMA = "doc_id long, digest string, locator struct<file:string,row:long>, first_id long, variant string"
_FILES_PER_LOOKUP = 10_000


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class StreamingDeduplicator:
    """Finds duplicate texts across existing and future Parquet files in ``source``. Files must be immutable.

    The source is a file or a directory, which may be partitioned. ``folder`` holds the checkpoint and an append-only
    ledger that is periodically compacted, so a stopped stream resumes without losing or duplicating rows. The result
    is exact for any ``digest`` function, even one with frequent collisions.

    Texts of any length are compared by their bytes, and null equals empty. Every row is counted, including repeated
    rows and rows with a null id. Among duplicates, the row with the largest ``doc_id`` is kept (nulls sort lowest),
    and ties go to the largest locator. Empty input gives empty output. Other columns are not compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source.rstrip("/")
        self._checkpoint = f"{folder}/checkpoint"
        self._output = Output(spark, f"{folder}/ledger")
        self._digest = digest

    def start(
        self, files_per_batch: int = 2000, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the stream, with a trigger such as ``processingTime="1 minute"``. The source must contain a file."""
        reader = self._spark.readStream.schema(self._documents().schema)
        documents = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._streamed_path()
        )
        new_rows = documents.select(
            col("doc_id").cast("long"),
            self._digest(text_or_empty()).alias("digest"),
            locator(documents),
        )
        # This is the micro-batch timestamp, so a later batch never overwrites an existing state entry.
        timestamped = new_rows.withColumn("arrived", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(struct("arrived", "doc_id", "locator")).alias("first")
        )
        writer = new_rows.unionByName(
            state, allowMissingColumns=True
        ).writeStream.outputMode("update")
        versions = self._output.versions()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._output.remembering(versions):
                self._record(batch, batch_id)
                compact_if_needed(self._output, [_Ledger()])

        writer = writer.foreachBatch(process_batch).option(
            "checkpointLocation", self._checkpoint
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONFIG):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, files_per_batch: int = 2000) -> "StreamingDeduplicator":
        """Process all currently available files, then stop."""
        with session_settings(
            self._spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        ):
            query = self.start(files_per_batch, availableNow=True)
        query.awaitTermination()
        return self

    def ledger(self) -> DataFrame:
        """Return all processed rows: ``doc_id``, ``digest``, ``locator`` and the ``first_id`` seen with that digest.

        ``variant`` is null except on a hash collision, where the digest matches the first document's but the text
        differs. In that case it holds the row's text.
        """
        return (
            self._output.read_all("rows")
            if self._output.versions()
            else self._spark.createDataFrame([], _LEDGER_SCHEMA)
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        rows = self.ledger()
        dedup_keys = ["digest", "variant"]
        groups = rows.groupBy(*dedup_keys).agg(
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        return join_salted(rows, groups, dedup_keys, ["locator"]).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all their source columns."""
        return select_by_locators(self._documents(), self.decisions().where("kept"))

    def _documents(self) -> DataFrame:
        return self._spark.read.parquet(self._source)

    def _streamed_path(self) -> str:
        """Return the path to stream from. The file source only accepts a single file as a glob pattern."""
        fs, path = hadoop_path(self._spark, self._source)
        parent, _, name = self._source.rpartition("/")
        return (
            f"{parent or '.'}/{{{escape_glob(name)}}}"
            if fs.isFile(path)
            else self._source
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger. The batch contains both new rows and the state of their digests."""
        query_id = get_streaming_query_id(batch)
        if self._output.has_batch(batch_id, query_id):
            # The query failed after writing the ledger but before committing. Replay the batch to restore the state.
            batch.write.format("noop").mode("overwrite").save()
            return
        with self._output.publish(batch_id, writer=query_id) as version:
            batch = materialize(batch)
            new_rows = batch.where(col("first").isNull()).drop("first")
            state = batch.where(col("first").isNotNull()).select("digest", "first")
            rows = materialize(join_salted(new_rows, state, ["digest"], ["locator"]))
            matches = rows.where(col("locator") != col("first.locator"))
            verified = rows.join(self._false_hits(matches), "locator", "left")
            first_id = col("first.doc_id").alias("first_id")
            version.write(
                "rows",
                verified.select("doc_id", "digest", "locator", first_id, "variant"),
            )

    def _false_hits(self, matches: DataFrame) -> DataFrame:
        """Return the digest matches that are hash collisions. Only files containing a side of a match are read."""
        matches = matches.select("locator", col("first.locator").alias("original"))
        locators = matches.select(
            explode(array("locator", "original")).alias("locator")
        )
        texts = self._texts_at(locators)
        pairs = join_salted(
            matches, texts.toDF("original", "retained"), ["original"], ["locator"]
        ).join(texts, "locator")
        is_collision = col("variant").cast("binary") != col("retained").cast("binary")
        return pairs.where(is_collision).select("locator", "variant")

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        """Look up texts by locator. File pruning needs a literal list of paths, so files are read in bounded chunks."""
        documents = self._documents()
        file_rows = materialize(
            locators.select("locator.file").distinct()
        ).toLocalIterator()
        columns = locator(documents), text_or_empty().alias("variant")
        chunks = [documents.select(*columns).limit(0)]
        while files := [row.file for row in islice(file_rows, _FILES_PER_LOOKUP)]:
            selected = select_by_locators(
                documents.where(locator(documents)["file"].isin(files)), locators
            )
            chunks.append(materialize(selected.select(*columns)))
        return reduce(DataFrame.union, chunks)


class _Ledger:
    """Compacts the ledger. It is append-only, so a snapshot just rewrites its versions' rows into fewer files."""

    def fold(
        self, versions: Sequence[Version], snapshot: Version, holds_all: bool
    ) -> None:
        rows = snapshot.spark.read.parquet(
            *[version.path("rows") for version in versions]
        )
        snapshot.write("rows", rows.hint("rebalance"))
