"""Incremental raw-file processing for an ongoing study. Each run processes only what changed since the last one."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, lit, pmod, split, xxhash64

from gazelake.plans.raw_study import write_participant_tables
from gazelake.scratch import materialize, scratch_scope
from gazelake.settings import StudySettings, require_positive
from gazelake.sources.outputs import Output
from gazelake.sources.raw_files import RawFiles

PAIRS_PER_BATCH = 10_000

# Change detection key: results remain valid while all of these columns are unchanged.
_STATE_COLUMNS = ["participant", "stamp", "settings"]


class IncrementalFolderProcessor:
    """Incrementally maintains the tables of ``raw_study.preprocess_raw_files`` so they match a full recompute.

    Updates run in batches. Each batch publishes its participants' tables together with a study-wide ``ledger``,
    which records the ``version`` holding each participant's results, and the file fingerprint (``stamp``) and
    ``settings`` that produced them. A failed batch changes nothing and is retried by the next update.
    """

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        self._spark = spark
        self._output = Output(spark, output_folder)

    def ledger(self) -> DataFrame:
        if versions := self._output.versions():
            return versions[-1].read("ledger")
        return self._spark.range(0).select(
            *[lit("").alias(name) for name in (*_STATE_COLUMNS, "version")]
        )

    def read(self, table: str) -> DataFrame:
        """Read a table for all participants as of the last update, using each participant's latest version."""
        versions = self._output.require_versions()
        ledger = self.ledger()
        active_versions = {
            row.version for row in ledger.select("version").distinct().collect()
        }
        # The first version contains every table, so it provides the schema when no participants remain.
        paths = [
            version.path(table)
            for version in versions
            if version.name in active_versions
        ] or [versions[0].path(table)]
        version = element_at(split("_metadata.file_path", "/"), -3)
        df = self._spark.read.parquet(*paths).withColumn("version", version)
        return df.join(ledger, ["participant", "version"], "left_semi").drop(
            "version", "session_id"
        )

    def update(
        self,
        files: RawFiles,
        settings: StudySettings = StudySettings(),
        pairs_per_wave: int = PAIRS_PER_BATCH,
    ) -> int:
        """Process participants that are new or whose files or settings have changed, and return their count.

        Changes are detected by file path, size and modification time; only these participants' files are opened.
        Participants whose files were deleted are removed from the tables. If nothing changed, nothing is published.
        """
        require_positive(pairs_per_wave=pairs_per_wave)
        with scratch_scope():
            current_state = materialize(
                files.stamps().withColumn("settings", lit(repr(settings)))
            )
            ledger = self.ledger()
            pending = materialize(
                current_state.join(ledger, _STATE_COLUMNS, "left_anti")
            )
            updated_ledger, changed_count = (
                ledger.join(current_state, "participant", "left_semi"),
                pending.count(),
            )
            if changed_count or not self._output.versions():
                batch_count = max(1, math.ceil(changed_count / pairs_per_wave))
                for batch_index in range(batch_count):
                    batch = pending.where(
                        pmod(xxhash64("participant"), batch_count) == batch_index
                    )
                    updated_ledger = self._run_wave(
                        files, settings, batch, updated_ledger
                    )
            elif updated_ledger.count() < ledger.count():
                with self._output.publish() as version:
                    version.write("ledger", updated_ledger)
            return changed_count

    def _run_wave(
        self,
        files: RawFiles,
        settings: StudySettings,
        batch: DataFrame,
        ledger: DataFrame,
    ) -> DataFrame:
        """Process and publish one batch, and return the updated ledger."""
        with self._output.publish() as version:
            write_participant_tables(files.only(batch), version, settings)
            other_entries = ledger.join(batch, "participant", "left_anti")
            return version.write(
                "ledger",
                other_entries.unionByName(
                    batch.withColumn("version", lit(version.name))
                ),
            )
