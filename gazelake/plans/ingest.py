"""Ingestion jobs for delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from gazelake.operators.columns import relocate_columns
from gazelake.operators.groups import join_group_stats
from gazelake.plans.study import Study
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize, run_concurrently
from gazelake.settings import LogLayout, StudySettings
from gazelake.sources.deliveries import (
    LogFiles,
    SampleFiles,
    accepted_lines,
    get_latest_deliveries,
    rejected_lines,
    standard_measures,
)
from gazelake.sources.keyed_tables import KeyedTable, compact, compact_if_needed
from gazelake.sources.outputs import Output, Version


def ingest_samples(
    deliveries: DataFrame, lines: DataFrame, output_folder: str
) -> Version:
    """Publish the typed ``samples`` of all deliveries, and the ``rejected_lines`` with their rejection reasons."""
    with Output(lines.sparkSession, output_folder).publish() as version:
        _write_samples(_parse_samples(SampleFiles(deliveries, lines)), version)
    return version


def quarantine_lines(
    deliveries: DataFrame, lines: DataFrame, output_folder: str
) -> Version:
    """Publish only the ``rejected_lines``, without parsing any measure columns."""
    with Output(lines.sparkSession, output_folder).publish() as version:
        version.write(
            "rejected_lines",
            rejected_lines(SampleFiles(deliveries, lines).classified()),
        )
    return version


def ingest_logs(
    deliveries: DataFrame, output_folder: str, layout: LogLayout = LogLayout()
) -> Version:
    """Publish the typed ``trial_log`` of all deliveries, and the ``rejected_records``."""
    with Output(deliveries.sparkSession, output_folder).publish() as version:
        _write_logs(LogFiles(deliveries, layout), version)
    return version


def _parse_samples(files: SampleFiles) -> DataFrame:
    # Lines are in time order, so downstream jobs can pre-aggregate whole intervals before shuffling.
    return materialize(files.classified(*standard_measures()))


def _write_samples(parsed: DataFrame, version: Version) -> None:
    version.write_all(
        {"samples": accepted_lines(parsed), "rejected_lines": rejected_lines(parsed)}
    )


def _write_logs(files: LogFiles, version: Version) -> DataFrame:
    return version.write_all(
        {"trial_log": files.trial_log, "rejected_records": files.rejected}
    )["trial_log"]


def process_deliveries(
    deliveries: DataFrame,
    lines: DataFrame,
    version: Version,
    settings: StudySettings = StudySettings(),
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Write the deliveries' typed and rejected input to ``version``, and return their epochs.

    Deliveries in ``superseded`` are validated but produce no epochs. The rest must be unique per session.
    """

    def exclude_superseded(df: DataFrame) -> DataFrame:
        return (
            df
            if superseded is None
            else join_group_stats(df, superseded, ["delivery_id"], "left_anti")
        )

    files = SampleFiles(
        deliveries, join_group_stats(lines, deliveries, ["delivery_id"], "left_semi")
    )
    parsed, trial_log = run_concurrently(
        version.spark,
        lambda: _parse_samples(files),
        lambda: _write_logs(LogFiles(deliveries, settings.log), version),
    )
    study, _ = run_concurrently(
        version.spark,
        lambda: Study.of(
            exclude_superseded(accepted_lines(parsed)),
            exclude_superseded(trial_log),
            settings,
        ),
        lambda: _write_samples(parsed, version),
    )
    epochs = study.epochs().join(
        exclude_superseded(deliveries).select("session_id", "delivery_id"), SESSION_KEYS
    )
    return relocate_columns(epochs, {"epoch": ["delivery_id"]})


def with_row_counts(
    deliveries: DataFrame, version: Version, **tables: str
) -> DataFrame:
    """Add per-delivery row counts. Each keyword maps an output column name to a table in ``version``."""
    for column, table in tables.items():
        counts = (
            version.read(table).groupBy("delivery_id").agg(count("*").alias(column))
        )
        deliveries = deliveries.join(counts, "delivery_id", "left")
    return deliveries.fillna(0, list(tables))


def preprocess_deliveries(
    deliveries: DataFrame,
    lines: DataFrame,
    output_folder: str,
    settings: StudySettings = StudySettings(),
) -> Version:
    """Run the main job on each session's latest delivery, and publish the ``epochs``.

    Also publishes the typed and rejected input, and ``sessions_without_epochs``. There is no fallback to an
    earlier delivery when the latest one produces no epochs.
    """
    with Output(lines.sparkSession, output_folder).publish() as version:
        latest = materialize(get_latest_deliveries(deliveries))
        epochs = version.write(
            "epochs", process_deliveries(latest, lines, version, settings)
        )
        without_epochs = with_row_counts(
            latest.join(epochs, SESSION_KEYS, "left_anti"),
            version,
            samples="samples",
            log="trial_log",
        )
        reason = (
            when(col("samples") == 0, "no_samples")
            .when(col("log") == 0, "no_log")
            .otherwise("no_epochs")
        )
        version.write(
            "sessions_without_epochs",
            without_epochs.select("session_id", "delivery_id", reason.alias("reason")),
        )
    return version


class EpochStore:
    """The study's epoch table, with session-level upserts for newly delivered recordings."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        self._output = Output(spark, output_folder)
        self._table = KeyedTable(self._output, "epochs", SESSION_KEYS)

    def merge(self, epochs: DataFrame) -> None:
        """Upsert each session in ``epochs``, replacing all of its rows. Other sessions are unchanged.

        The merge is atomic and idempotent. Epochs that did not come from a delivery, such as those from
        the main job, get a null ``delivery_id``.
        """
        if "delivery_id" not in epochs.columns:
            epochs = epochs.withColumn("delivery_id", lit(None).cast("long"))
        with self._output.publish() as version:
            self._table.write(
                version, relocate_columns(epochs, {"epoch": ["delivery_id"]})
            )
        compact_if_needed(self._output, [self._table])

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        compact(self._output, [self._table])
