"""Jobs that process raw files from any experiment, inferring each file's columns from its header.

Markers, attributes and measures vary between files, so each row stores its ``attributes`` and ``measures``
by name. Each delivery is treated as a separate recording, and this module uses its id as the session id.
Only the trial column of the configured log layout is required for raw files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from gazelake.operators import tracking
from gazelake.operators.alignment import is_kept_block, label_clock_buckets
from gazelake.operators.coverage import block_coverage
from gazelake.operators.groups import join_group_stats
from gazelake.operators.log_audits import audit_marker_array_order
from gazelake.operators.samples import clean_samples
from gazelake.operators.sequences import EVENT_CHUNK_BITS, forward_fill, with_chunk
from gazelake.operators.timeline import Timeline, clock_buckets
from gazelake.plans.reports import write_gaze_tables, write_quality_tables
from gazelake.plans.study import Study
from gazelake.schemas import MARKER_KEYS, SESSION_KEYS
from gazelake.scratch import materialize, run_concurrently
from gazelake.settings import StudySettings
from gazelake.sources.combined_files import (
    read_combined_files,
    read_saved_columns,
    write_combined_files,
    write_normalized_files,
)
from gazelake.sources.deliveries import (
    LogFiles,
    SampleFiles,
    accepted_lines,
    all_measures,
    get_non_empty_columns,
    non_empty_cell_mask,
    measure_values,
    rejected_lines,
    standard_measures,
)
from gazelake.sources.file_trees import FileTree, dirname, escape_glob
from gazelake.sources.named_files import qualify_path
from gazelake.sources.outputs import Output, Version
from gazelake.sources.raw_files import LOG_SUFFIX, RawFiles


def combine_deliveries(
    deliveries: DataFrame,
    lines: DataFrame,
    output_folder: str,
    settings: StudySettings = StudySettings(),
) -> Version:
    """Publish the ``combined`` samples of every delivery. ``marker_pos`` is the marker's position in the log header."""
    with Output(lines.sparkSession, output_folder).publish() as version:
        delivered_session = col("session_id").alias("delivered_session")
        recordings = _ParsedRecordings.of(
            deliveries, lines, settings, all_measures(), delivered_session
        )
        combined = _drop_attribute_positions(recordings.with_attributes()).rows()
        rename_map = {
            "session_id": "delivery_id",
            "block_pos": "marker_pos",
            "delivered_session": "session_id",
        }
        columns = [
            "session_id",
            "timestamp_ms",
            "row_no",
            "block_pos",
            "delivered_session",
            "trial",
            "block",
        ]
        renamed_columns = [
            col(column).alias(rename_map.get(column, column)) for column in columns
        ]
        version.write(
            "combined", combined.select(*renamed_columns, "attributes", "measures")
        )
    return version


def report_delivery_quality(
    deliveries: DataFrame,
    lines: DataFrame,
    output_folder: str,
    settings: StudySettings = StudySettings(),
) -> Version:
    """Publish each delivery's tracking quality for every block in its log, excluding the response block.

    Writes the ``reports.write_gaze_tables`` tables keyed by ``delivery_id``, an ``overview`` that joins each designed
    block to its recording-level metrics, and the sample ``coverage`` of each logged block.
    """
    with Output(lines.sparkSession, output_folder).publish() as version:
        id_mapping = deliveries.select(
            "delivery_id", col("delivery_id").alias("session_id")
        )
        named_version = _SessionNamedVersion(version.spark, version.folder, id_mapping)
        recordings = _ParsedRecordings.of(
            deliveries, lines, settings, *standard_measures()
        )
        tables = write_gaze_tables(recordings.study(recordings.timeline), named_version)
        overview = tracking.overview(
            tables["tracking_by_block"], tables["headline"], tables["screen_maps"]
        )
        named_version.write_all(
            {
                "overview": overview,
                "coverage": lambda: recordings.coverage(tables["tracking_by_block"]),
            }
        )
    return version


def save_deliveries(
    deliveries: DataFrame,
    lines: DataFrame,
    output_folder: str,
    settings: StudySettings = StudySettings(),
    normalized: bool = False,
) -> Version:
    """Publish each delivery's labelled samples as ``combined/ID_combined.csv``, dropping that delivery's empty columns.

    The ``combined_files`` table lists the files, and ``combined_columns`` describes their columns as read back.
    If ``normalized`` is set, the files also include pupil ratios and all names use ``normalized`` for ``combined``.
    """
    stage, baseline_measures = (
        ("normalized", standard_measures()) if normalized else ("combined", [])
    )
    with Output(lines.sparkSession, output_folder).publish() as version:
        id_mapping = deliveries.select(
            "delivery_id", col("delivery_id").alias("session_id")
        )
        folder = qualify_path(version.spark, version.folder)
        path_stems = id_mapping.select(
            "session_id",
            concat_ws("/", lit(f"{folder}/{stage}"), "delivery_id").alias("stem"),
        )
        recordings = _ParsedRecordings.of(
            deliveries,
            lines,
            settings,
            *baseline_measures,
            measure_values(),
            non_empty_cell_mask(),
        )
        baselines = (
            materialize(recordings.study(recordings.timeline).baselines())
            if normalized
            else None
        )
        recordings.save(
            recordings.with_attributes(),
            path_stems,
            folder,
            _SessionNamedVersion(version.spark, version.folder, id_mapping),
            baselines,
        )
    return version


def preprocess_folder(
    spark: SparkSession,
    root: str,
    output_folder: str,
    settings: StudySettings = StudySettings(),
    save_combined: bool = False,
    save_normalized: bool = False,
) -> Version:
    """Run :func:`preprocess_raw_files` on all ``ID_et.csv`` and ``ID_stim.csv`` files under ``root``."""
    return preprocess_raw_files(
        RawFiles.below(spark, root),
        output_folder,
        settings,
        save_combined,
        save_normalized,
    )


def preprocess_raw_files(
    files: RawFiles,
    output_folder: str,
    settings: StudySettings = StudySettings(),
    save_combined: bool = False,
    save_normalized: bool = False,
) -> Version:
    """Publish the ``epochs``, quality report and rejected input for every file pair, keyed by ``participant``.

    The ``participants`` table records each participant's status, including those with a missing file. Samples can
    also be saved next to their source file as ``ID_combined.csv`` and ``ID_normalized.csv``; see :func:`save_deliveries`.
    """
    with Output(files.manifest.sparkSession, output_folder).publish() as version:
        write_participant_tables(
            files, version, settings, save_combined, save_normalized
        )
    return version


def write_participant_tables(
    files: RawFiles,
    version: Version,
    settings: StudySettings,
    save_combined: bool = False,
    save_normalized: bool = False,
) -> None:
    """Write the tables and files of :func:`preprocess_raw_files` to an uncommitted version."""
    spark = version.spark
    deliveries, lines = run_concurrently(spark, files.deliveries, files.lines)
    named_version = _SessionNamedVersion(
        spark, version.folder, deliveries.select("participant", "session_id")
    )
    export_columns = (
        [measure_values(), non_empty_cell_mask()]
        if save_combined or save_normalized
        else []
    )
    recordings = _ParsedRecordings.of(
        deliveries, lines, settings, *standard_measures(), *export_columns
    )
    rejected_tables = {
        "rejected_lines": rejected_lines(recordings.parsed),
        "rejected_records": recordings.logs.rejected(),
    }
    rejected_tables = {
        name: _with_delivery_as_session(df) for name, df in rejected_tables.items()
    }
    timeline, _ = run_concurrently(
        spark,
        recordings.with_attributes,
        lambda: named_version.write_all(rejected_tables),
    )

    tables = write_quality_tables(
        recordings.study(_drop_attribute_positions(timeline)),
        named_version,
        save_epochs=True,
    )
    statuses = _delivery_statuses(
        deliveries, recordings.timeline, tables["headline"], tables["epochs"]
    )
    run_concurrently(
        spark,
        lambda: version.write("participants", statuses),
        lambda: named_version.write(
            "coverage", recordings.coverage(tables["tracking_by_block"])
        ),
    )

    stem_col = concat_ws(
        "/", dirname("sample_file"), translate("participant", "/", "_")
    ).alias("stem")
    path_stems = deliveries.dropna(subset="sample_file").select("session_id", stem_col)
    if save_combined:
        recordings.save(timeline, path_stems, files.samples.folder, named_version)
    if save_normalized:
        recordings.save(
            timeline,
            path_stems,
            files.samples.folder,
            named_version,
            tables["baselines"],
        )


def reprocess_combined_files(
    spark: SparkSession,
    root: str,
    output_folder: str,
    settings: StudySettings = StudySettings(),
) -> Version:
    """Publish the ``epochs`` and quality report keyed by ``participant``, using only saved combined files.

    This allows rerunning with different windows or regions, or with manually corrected labels, without the raw
    files. The epochs include the attributes configured in ``settings``.
    """
    with Output(spark, output_folder).publish() as version:
        participants, timeline = read_combined_files(spark, root, settings.log)
        write_quality_tables(
            Study(timeline, settings),
            _SessionNamedVersion(spark, version.folder, participants),
            save_epochs=True,
        )
    return version


def log_order(deliveries: DataFrame) -> DataFrame:
    """Return ``marker_columns`` and the ``log_audits.audit_marker_order`` metrics for each delivery with a log.

    All records are included, even those outside the trial loop, and no column is required.
    """
    logs = LogFiles(deliveries.dropna(subset="log_csv"))
    order_audit = audit_marker_array_order(logs.marker_times(), ["delivery_id"])
    no_marker_defaults = {
        "markers": 0,
        "null_markers": 0,
        "decreases": 0,
        "in_order": True,
    }
    return (
        logs.marker_columns()
        .join(order_audit, "delivery_id", "left")
        .fillna(no_marker_defaults)
    )


def check_log_files(
    spark: SparkSession, root: str, output_folder: str, log_suffix: str = LOG_SUFFIX
) -> Version:
    """Publish ``log_order`` by ``file`` for one log or all logs under a folder. Sample files are not required."""
    with Output(spark, output_folder).publish() as version:
        log_contents = (
            FileTree(spark, root, "*" + escape_glob(log_suffix))
            .texts()
            .toDF("file", "log_csv")
        )
        logs = materialize(
            log_contents.withColumn("delivery_id", monotonically_increasing_id())
        )
        order_audit = log_order(logs.withColumn("session_id", col("delivery_id")))
        version.write(
            "log_order",
            logs.drop("log_csv")
            .join(order_audit, "delivery_id")
            .drop("delivery_id", "session_id"),
        )
    return version


@dataclass(frozen=True)
class _ParsedRecordings:
    """Deliveries with their materialized ``parsed`` sample lines and a ``timeline`` aligned to each log's markers."""

    files: SampleFiles
    logs: LogFiles
    parsed: DataFrame
    markers: DataFrame
    clock: DataFrame
    timeline: Timeline
    counting_markers: DataFrame
    settings: StudySettings

    @classmethod
    def of(
        cls,
        deliveries: DataFrame,
        lines: DataFrame,
        settings: StudySettings,
        *value_columns: Column,
    ) -> _ParsedRecordings:
        """Parse and align the deliveries, evaluating ``value_columns`` on the cells of each sample line."""
        files = SampleFiles(deliveries, lines)
        logs = LogFiles(deliveries, settings.log)
        parsed, markers = run_concurrently(
            lines.sparkSession,
            lambda: materialize(files.classified(*value_columns)),
            lambda: materialize(_with_delivery_as_session(logs.own_markers())),
        )
        samples = _with_delivery_as_session(accepted_lines(parsed))
        buckets = clock_buckets(samples)
        intervals = label_clock_buckets(
            buckets, markers, settings.match == "exact", ["block_pos"]
        )
        timeline = Timeline.store(samples, intervals)
        # Keep every marker that has an interval. Markers of dropped blocks must also propagate their attribute values.
        matched_markers = timeline.stretches.select(
            *MARKER_KEYS, "marker_ms"
        ).distinct()
        return cls(
            files,
            logs,
            parsed,
            markers,
            buckets,
            timeline.where(is_kept_block()),
            matched_markers,
            settings,
        )

    def coverage(self, tracking_by_block: DataFrame) -> DataFrame:
        return block_coverage(self.markers, materialize(self.clock), tracking_by_block)

    def with_attributes(self) -> Timeline:
        """Return the timeline with its non-null ``attributes``, each with its header position in ``place``."""
        markers = with_chunk(self.counting_markers, "marker_ms", EVENT_CHUNK_BITS)
        attribute_values = markers.join(
            _with_delivery_as_session(self.logs.own_attributes()),
            ["session_id", "row_no"],
        )
        if self.settings.inherit_attributes:
            order_by = ["marker_ms", "row_no", "block_pos"]
            attribute_values = forward_fill(
                materialize(attribute_values),
                ["session_id", "place"],
                order_by,
                ["value"],
            )
        attributes = sort_array(collect_list(struct("place", "name", "value"))).alias(
            "attributes"
        )
        timeline = self.timeline.attach(
            attribute_values.dropna(subset="value")
            .groupBy(MARKER_KEYS)
            .agg(attributes),
            MARKER_KEYS,
        )
        return _replace_attributes(timeline, coalesce("attributes", array()))

    def study(self, timeline: Timeline) -> Study:
        """Build a study from a timeline of these recordings. The samples must include the standard measures."""
        samples = clean_samples(_with_delivery_as_session(accepted_lines(self.parsed)))
        layout = replace(self.settings.log, attributes=("attributes",))
        return Study(timeline.over(samples), replace(self.settings, log=layout))

    def save(
        self,
        timeline: Timeline,
        path_stems: DataFrame,
        root: str,
        version: Version,
        baselines: DataFrame | None = None,
    ) -> None:
        """Write combined files (normalised if ``baselines`` is given) under ``root``, plus their metadata tables."""
        columns = _with_delivery_as_session(
            get_non_empty_columns(self.files, self.logs, self.parsed)
        )
        if baselines is None:
            stage = "combined"
            written_files = write_combined_files(timeline, columns, path_stems)
        else:
            stage = "normalized"
            written_files = write_normalized_files(
                timeline, baselines, columns, path_stems
            )
        version.write(
            f"{stage}_files", written_files.select("session_id", "part", "file", "rows")
        )
        version.write(
            f"{stage}_columns", read_saved_columns(written_files, root, stage)
        )


@dataclass(frozen=True)
class _SessionNamedVersion(Version):
    """A version that prepends the session name, taken from the first column of ``names``, to each table it writes."""

    names: DataFrame

    def write(
        self, table: str, df: DataFrame, *partition_by: str, **options: int | str
    ) -> DataFrame:
        name_column = self.names.columns[0]
        named_df = join_group_stats(df, self.names, SESSION_KEYS).select(
            name_column, *df.columns
        )
        return (
            super().write(table, named_df, *partition_by, **options).drop(name_column)
        )


def _with_delivery_as_session(df: DataFrame) -> DataFrame:
    return df.drop("session_id").withColumnRenamed("delivery_id", "session_id")


def _replace_attributes(timeline: Timeline, attributes: Column) -> Timeline:
    return replace(
        timeline, stretches=timeline.stretches.withColumn("attributes", attributes)
    )


def _drop_attribute_positions(timeline: Timeline) -> Timeline:
    return _replace_attributes(
        timeline,
        transform("attributes", lambda attribute: attribute.dropFields("place")),
    )


def _delivery_statuses(
    deliveries: DataFrame, timeline: Timeline, headline: DataFrame, epochs: DataFrame
) -> DataFrame:
    combined_counts = timeline.stretches.groupBy(SESSION_KEYS).agg(
        F.sum("samples").alias("combined_rows")
    )
    epoch_stats = epochs.groupBy(SESSION_KEYS).agg(
        count("*").alias("epoch_rows"),
        avg("stim_med_comb_pupil_norm_fix").alias("mean_dilation"),
    )
    status = (
        when(col("sample_file").isNull(), "no_sample_file")
        .when(col("log_file").isNull(), "no_log_file")
        .when(col("epoch_rows") == 0, "no_epochs")
        .otherwise("done")
    )
    count_columns = ["combined_rows", "epoch_rows"]
    return (
        deliveries.join(combined_counts, SESSION_KEYS, "left")
        .join(headline, SESSION_KEYS, "left")
        .join(epoch_stats, SESSION_KEYS, "left")
        .fillna(0, count_columns)
        .select(
            "participant",
            status.alias("status"),
            *count_columns,
            "trial_count",
            "perc",
            "mean_dilation",
        )
    )
