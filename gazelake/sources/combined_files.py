"""Read and write wide CSV files of samples per recording and stage, with only the columns its raw files populate."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from gazelake.functions import csv_text
from gazelake.functions.numbers import integer_divide
from gazelake.operators.baselines import (
    RATIO_KINDS,
    baseline_divisor_columns,
    with_pupil_ratios,
)
from gazelake.operators.columns import with_column_computed_once
from gazelake.operators.groups import join_group_stats
from gazelake.operators.sequences import EVENT_CHUNK_BITS, with_chunk
from gazelake.operators.timeline import Timeline
from gazelake.schemas import (
    DOUBLE,
    EYES,
    INT,
    LONG,
    MARKER_KEYS,
    SESSION_KEYS,
    TEXT,
    TRIAL_KEYS,
    gaze_and_pupil_columns,
    schema,
)
from gazelake.scratch import materialize
from gazelake.settings import LogLayout
from gazelake.sources.csv_files import CsvFiles, read_by_header
from gazelake.sources.file_trees import FileTree, basename, build_manifest
from gazelake.sources.text_files import write_csv_files

# After this many rows (over two hours at 1,000 Hz), roll over to a new file at the next chunk of about 15 minutes.
ROWS_PER_FILE = 8_000_000

_LABEL_SCHEMA = schema(timestamp_ms=LONG, row_no=LONG, trial=INT, block=TEXT)
_LABEL_COLUMNS = _LABEL_SCHEMA.names

# Maps each ratio column to the source column it follows in a normalised file.
_RATIO_SOURCE_COLUMNS = {
    f"{kind}_{eye}_pupil_norm_fix": f"{eye}_pupil_size"
    for eye in EYES
    for kind in RATIO_KINDS
}
_DERIVED_COLUMNS = [*_RATIO_SOURCE_COLUMNS, "missing_samples"]

# File names end with a part number (omitted for the first part) and, after a name collision, a tag.
_NAMES = "*_combined*.csv"
_NAME_END = r"_combined(\.\d+)?(-\w+)?\.csv\z"


def write_combined_files(
    timeline: Timeline, columns: DataFrame, stems: DataFrame
) -> DataFrame:
    """Write ``STEM_combined.csv`` for each session with labelled rows, sorted by time and with nulls as ``NA``.

    The timeline's samples must have ``measure_values``, and its stretches ``attributes`` with their ``place``.
    ``columns`` lists each session's output columns by ``kind``, ``position``, ``name`` and ``index``; ``stems`` holds
    each session's path prefix as ``stem``. Very long recordings roll over to ``STEM_combined.2.csv`` and so on, so
    no single task has to write all their rows. Returns each ``file`` with its session, ``rows`` and ``columns``.
    """
    return _write_stage_files(
        "combined",
        timeline,
        columns.withColumn("follows", lit(0)),
        stems,
        Timeline.rows,
    )


def write_normalized_files(
    timeline: Timeline, baselines: DataFrame, columns: DataFrame, stems: DataFrame
) -> DataFrame:
    """Write ``STEM_normalized.csv`` like :func:`write_combined_files`. Samples must also have the standard measures.

    Each pupil size column is followed by its ratios to the median and mean of the trial's baseline, and the last
    column holds the baseline's ``missing_samples``. All of these are ``NA`` for trials without a baseline.
    """

    def build_rows(assigned_timeline: Timeline) -> DataFrame:
        rows = with_pupil_ratios(
            assigned_timeline.rows().withColumnRenamed(
                "average_pupil_size", "comb_pupil_size"
            )
        )
        derived_values = array(*[col(name).cast("string") for name in _DERIVED_COLUMNS])
        return with_column_computed_once(
            rows,
            "measure_values",
            concat(derived_values, col("measure_values").cast("array<string>")),
        )

    timeline = timeline.attach(
        baselines.select(*TRIAL_KEYS, *baseline_divisor_columns(), "missing_samples")
    )
    return _write_stage_files(
        "normalized", timeline, _with_derived_columns(columns, stems), stems, build_rows
    )


def _with_derived_columns(columns: DataFrame, stems: DataFrame) -> DataFrame:
    """Return the column list for normalised files, where derived values are prepended to ``measure_values``."""

    def describe_derived_column(name: str) -> dict[str, Column]:
        index = _DERIVED_COLUMNS.index(name)
        return {"name": lit(name), "index": lit(index), "follows": lit(index + 1)}

    columns = materialize(columns)
    is_measure = col("kind") == "samples"
    index_offset = is_measure.cast("int") * len(_DERIVED_COLUMNS)
    output_columns = columns.withColumns(
        {"index": col("index") + index_offset, "follows": lit(0)}
    )
    for ratio, pupil in _RATIO_SOURCE_COLUMNS.items():
        output_columns = output_columns.unionByName(
            columns.where(is_measure & (col("name") == pupil)).withColumns(
                describe_derived_column(ratio)
            )
        )
    last_column = {"kind": lit("trial"), "position": lit(1)} | describe_derived_column(
        "missing_samples"
    )
    return output_columns.unionByName(
        stems.select(SESSION_KEYS).withColumns(last_column)
    )


def _write_stage_files(
    stage: str,
    timeline: Timeline,
    columns: DataFrame,
    stems: DataFrame,
    build_rows: Callable[[Timeline], DataFrame],
) -> DataFrame:
    """Write a stage's files, ordering columns by kind, position and ``follows`` (the offset from the raw column)."""
    sorted_columns = sort_array(
        collect_list(struct("kind", "position", "follows", "name", "index"))
    )
    layouts = stems.join(
        columns.groupBy(SESSION_KEYS).agg(sorted_columns.alias("columns")),
        SESSION_KEYS,
        "left",
    )
    layouts = materialize(layouts.withColumn("columns", coalesce("columns", array())))

    timeline = replace(
        timeline, stretches=with_chunk(timeline.stretches, "bucket", EVENT_CHUNK_BITS)
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(SESSION_KEYS).orderBy("chunk")
    ) - col("rows")
    chunks = timeline.stretches.groupBy("session_id", "chunk").agg(
        F.sum("samples").alias("rows")
    )
    chunks = chunks.withColumn("part", integer_divide(rows_before, ROWS_PER_FILE) + 1)
    files = chunks.groupBy("session_id", "part").agg(
        F.sum("rows").alias("rows"), collect_list("chunk").alias("chunks")
    )
    file_metadata = {
        "file": concat_ws(
            ".", concat("stem", lit(f"_{stage}")), nullif("part", lit(1)), lit("csv")
        ),
        "names": csv_text.suffix_duplicate_names(
            concat(lit(_LABEL_COLUMNS), "columns.name")
        ),
        "file_id": monotonically_increasing_id(),
    }
    files = materialize(files.join(layouts, SESSION_KEYS).withColumns(file_metadata))

    chunk_to_file = files.select(
        "session_id",
        explode("chunks").alias("chunk"),
        "file_id",
        _column_indexes("samples", "trial"),
    )
    timeline = timeline.attach(
        _format_label_cells(timeline, layouts), MARKER_KEYS
    ).attach(chunk_to_file, ["session_id", "chunk"])
    measures = transform("indexes", lambda index: get("measure_values", index)).cast(
        "array<string>"
    )
    cells = concat(array(col("timestamp_ms").cast("string"), "label_cells"), measures)
    sort_key = struct("timestamp_ms", "row_no", "block_pos").alias("position")
    records = build_rows(timeline).select(
        "file_id", sort_key, array_join(cells, ",", "NA").alias("line")
    )
    return write_csv_files(files, records).select(
        "session_id", "part", "file", "rows", "names", "columns"
    )


def read_saved_columns(
    files: DataFrame, root: str, stage: str = "combined"
) -> DataFrame:
    """Read a stage's files under ``root`` by header and return column statistics, so recipients can verify a copy.

    Returns one row per session and non-label column, with the ``row_count`` of the session's files, the non-null
    count as ``filled_rows``, and the ``value_sum``, which is null for attributes.
    """
    csv_files = CsvFiles(
        FileTree(files.sparkSession, root, f"*_{stage}*.csv"),
        files.select("session_id", "file"),
    )
    cells = csv_files.records().select(
        "session_id", inline(arrays_zip("names", "cells")).alias("header", "cell")
    )
    value = csv_text.normalize_cell(col("cell"))
    column_stats = cells.groupBy("session_id", "header").agg(
        count("*").alias("row_count"),
        count(value).alias("filled_rows"),
        F.sum(when(value.rlike(r"\A-?\d"), value).try_cast("double")).alias(
            "value_sum"
        ),
    )
    columns_with_header = transform(
        "columns",
        lambda column, index: column.withField(
            "header", get("names", index + len(_LABEL_COLUMNS))
        ),
    )
    saved_columns = files.where(col("part") == 1).select(
        "session_id", inline(columns_with_header)
    )
    value_sum = when(col("kind") != "log", col("value_sum")).alias("value_sum")
    return saved_columns.join(column_stats, ["session_id", "header"]).select(
        "session_id", "kind", "position", "name", "row_count", "filled_rows", value_sum
    )


def read_combined_files(
    spark: SparkSession, root: str, layout: LogLayout
) -> tuple[DataFrame, Timeline]:
    """Read a combined file or a tree of them into a ``participant`` to ``session_id`` mapping and labelled samples.

    Samples have gaze, pupil sizes and the layout's attributes, null where a file omits the column. Rows with a
    missing label are dropped. Raises ``AmbiguousParticipantError`` if a participant was saved more than once.
    """
    tree = FileTree(spark, root, _NAMES)
    export_key, stem = (
        regexp_replace("file", _NAME_END, replacement) for replacement in ("$2", "")
    )
    files = tree.files().withColumns(
        {"saving": export_key, "participant": basename(stem)}
    )
    manifest = build_manifest(
        files.drop("file").distinct(), "participant", col("saving"), "session_id"
    )

    attributes = [layout.file_schema[name] for name in layout.attributes]
    read_schema = StructType(
        [
            *_LABEL_SCHEMA,
            *attributes,
            *schema(**dict.fromkeys(gaze_and_pupil_columns(), DOUBLE)),
        ]
    )
    rows = read_by_header(
        tree,
        files.join(manifest, "saving").select("session_id", "file"),
        read_schema,
        _LABEL_COLUMNS,
    )
    rows = materialize(rows).dropna(subset=_LABEL_COLUMNS)
    timeline = Timeline.of(rows.drop(*layout.attributes), _LABEL_COLUMNS[1:])
    marker_keys = [*SESSION_KEYS, *_LABEL_COLUMNS[1:]]
    if attributes:
        marker_attributes = rows.groupBy(marker_keys).agg(
            *[F.min(name).alias(name) for name in layout.attributes]
        )
        timeline = timeline.attach(marker_attributes, marker_keys)
    return manifest.select("participant", "session_id"), timeline


def _column_indexes(*kinds: str) -> Column:
    return F.filter("columns", lambda column: column["kind"].isin(*kinds))[
        "index"
    ].alias("indexes")


def _format_label_cells(timeline: Timeline, layouts: DataFrame) -> DataFrame:
    """Quote and concatenate the cells shared by a marker's samples, once per marker rather than once per sample."""

    def get_attribute_value(index: Column) -> Column:
        return get(
            F.filter("attributes", lambda attribute: attribute["place"] == index), 0
        )["value"]

    markers = timeline.stretches.select(
        *MARKER_KEYS, "trial", "block", "attributes"
    ).distinct()
    labels = array(*[col(label).cast("string") for label in _LABEL_COLUMNS[1:]])
    cells = csv_text.join_fields(
        concat(labels, transform(_column_indexes("log"), get_attribute_value))
    )
    return join_group_stats(markers, layouts, SESSION_KEYS).select(
        *MARKER_KEYS, cells.alias("label_cells")
    )
