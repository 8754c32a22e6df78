"""Parallel reader for CSV files with differing headers and multiline cells.

Spark's CSV reader matches columns across files by position, and reads each file in a single task in multiline mode.
This reader divides every file into splits of lines instead. A first pass finds each header and detects the files in
which a line ends inside quotes. Only those files have their lines numbered and reassembled into records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    left,
    length,
    lit,
    min_by,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from gazelake.functions import csv_text
from gazelake.functions.numbers import parse_flag, parse_number, parse_whole_number
from gazelake.operators.columns import MissingColumnsError, with_column_computed_once
from gazelake.operators.groups import first_row_per_group, join_group_stats, join_salted
from gazelake.operators.sequences import (
    ROW_CHUNK_BITS,
    forward_fill,
    with_nearest_values,
    with_running_count,
    with_chunk,
)
from gazelake.schemas import BOOLEAN, DOUBLE, TEXT
from gazelake.scratch import materialize
from gazelake.sources.file_trees import SPLIT_KEY, FileTree, with_line_numbers

# A record with more lines than this is assumed to have an unclosed quote and raises an error.
MAX_RECORD_LINES = 100_000


def with_header_columns(
    files: DataFrame, header: Column, column_names: Sequence[str]
) -> DataFrame:
    """Add a header's ``raw_names``, unique snake_case ``names``, and the indexes of ``column_names`` as ``places``."""
    files = with_column_computed_once(
        files, "raw_names", transform(csv_text.split_fields(header), csv_text.unpadded)
    )
    files = with_column_computed_once(
        files, "names", transform("raw_names", csv_text.snake_case)
    )
    files = with_column_computed_once(
        files, "names", csv_text.suffix_duplicate_names(col("names"))
    )
    indexes = [
        expr(f"int(array_position(names, '{name}') - 1) AS `{name}`")
        for name in column_names
    ]
    return files.withColumns(
        {"width": array_size("names")}
        | ({"places": struct(*indexes)} if indexes else {})
    )


def cell_value_sql(name: str) -> str:
    """Return SQL for a record's cell in a requested column, which is null if the file lacks that column."""
    return f"get(cells, places.`{name}`)"


def typed_cell(field: StructField) -> Column:
    """Parse a requested column's cell as text, boolean or number; null if missing, empty, ``NA`` or invalid."""
    cell = cell_value_sql(field.name)
    if field.dataType == TEXT:
        value = csv_text.normalize_cell(expr(cell))
    elif field.dataType == BOOLEAN:
        value = coalesce(parse_flag(cell), expr(cell).try_cast(BOOLEAN))
    else:
        value = (parse_number if field.dataType == DOUBLE else parse_whole_number)(
            cell
        ).try_cast(field.dataType)
    return value.alias(field.name)


def read_by_header(
    tree: FileTree, files: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Read ``files`` into one DataFrame with their metadata columns and the schema's, parsed by :func:`typed_cell`.

    A file may have its columns in any order, omit those that are not ``required``, and have extra ones. A record
    whose field count differs from its header's raises an error.
    """
    csv_files = CsvFiles(tree, files, schema.names)
    csv_files.require(required)
    field_count_error = raise_error(
        format_string("a record does not fit the header of %s: %s", "file", "record")
    )
    valid_records = csv_files.records().where(
        when(col("fits"), True).otherwise(field_count_error)
    )
    return valid_records.select(*files.drop("file").columns, *map(typed_cell, schema))


class CsvFiles:
    """Reader for the files of a tree listed in a DataFrame's ``file`` column. Other columns propagate to the records.

    The first record of a file is its header. Records end with LF or CRLF. Empty lines are skipped, as are repeated
    headers, which occur in concatenated files.
    """

    def __init__(
        self, tree: FileTree, files: DataFrame, column_names: Sequence[str] = ()
    ) -> None:
        lines = tree.lines(line_end="\n")
        line_records = _lines_to_records(lines)
        splits = materialize(
            _summarize_splits(line_records).join(files, "file", "left_semi")
        )
        single_line_splits = splits.where("NOT is_tangled")
        multiline_splits = splits.where("is_tangled").select(SPLIT_KEY)
        merged_records = (
            None
            if multiline_splits.isEmpty()
            else materialize(_merge_multiline_records(lines, multiline_splits))
        )

        first_records = single_line_splits.groupBy("file").agg(
            min_by("first_record", "split").alias("header")
        )
        if merged_records is not None:
            first_records = first_records.union(
                first_row_per_group(merged_records, ["file"], ["line_no"]).select(
                    "file", "record"
                )
            )
        header = csv_text.strip_bom(col("header"))
        self.headers = materialize(
            with_header_columns(
                files.join(first_records, "file", "left"), header, column_names
            ).drop("raw_names")
        )

        split_headers = materialize(
            single_line_splits.select(SPLIT_KEY).join(self.headers, "file")
        )
        records = join_group_stats(line_records, split_headers, SPLIT_KEY).drop(
            "split", "serial"
        )
        if merged_records is not None:
            records = records.unionByName(
                join_salted(merged_records, self.headers, ["file"], ["line_no"]).drop(
                    "line_no"
                )
            )
        records = records.where(col("record") != col("header"))
        self._records = with_column_computed_once(
            records, "cells", csv_text.split_fields(col("record"))
        )

    def require(self, names: Sequence[str]) -> None:
        """Raise ``MissingColumnsError`` for the first file whose header lacks any of the names."""
        missing = array_except(lit(list(names)), coalesce("names", array())).alias(
            "missing"
        )
        if (
            invalid_header := self.headers.select("file", missing)
            .where(size("missing") > 0)
            .orderBy("file")
            .first()
        ):
            raise MissingColumnsError(
                f"required columns are missing from {invalid_header.file}: {', '.join(invalid_header.missing)}"
            )

    def records(self) -> DataFrame:
        """Return each ``record`` with its ``cells``, its ``headers`` row, and whether their field counts match (``fits``)."""
        return self._records.withColumn("fits", array_size("cells") == col("width"))


def _lines_to_records(lines: DataFrame) -> DataFrame:
    """Return each non-empty ``line_text`` as ``record``, stripping the trailing CR of a CRLF."""
    text = col("line_text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return (
        lines.where(~text.isin("", "\r")).withColumn("record", record).drop("line_text")
    )


def _summarize_splits(records: DataFrame) -> DataFrame:
    """Return each split's ``first_record`` and whether any line of its file ends inside quotes (``is_tangled``)."""
    is_multiline = bool_or(csv_text.has_unclosed_quote(col("record"))).alias(
        "is_tangled"
    )
    splits = records.groupBy(SPLIT_KEY).agg(
        min_by("record", "serial").alias("first_record"), is_multiline
    )
    return splits.withColumn(
        "is_tangled", bool_or("is_tangled").over(Window.partitionBy("file"))
    )


def _merge_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Reassemble the lines of multiline files into rows of ``file``, starting ``line_no`` and ``record``.

    Whether a line starts inside quotes depends on all preceding lines. However, each line either preserves the quote
    state, toggles it, or resets it to a fixed value. The current state is therefore the value at the latest reset,
    flipped once for each toggle since. Both are running aggregates, computed in chunks.
    """
    text = col("line_text")
    partition_keys = ["path"]
    order_by = ["line_no"]
    files = splits.select("file", col("file").alias("path")).distinct()
    lines = with_line_numbers(
        join_group_stats(lines, splits, SPLIT_KEY, "left_semi"), files
    )
    lines = with_chunk(lines, "line_no", ROW_CHUNK_BITS).withColumns(
        {
            "opens": csv_text.has_unclosed_quote(text),
            "stays_open": csv_text.has_unclosed_quote(concat(lit('"'), text)),
        }
    )
    opens = col("opens")
    stays_open = col("stays_open")
    toggles_before = col("preceding")
    lines = with_running_count(
        materialize(lines), partition_keys, order_by, (opens & ~stays_open).cast("int")
    )
    reset_state = when(opens == stays_open, opens.cast("int") + toggles_before)
    lines = with_nearest_values(
        lines, partition_keys, order_by, earlier={"settled": reset_state}
    )
    starts_record = (coalesce("settled", lit(0)) + toggles_before) % 2 == 0
    lines = lines.select(
        *partition_keys,
        "chunk",
        *order_by,
        text,
        when(starts_record, col("line_no")).alias("start"),
    )
    lines = forward_fill(materialize(lines), partition_keys, order_by, ["start"])

    error_message = format_string(
        "the quote that opens in line %d of %s is not closed", "start", "path"
    )
    start = when(col("line_no") - col("start") < MAX_RECORD_LINES, col("start"))
    grouped = lines.groupBy(
        col("path").alias("file"),
        start.otherwise(raise_error(error_message)).alias("line_no"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", text)))["line_text"]
    return _lines_to_records(
        grouped.agg(array_join(sorted_lines, "\n").alias("line_text"))
    )
