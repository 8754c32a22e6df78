"""Parse delivered CSV text into declared schemas, using each file's own header.

A delivery is one upload of a session's two files. ``deliveries`` holds the trial log as a single value, and ``lines``
holds the sample file as one row per line, so a sample file of any size is parsed in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    shiftright,
    struct,
    transform,
    when,
    zip_with,
)

from gazelake.functions import csv_text
from gazelake.functions.numbers import (
    parse_number_sql,
    parse_flag,
    parse_number,
    parse_whole_number,
    parse_whole_number_sql,
)
from gazelake.operators.columns import with_column_computed_once, require_columns
from gazelake.operators.groups import first_row_per_group, join_group_stats
from gazelake.operators.sequences import ROW_CHUNK_BITS, SAMPLE_CHUNK_BITS, with_chunk
from gazelake.schemas import METADATA_COLUMNS, SESSION_KEYS, TRACKER_MEASURES, is_flag
from gazelake.scratch import materialize
from gazelake.settings import ANSWER_NAME_PARTS, MARKER_PREFIX, LogLayout
from gazelake.sources.csv_files import typed_cell, cell_value_sql, with_header_columns

_LINE_KEY = ["delivery_id", "line_no"]
_HEADER_FIELD_KEY = ["delivery_id", "kind", "position"]


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each session, breaking ties by highest id."""
    return first_row_per_group(
        deliveries, SESSION_KEYS, [desc("delivered_at"), desc("delivery_id")]
    )


def _explode_header_fields(files: DataFrame, kind: str) -> DataFrame:
    return files.select(
        "delivery_id", "names", posexplode("raw_names").alias("index", "raw_name")
    ).select(
        "delivery_id",
        lit(kind).alias("kind"),
        (col("index") + 1).alias("position"),
        "raw_name",
        get("names", "index").alias("clean_name"),
    )


def non_empty_cell_mask() -> Column:
    """Return a mask of non-empty cells as ``filled``, for :meth:`SampleFiles.classified`. A lone dot is non-empty."""
    return transform(
        "cells", lambda cell: csv_text.normalize_cell(cell).isNotNull()
    ).alias("filled")


class SampleFiles:
    """Parser for the tracker's sample files. Every data line is either accepted or rejected."""

    def __init__(self, deliveries: DataFrame, lines: DataFrame) -> None:
        require_columns(deliveries, ["delivery_id", "session_id"], "the deliveries")
        require_columns(lines, [*_LINE_KEY, "line_text"], "the delivered lines")
        self._data_lines = lines.where(col("line_no") != 1).select(
            *_LINE_KEY, "line_text"
        )
        first_lines = (
            lines.where(col("line_no") == 1)
            .select("delivery_id", "line_text")
            .distinct()
        )
        files = deliveries.select("delivery_id", "session_id").join(
            first_lines, "delivery_id", "left"
        )
        header = nullif(csv_text.strip_bom(col("line_text")), lit(""))
        files = with_header_columns(
            files, header, ["timestamp", *TRACKER_MEASURES]
        ).drop("line_text")
        self._files = materialize(
            files.withColumn("own_measures", _custom_measure_columns())
        )

    def headers(self) -> DataFrame:
        return _explode_header_fields(self._files, "samples")

    def own_columns(self) -> DataFrame:
        """Return each header's measure columns, with their ``name`` and their ``index`` in :func:`measure_values`."""
        measures = self._files.select(
            "delivery_id", posexplode("own_measures").alias("index", "own")
        )
        return _select_custom_columns(measures, "samples")

    def classified(self, *value_columns: Column) -> DataFrame:
        """Deduplicate and validate the data lines, evaluating ``value_columns`` on their ``cells``. Rejected lines
        have the first applicable ``reason`` and their ``line_text``.

        Lines are shuffled twice, never by file alone. They are first partitioned by line number chunk to be
        deduplicated, joined to their header and parsed, then by timestamp minute to detect duplicate timestamps.
        A stuck clock sends only one line per chunk to that minute's partition, which limits skew.
        """
        chunk_keys = ["delivery_id", "chunk"]
        timestamp = col("timestamp_ms")
        reason = col("reason")
        lines = with_chunk(self._data_lines, "line_no", ROW_CHUNK_BITS)
        headers = join_group_stats(
            lines.select(chunk_keys).distinct(), self._files, ["delivery_id"]
        )
        lines = (
            lines.repartition(*chunk_keys).distinct().join(headers, chunk_keys, "left")
        )
        parsed = _with_rejection_reason(lines).select(
            *chunk_keys,
            timestamp,
            "session_id",
            "line_no",
            *value_columns,
            reason,
            "line_text",
        )
        time_chunk = when(
            reason.isNull(), shiftright(timestamp, SAMPLE_CHUNK_BITS)
        ).otherwise(col("chunk"))
        validated = _reject_duplicate_timestamps(
            _reject_duplicate_timestamps(parsed).withColumn("chunk", time_chunk)
        ).drop("chunk")
        return validated.withColumn(
            "line_text", when(reason.isNotNull(), col("line_text"))
        )


def standard_measures() -> list[Column]:
    """Return the standard tracker measures for :meth:`SampleFiles.classified`; null if absent, lost or invalid."""

    def parse_measure(name: str) -> Column:
        cell = cell_value_sql(name)
        return (
            parse_flag(cell).cast("int") if is_flag(name) else parse_number(cell)
        ).alias(name)

    return [parse_measure(name) for name in TRACKER_MEASURES]


def measure_values() -> Column:
    """Return the values of all measures in a line's header for :meth:`SampleFiles.classified`, with flags as 0 or 1."""
    numbers_sql = (
        f"transform(own_measures, own -> {parse_number_sql('get(cells, own.place)')})"
    )
    value_sql = "if(own.is_flag, double(number != 0), number)"
    return expr(
        f"zip_with(own_measures, {numbers_sql}, (own, number) -> {value_sql})"
    ).alias("measure_values")


def all_measures() -> Column:
    """Return the non-null :func:`measure_values` as ``name``/``value`` structs for :meth:`SampleFiles.classified`."""
    named_values = zip_with(
        "own_measures",
        measure_values(),
        lambda measure, value: struct(
            measure["name"].alias("name"), value.alias("value")
        ),
    )
    return F.filter(named_values, lambda measure: measure["value"].isNotNull()).alias(
        "measures"
    )


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.where(col("reason").isNull()).drop("reason", "line_text")


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(col("reason").isNotNull()).select(
        *_LINE_KEY, "reason", "line_text"
    )


def _with_rejection_reason(lines: DataFrame) -> DataFrame:
    lines = with_column_computed_once(
        lines, "cells", csv_text.split_fields(col("line_text"))
    )
    reason = (
        when(col("session_id").isNull(), "unknown_delivery")
        .when(col("width").isNull(), "no_header")
        .when(~col("line_text").rlike(r"[^, \t]"), "empty")
        .when(array_size("cells") != col("width"), "field_count")
        .when(col("timestamp_ms").isNull(), "bad_timestamp")
    )
    lines = with_column_computed_once(
        lines, "timestamp_ms", parse_whole_number(cell_value_sql("timestamp"))
    )
    return lines.withColumn("reason", reason)


def _reject_duplicate_timestamps(lines: DataFrame) -> DataFrame:
    """Reject valid lines that repeat the timestamp of an earlier valid line in the same chunk."""
    valid_timestamp = when(col("reason").isNull(), col("timestamp_ms"))
    is_duplicate = valid_timestamp == lag(valid_timestamp).over(
        Window.partitionBy("delivery_id", "chunk").orderBy(valid_timestamp, "line_no")
    )
    return lines.withColumn(
        "reason", when(is_duplicate, "repeated_timestamp").otherwise(col("reason"))
    )


def _filter_header_columns(predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the ``name`` and index (``place``) of the header columns that satisfy ``predicate(name, index)``."""
    columns = transform(
        "names", lambda name, index: struct(name.alias("name"), index.alias("place"))
    )
    return F.filter(columns, lambda column: predicate(column["name"], column["place"]))


def _marker_columns() -> Column:
    return _filter_header_columns(lambda name, _: name.startswith(MARKER_PREFIX))


def _select_custom_columns(columns: DataFrame, kind: str) -> DataFrame:
    position = (col("own.place") + 1).alias("position")
    return columns.select(
        "delivery_id", lit(kind).alias("kind"), position, "own.name", "index"
    )


def _custom_measure_columns() -> Column:
    def describe_measure(column: Column) -> Column:
        name = regexp_replace(column["name"], "^(.*?)average", "$1comb")
        return column.withField("name", name).withField(
            "is_flag", name.rlike("in_blink|in_saccade")
        )

    excluded_names = ("timestamp", "recording_session_label", *METADATA_COLUMNS)
    return transform(
        _filter_header_columns(
            lambda name, _: ~name.isin(*excluded_names) & ~name.startswith("ip")
        ),
        describe_measure,
    )


class LogFiles:
    """Parser for the experiment's trial logs. Records are numbered before any are filtered out."""

    def __init__(self, deliveries: DataFrame, layout: LogLayout = LogLayout()) -> None:
        require_columns(
            deliveries, ["delivery_id", "session_id", "log_csv"], "the deliveries"
        )
        self._schema = layout.file_schema
        self._trial = layout.trial
        files = with_column_computed_once(
            deliveries, "records", csv_text.split_records(col("log_csv"))
        )
        self._files = with_header_columns(files, get("records", 0), self._schema.names)
        records = self._files.select(
            "*", posexplode("records").alias("row_no", "record")
        ).where(col("row_no") > 0)
        records = records.withColumn("row_no", col("row_no").cast("long"))
        # Each log arrives as a single value, so repartition to parse the records of long logs in parallel.
        records = with_chunk(records, "row_no", ROW_CHUNK_BITS).repartition(
            "delivery_id", "chunk"
        )
        self._records = with_column_computed_once(
            records, "cells", csv_text.split_fields(col("record"))
        )

    def headers(self) -> DataFrame:
        return _explode_header_fields(self._files, "log")

    def trial_log(self) -> DataFrame:
        """Return the non-empty records that match their header's field count, as typed log rows."""
        return self._accepted().select(
            "delivery_id", "row_no", "session_id", *map(typed_cell, self._schema)
        )

    def own_markers(self) -> DataFrame:
        """Return each trial's markers, inferred from its log's header. ``block_pos`` is the 1-based header position."""
        return (
            self._trials()
            .select(
                "delivery_id", "row_no", "trial", "cells", inline(_marker_columns())
            )
            .select(
                *["delivery_id", "row_no", "trial"],
                regexp_replace("name", f"^{MARKER_PREFIX}(?:(.*?)time)?", "$1").alias(
                    "block"
                ),
                (col("place") + 1).alias("block_pos"),
                parse_whole_number("get(cells, place)").alias("marker_ms"),
            )
        )

    def marker_columns(self) -> DataFrame:
        """Return the marker column names in each delivery's header."""
        names = coalesce(_marker_columns()["name"], array()).alias("marker_columns")
        return self._files.select("delivery_id", "session_id", names)

    def marker_times(self) -> DataFrame:
        """Return the marker ``times`` of each record, including records outside the trial loop."""
        cells = self._accepted().withColumn(
            "cells",
            transform(_marker_columns(), lambda marker: get("cells", marker["place"])),
        )
        times = expr(f"transform(cells, cell -> {parse_whole_number_sql('cell')})")
        return with_column_computed_once(cells, "times", times).select(
            "delivery_id", "row_no", "times"
        )

    def own_attributes(self) -> DataFrame:
        """Return each trial's attributes, inferred from its log's header, as ``place``, ``name`` and text ``value``."""
        cells = self._trials().select(
            "delivery_id", "row_no", "cells", inline(self._attribute_columns())
        )
        return cells.withColumn(
            "value", csv_text.normalize_cell(get("cells", "place"))
        ).drop("cells")

    def own_columns(self) -> DataFrame:
        """Return each header's attribute columns, with their ``name`` and their ``index`` in the header."""
        attributes = self._files.select(
            "delivery_id", explode(self._attribute_columns()).alias("own")
        )
        return _select_custom_columns(
            attributes.withColumn("index", col("own.place")), "log"
        )

    def _attribute_columns(self) -> Column:
        """Detect the attribute columns in each row's header, using the same rule as :meth:`LogLayout.detect`."""
        stimuli_index = col("places.stimuli")
        trial_index = col("places")[self._trial]

        def is_attribute(name: Column, index: Column) -> Column:
            is_condition = (stimuli_index >= 0) & index.between(
                least(stimuli_index, trial_index), greatest(stimuli_index, trial_index)
            )
            is_candidate = is_condition | name.rlike("|".join(ANSWER_NAME_PARTS))
            return (
                is_candidate & ~name.startswith(MARKER_PREFIX) & (index != trial_index)
            )

        return _filter_header_columns(is_attribute)

    def _trials(self) -> DataFrame:
        return (
            self._accepted()
            .withColumn("trial", typed_cell(self._schema[self._trial]))
            .dropna(subset="trial")
        )

    def rejected(self) -> DataFrame:
        """Return the records with more or fewer fields than their header."""
        malformed_records = self._records.where(array_size("cells") != col("width"))
        return malformed_records.select(
            "delivery_id", "row_no", lit("field_count").alias("reason"), "record"
        )

    def filled_patterns(self) -> DataFrame:
        """Return the mask of non-empty cells for each record in the trial loop."""
        return self._trials().select(
            "delivery_id", lit("log").alias("kind"), non_empty_cell_mask()
        )

    def _accepted(self) -> DataFrame:
        return self._records.where(
            (array_size("cells") == col("width"))
            & array_contains(non_empty_cell_mask(), True)
        )


def get_header_fields(samples: SampleFiles, logs: LogFiles) -> DataFrame:
    """Return every header field with its normalised column name."""
    return samples.headers().unionByName(logs.headers())


def get_non_empty_columns(
    samples: SampleFiles, logs: LogFiles, classified: DataFrame | None = None
) -> DataFrame:
    """Return each file's attribute and measure columns, excluding those :func:`profile_columns` reports as empty."""
    non_empty_columns = profile_columns(samples, logs, classified).where(
        ~col("is_empty")
    )
    return (
        samples.own_columns()
        .union(logs.own_columns())
        .join(non_empty_columns, _HEADER_FIELD_KEY, "left_semi")
    )


def profile_columns(
    samples: SampleFiles, logs: LogFiles, classified: DataFrame | None = None
) -> DataFrame:
    """Count the valid records that have a value, per file and column. Lines are pre-aggregated by cell mask.

    Sample lines are parsed here unless ``classified`` provides them with their :func:`non_empty_cell_mask`.
    """
    lines = accepted_lines(
        samples.classified(non_empty_cell_mask()) if classified is None else classified
    )
    column_counts = (
        lines.select("delivery_id", lit("samples").alias("kind"), "filled")
        .unionByName(logs.filled_patterns())
        .groupBy("delivery_id", "kind", "filled")
        .count()
        .select("*", posexplode("filled").alias("index", "is_filled"))
        .groupBy("delivery_id", "kind", (col("index") + 1).alias("position"))
        .agg(
            F.sum("count").alias("records"),
            F.sum(col("count") * col("is_filled").cast("int")).alias("filled_cells"),
        )
    )
    return (
        get_header_fields(samples, logs)
        .drop("raw_name")
        .join(column_counts, _HEADER_FIELD_KEY, "left")
        .fillna(0, ["records", "filled_cells"])
        .withColumn("is_empty", col("filled_cells") == 0)
    )
