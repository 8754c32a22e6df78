"""Reader for the legacy study: one labelled CSV file per recording, with columns in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, when

from gazelake.functions.numbers import parse_whole_number
from gazelake.operators.columns import with_column_computed_once
from gazelake.schemas import (
    DOUBLE,
    INT,
    TEXT,
    TRACKER_EYES,
    TRACKER_MEASURES,
    gaze_and_pupil_columns,
    schema,
)
from gazelake.scratch import materialize
from gazelake.sources.csv_files import CsvFiles, typed_cell, cell_value_sql
from gazelake.sources.file_trees import (
    FileTree,
    dirname,
    escape_glob,
    basename,
    build_manifest,
)

COMBINED_FILE_NAME = "raw_combined.csv"

# Label columns of a combined file. All are required, as are the timestamp and each eye's gaze and pupil size.
_LABEL_SCHEMA = schema(
    trials_this_n=INT,
    block=TEXT,
    stimuli=TEXT,
    group=TEXT,
    key_resp_rt=DOUBLE,
    key_resp_corr=INT,
    correct_ans=TEXT,
)


class LegacyFiles:
    """Reads a single combined file, or all files with the given name under a root folder.

    A recording's ``folder`` is its file's parent directory, or the grandparent if the parent is named ``raw``. The
    folder name is the ``recording`` id and can be any string. The ``manifest`` lists both, along with the ``file``
    and a numeric ``session_id``. Raises ``AmbiguousParticipantError`` if two files map to the same id, and
    ``MissingColumnsError`` if a file lacks a column required by the legacy job. Unknown columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str = COMBINED_FILE_NAME
    ) -> None:
        tree = FileTree(spark, root, escape_glob(name))
        folder = regexp_replace(dirname("file"), r"/raw\z", "")
        listing_df = tree.files().withColumns(
            {"folder": folder, "recording": basename(folder)}
        )
        self.manifest = build_manifest(
            listing_df, "recording", col("file"), "session_id"
        )
        base_columns = ["timestamp", *_LABEL_SCHEMA.names]
        csv_files = CsvFiles(
            tree,
            self.manifest.select("session_id", "file"),
            [*base_columns, *TRACKER_MEASURES],
        )
        csv_files.require([*base_columns, *gaze_and_pupil_columns(TRACKER_EYES)])

        records = with_column_computed_once(
            csv_files.records(),
            "timestamp_ms",
            parse_whole_number(cell_value_sql("timestamp")),
        )
        reason = when(~col("fits"), "field_count").when(
            col("timestamp_ms").isNull(), "bad_timestamp"
        )
        error_cols = [
            reason.alias("reason"),
            when(reason.isNotNull(), col("record")).alias("record"),
        ]
        measure_cols = [
            expr(cell_value_sql(measure)).alias(measure) for measure in TRACKER_MEASURES
        ]
        parsed_df = records.select(
            "session_id",
            "timestamp_ms",
            *map(typed_cell, _LABEL_SCHEMA),
            *measure_cols,
            *error_cols
        )
        self._parsed = materialize(parsed_df.withColumnRenamed("group", "group_label"))

    def samples(self) -> DataFrame:
        """Return the valid records, with the columns of the ``legacy_samples`` table."""
        return self._parsed.where(col("reason").isNull()).drop("reason", "record")

    def rejected(self) -> DataFrame:
        """Return each ``record`` with a wrong field count or no valid timestamp, and its rejection ``reason``."""
        return self._parsed.dropna(subset="reason").select(
            "session_id", "reason", "record"
        )
