"""Extract trial rows and block start markers from the trial log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gazelake.functions.numbers import finite_or_null
from gazelake.operators.columns import require_columns, stack
from gazelake.settings import LogLayout


def log_rows(trial_log: DataFrame, layout: LogLayout = LogLayout()) -> DataFrame:
    """Return deduplicated log rows with ``trial`` (null outside the trial loop), markers and attributes."""
    keys = ["session_id", "row_no"]
    require_columns(
        trial_log,
        [*keys, layout.trial, *layout.markers, *layout.attributes],
        "the trial log",
    )
    dtypes = dict(trial_log.dtypes)
    attribute_cols = [
        (
            finite_or_null(f"`{name}`").alias(name)
            if dtypes[name] in ("double", "float")
            else name
        )
        for name in layout.attributes
    ]
    return trial_log.select(
        *keys, col(layout.trial).alias("trial"), *layout.markers, *attribute_cols
    ).distinct()


def trial_rows(trial_log: DataFrame, layout: LogLayout = LogLayout()) -> DataFrame:
    """Return the log rows within the trial loop."""
    return log_rows(trial_log, layout).where(col("trial").isNotNull())


def unpivot_markers(df: DataFrame, layout: LogLayout = LogLayout()) -> DataFrame:
    """Unpivot to one row per log row and block, keeping null markers. ``block_pos`` is the order in the layout."""
    columns_by_block = {
        block: {"block_pos": lit(position), "marker_ms": col(marker)}
        for position, (block, marker) in enumerate(
            zip(layout.blocks, layout.markers), start=1
        )
    }
    return df.select("*", stack("block", columns_by_block)).select(
        "session_id",
        "row_no",
        "block",
        "block_pos",
        "trial",
        "marker_ms",
        *layout.attributes,
    )


def trial_markers(trial_log: DataFrame, layout: LogLayout = LogLayout()) -> DataFrame:
    """Return the start marker of each block in each logged trial, with that trial's attributes."""
    return unpivot_markers(trial_rows(trial_log, layout), layout)
