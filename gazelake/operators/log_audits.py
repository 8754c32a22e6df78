"""Data quality checks for trial logs and their effect on sample labeling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from gazelake.functions.ticks import first_tick, ticks_from
from gazelake.operators.alignment import clock_events
from gazelake.operators.groups import join_group_stats, top_n_per_group
from gazelake.operators.markers import (
    log_rows,
    trial_markers,
    trial_rows,
    unpivot_markers,
)
from gazelake.operators.sequences import (
    EVENT_CHUNK_BITS,
    ROW_CHUNK_BITS,
    with_nearest_values,
    with_running_count,
    with_chunk,
)
from gazelake.operators.timeline import Timeline, clock_buckets
from gazelake.schemas import SESSION_KEYS, TRIAL_KEYS
from gazelake.settings import LogLayout

_LOGGED_ORDER = ["row_no", "block_pos"]


def audit_marker_order(
    trial_log: DataFrame, layout: LogLayout = LogLayout()
) -> DataFrame:
    """Count, per session, the markers that are earlier than the previously logged one. Null markers are skipped."""
    df = log_rows(trial_log, layout).select(
        "session_id", "row_no", array(*layout.markers).alias("times")
    )
    return audit_marker_array_order(df, SESSION_KEYS)


def audit_marker_array_order(df: DataFrame, log_keys: Sequence[str]) -> DataFrame:
    """Run :func:`audit_marker_order` on logs of any layout, given one row per ``row_no`` and a ``times`` marker array.

    Rows with no markers at all are excluded from every count, including ``null_markers``.
    """
    logged_times = col("logged")
    marker = col("marker_ms")
    df = df.withColumn("logged", array_compact("times"))
    df = with_chunk(
        df.withColumn("marker_ms", try_element_at(logged_times, lit(-1))),
        "row_no",
        ROW_CHUNK_BITS,
    )
    df = with_nearest_values(df, log_keys, ["row_no"], earlier={"previous_ms": marker})
    out_of_order = F.filter(
        logged_times,
        lambda time, index: time
        < coalesce(get(logged_times, index - 1), "previous_ms"),
    )
    null_count = when(marker.isNotNull(), size("times") - size(logged_times)).otherwise(
        0
    )
    return (
        df.groupBy(*log_keys)
        .agg(
            F.sum(size(logged_times)).alias("markers"),
            F.sum(null_count).alias("null_markers"),
            F.sum(size(out_of_order)).alias("decreases"),
        )
        .withColumn("in_order", col("decreases") == 0)
    )


def sorted_marker_times(
    trial_log: DataFrame, layout: LogLayout = LogLayout()
) -> DataFrame:
    """Compare each session's markers in logged order with the timestamps at the same positions in sorted order."""
    markers = unpivot_markers(log_rows(trial_log, layout), layout).where(
        col("marker_ms").isNotNull()
    )
    position = (col("preceding") + 1).alias("position")
    ranked_by_log_order = with_running_count(
        with_chunk(markers, "row_no", ROW_CHUNK_BITS), SESSION_KEYS, _LOGGED_ORDER
    )
    ranked_by_time = with_running_count(
        with_chunk(markers, "marker_ms", EVENT_CHUNK_BITS), SESSION_KEYS, ["marker_ms"]
    )
    return (
        ranked_by_log_order.select(
            "session_id", position, "row_no", "block", "marker_ms"
        )
        .join(
            ranked_by_time.select(
                "session_id", position, col("marker_ms").alias("sorted_ms")
            ),
            ["session_id", "position"],
        )
        .withColumn("in_place", col("marker_ms") == col("sorted_ms"))
    )


def audit_marker_matches(
    samples: DataFrame, trial_log: DataFrame, layout: LogLayout = LogLayout()
) -> DataFrame:
    """Report whether each marker exactly matches a sample timestamp, and the delay until the next sample."""
    marker = col("marker_ms")
    markers = trial_markers(trial_log, layout)
    marker_counts = (
        markers.where(marker.isNotNull())
        .groupBy("session_id", "marker_ms")
        .agg(count("*").alias("sharing"))
    )
    # If an event has no further sample in its own bucket, backfill from the next event that has one.
    next_tick_in_bucket = first_tick(ticks_from(col("clock.ticks"), col("from_ms")))
    events = clock_events(clock_buckets(samples), marker_counts).withColumn(
        "next_ms", next_tick_in_bucket
    )
    delays = (
        with_nearest_values(
            events, SESSION_KEYS, ["from_ms"], later={"later_ms": col("next_ms")}
        )
        .where(marker.isNotNull())
        .select(
            "session_id",
            marker,
            "sharing",
            (coalesce("next_ms", "later_ms") - marker).alias("wait_ms"),
        )
    )
    status = (
        when(marker.isNull(), "unlogged")
        .when(~col("wait_ms").eqNullSafe(0), "lost")
        .when(col("sharing") > 1, "tied")
        .otherwise("matched")
    )
    return join_group_stats(
        markers, delays, ["session_id", "marker_ms"], "left"
    ).select(
        "session_id",
        "row_no",
        "block",
        "trial",
        "marker_ms",
        status.alias("status"),
        "wait_ms",
    )


def audit_inherited_attributes(
    timeline: Timeline, trial_log: DataFrame, layout: LogLayout = LogLayout()
) -> DataFrame:
    """Count, per log row and attribute, the samples that inherited a value where the log row itself is null."""
    logged_attributes = trial_rows(trial_log, layout).select(
        "session_id", "row_no", struct(*layout.attributes).alias("own")
    )
    inherited_names = [
        when(col("own")[name].isNull() & col(name).isNotNull(), name)
        for name in layout.attributes
    ]
    return (
        join_group_stats(
            timeline.stretches, logged_attributes, ["session_id", "row_no"]
        )
        .withColumn("attribute", explode(array_compact(array(*inherited_names))))
        .groupBy("session_id", "row_no", "attribute", "trial")
        .agg(F.sum("samples").alias("samples"))
    )


def find_log_problems(
    trial_log: DataFrame, pictures: DataFrame, layout: LogLayout = LogLayout()
) -> DataFrame:
    """Validate each log row's trial number, markers and picture, returning one row per failed check."""
    df = trial_rows(trial_log, layout)
    trials = df.groupBy(TRIAL_KEYS).agg(F.min("row_no").alias("first_row_no"))
    next_trials = trials.select(
        "session_id",
        (col("trial").cast("long") + 1).alias("trial"),
        lit(True).alias("follows"),
    )
    df = join_group_stats(
        join_group_stats(df, trials, TRIAL_KEYS), next_trials, TRIAL_KEYS, "left"
    )
    df = df.join(
        pictures.select("stimuli", lit(True).alias("is_known")), "stimuli", "left"
    )

    logged_times = array_compact(array(*layout.markers))
    problem_conditions = {
        "repeated_trial": col("row_no") > col("first_row_no"),
        "skipped_trial": (col("trial") > 0) & col("follows").isNull(),
        "missing_marker": size(logged_times) < len(layout.markers),
        "backward_marker": logged_times != sort_array(logged_times),
        "unknown_picture": col("is_known").isNull(),
    }
    problems = array_compact(
        array(
            *[
                when(condition, problem)
                for problem, condition in problem_conditions.items()
            ]
        )
    )
    return df.select(
        "session_id", "row_no", explode(problems).alias("problem"), "trial"
    )


def find_attribute_conflicts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Find attributes that change within a trial and the time of each one's first change. Null counts as a value."""
    group_keys = [*TRIAL_KEYS, "attribute"]
    distinct_values = (
        df.groupBy(*TRIAL_KEYS, *attributes)
        .agg(F.min("timestamp_ms").alias("first_ms"))
        .unpivot(
            [*TRIAL_KEYS, "first_ms"],
            [col(name).cast("string") for name in attributes],
            "attribute",
            "value",
        )
        .groupBy(*group_keys, "value")
        .agg(F.min("first_ms").alias("first_change_ms"))
    )
    first_changes = top_n_per_group(
        distinct_values, group_keys, ["first_change_ms"], 2
    ).where(col("place") == 2)
    distinct_counts = distinct_values.groupBy(group_keys).agg(
        count("first_change_ms").alias("distinct_values")
    )
    return distinct_counts.join(
        first_changes.select(*group_keys, "first_change_ms"), group_keys
    )
