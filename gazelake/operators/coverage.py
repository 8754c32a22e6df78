"""Completeness checks that compare each block's sample count with the count expected from the trial log.

The tracking tables derive a session's blocks from its samples, and their percentages from the rows that exist. A
block therefore looks complete there even if half its rows were never written, or if it overran because the next
marker was lost, and a block type whose markers were all lost does not appear at all. This module derives the
expected blocks from the log instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, try_subtract, try_sum, when

from gazelake.functions.numbers import percent, integer_divide
from gazelake.operators.alignment import is_kept_block
from gazelake.operators.groups import join_group_stats
from gazelake.operators.recording_audits import sample_periods
from gazelake.operators.sequences import (
    EVENT_CHUNK_BITS,
    with_nearest_values,
    with_chunk,
)
from gazelake.operators.tracking import is_expected_block
from gazelake.schemas import SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize

# The fraction by which a complete block's sample count may differ from the expected count.
TOLERANCE = 0.05

_BLOCK_KEYS = [*TRIAL_KEYS, "block"]
_MARKER_ORDER = ["marker_ms", "row_no", "block_pos"]


def logged_blocks(markers: DataFrame) -> DataFrame:
    """Return each logged trial's expected blocks, with the count of timestamped ``markers`` and the ``logged_ms``.

    A block lasts until the session's next marker, and durations are summed if a trial was logged twice. The duration
    is null for a block without a timestamp, for the last block of a session, and on 64-bit overflow.
    """
    markers = materialize(
        with_chunk(
            markers.select(*_BLOCK_KEYS, *_MARKER_ORDER), "marker_ms", EVENT_CHUNK_BITS
        )
    )
    start_ms = col("marker_ms")
    timestamped = with_nearest_values(
        markers.where(start_ms.isNotNull()),
        SESSION_KEYS,
        _MARKER_ORDER,
        later={"end_ms": start_ms},
    )
    duration = try_subtract("end_ms", start_ms)
    total_duration = when(count(duration) == count(start_ms), try_sum(duration))
    return (
        timestamped.unionByName(
            markers.where(start_ms.isNull()), allowMissingColumns=True
        )
        .where(is_expected_block() & is_kept_block())
        .groupBy(_BLOCK_KEYS)
        .agg(count(start_ms).alias("markers"), total_duration.alias("logged_ms"))
    )


def block_coverage(
    markers: DataFrame,
    clock: DataFrame,
    block_counts: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare :func:`logged_blocks` with ``block_counts``, each block's total (``n``) and ``tracked`` row counts.

    The ``expected`` sample count is the logged duration divided by the session's sample period, which is derived
    from its ``clock`` buckets. Both percentages are relative to that count. The ``status`` is the first that applies:
    ``unmarked`` if the block has no timestamp in the log, ``absent`` if it has no rows, ``unmeasured`` if its
    duration or the period is unknown, ``short`` or ``overrun`` if its row count is off by more than one row plus
    the ``tolerance``, and otherwise ``complete``.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"the tolerance is a share from 0 to below 1, not {tolerance}")
    n, expected = col("n"), col("expected")
    max_difference = 1 + expected * tolerance
    status = (
        when(col("markers") == 0, "unmarked")
        .when(n == 0, "absent")
        .when(expected.isNull(), "unmeasured")
        .when(expected - n > max_difference, "short")
        .when(n - expected > max_difference, "overrun")
        .otherwise("complete")
    )
    blocks_with_counts = (
        logged_blocks(markers)
        .join(block_counts, _BLOCK_KEYS, "left")
        .fillna(0, ["n", "tracked"])
    )
    return (
        join_group_stats(
            blocks_with_counts, sample_periods(clock), SESSION_KEYS, "left"
        )
        .withColumn("expected", integer_divide(col("logged_ms"), col("period_ms")))
        .select(
            *[*_BLOCK_KEYS, "logged_ms", "period_ms", "expected", "n", "tracked"],
            percent(n, expected).alias("recorded_pct"),
            percent(col("tracked"), expected).alias("tracked_pct"),
            status.alias("status"),
        )
    )
