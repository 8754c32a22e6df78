"""Summary statistics of sample columns per trial and block."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelake.operators.distributions import summarize_columns
from gazelake.operators.timeline import Timeline
from gazelake.schemas import TRIAL_KEYS


def summarize_blocks(
    timeline: Timeline,
    column_pattern: str = "pupil_size$",
    statistics: Sequence[str] = ("mean", "median", "min", "max", "sd"),
    template: str = "block_{stat}_{column}",
) -> DataFrame:
    """Return one row per trial and block with its sample count, time range and the requested statistics.

    ``column_pattern`` is a regular expression that is searched for in the sample column names. ``statistics``
    also accepts ``n`` and ``nulls``. Medians are exact regardless of block size.
    """
    samples = timeline.rows()
    columns = [name for name in samples.columns if re.search(column_pattern, name)]
    if not columns:
        raise ValueError(f"no sample column matches {column_pattern!r}")
    block_keys = [*TRIAL_KEYS, "block"]
    extents = timeline.stretches.groupBy(block_keys).agg(
        F.sum("samples").alias("n"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    return extents.join(
        summarize_columns(samples, block_keys, columns, statistics, template),
        block_keys,
    )
