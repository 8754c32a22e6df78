"""Approximate study-wide statistics from mergeable sketches, whose size does not grow with the number of samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from gazelake.functions.gaze import gaze
from gazelake.operators.columns import stack
from gazelake.operators.timeline import Timeline
from gazelake.schemas import EYES, SESSION_KEYS

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Rank error is at most 1 / 5,000 of the count; distinct counts have a standard error of 0.8 percent.
_QUANTILE_ACCURACY = 5000
_DISTINCT_SKETCH_BITS = 14


def pupil_quantiles(
    timeline: Timeline, recordings: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate pupil size quantiles per site and eye. Sessions without a known site form one group."""
    probabilities = [percent / 100 for percent in percents]
    aggs_by_eye = {
        eye: {
            "n": count(f"{eye}_pupil_size"),
            "sizes": percentile_approx(
                f"{eye}_pupil_size", probabilities, _QUANTILE_ACCURACY
            ),
        }
        for eye in EYES
    }
    return (
        timeline.attach(recordings.select("session_id", "site"), SESSION_KEYS)
        .rows()
        .groupBy("site")
        .agg(stack("eye", aggs_by_eye))
        .select("*", posexplode("sizes").alias("index", "pupil_size"))
        .select(
            "site",
            "eye",
            get(lit(list(percents)), "index").alias("percent"),
            "n",
            "pupil_size",
        )
    )


def gaze_coverage(samples: DataFrame) -> DataFrame:
    """Return the sample count and approximate distinct pixel and session counts per picture."""

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _DISTINCT_SKETCH_BITS))

    pixel_hash = xxhash64(*map(floor, gaze("comb")))
    return samples.groupBy("stimuli").agg(
        count("*").alias("samples"),
        estimate_distinct(pixel_hash).alias("pixels"),
        estimate_distinct(col("session_id")).alias("session_count"),
    )
