"""Gaussian kernel density estimation (KDE) of gaze position."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    rint,
    sequence,
)

from gazelake.operators.distributions import describe, quantile, value_counts
from gazelake.operators.groups import join_salted
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize

DENSITY_POINTS = 512

_CURVE_KEYS = ["session_id", "axis"]
_BINS_PER_BANDWIDTH = 8
_KERNEL_REACH_IN_BANDWIDTHS = 6


def gaze_density(
    samples: DataFrame, eye: str = "average", points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the horizontal and vertical gaze density per session, on a grid shared by both axes.

    Positions are aggregated into bins much narrower than the kernel, and each bin contributes only to grid points
    within the kernel cutoff. This makes the cost of a curve independent of session length, while keeping the error
    well below 1% of the peak density. An axis with only one distinct position produces no curve.
    """
    axes = [col(f"{eye}_gaze_{axis}").alias(axis) for axis in "xy"]
    positions = samples.unpivot(SESSION_KEYS, axes, "axis", "value").dropna()
    counts = value_counts(positions, _CURVE_KEYS, "value")
    kde_params = materialize(_kde_parameters(counts, points))

    value = col("value")
    count = col("count")
    origin = col("origin")
    bandwidth = col("bandwidth")
    step = col("step")
    point = col("point")
    # When the grid step exceeds the bandwidth, grid points fall in the kernels' steep tails and need finer bins.
    bin_width = bandwidth / _BINS_PER_BANDWIDTH * least(bandwidth / step, lit(1.0))
    bins = (
        join_salted(counts, kde_params, _CURVE_KEYS, ["value"])
        .groupBy(*kde_params.columns, rint(value / bin_width).alias("bin"))
        .agg(
            F.sum(count).alias("count"),
            (F.sum(value * count) / F.sum(count)).alias("value"),
        )
    )
    cutoff = _KERNEL_REACH_IN_BANDWIDTHS * bandwidth
    first_point = greatest(floor((value - cutoff - origin) / step) + 1, lit(1)).cast(
        "int"
    )
    last_point = least(ceil((value + cutoff - origin) / step) + 1, lit(points)).cast(
        "int"
    )
    location = origin + (point - 1) * step
    z = (location - value) / bandwidth
    kernel = exp(-z * z / 2) / (bandwidth * math.sqrt(2 * math.pi))
    densities = (
        bins.withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy(*_CURVE_KEYS, "point")
        .agg(F.sum(kernel * count / col("n")).alias("density"))
    )
    return (
        kde_params.withColumn("point", explode(sequence(lit(1), lit(points))))
        .join(densities, [*_CURVE_KEYS, "point"], "left")
        .select(
            *_CURVE_KEYS, "point", location.alias("location"), "bandwidth", "density"
        )
        .fillna(0.0, ["density"])
    )


def _kde_parameters(counts: DataFrame, points: int) -> DataFrame:
    """Compute each curve's sample count, grid origin and step, and bandwidth (Silverman's rule of thumb)."""
    session_window = Window.partitionBy(SESSION_KEYS)
    grid_min = F.min("min").over(session_window)
    grid_max = F.max("max").over(session_window)
    spread = least("sd", nullif((col("q3") - col("q1")) / 1.34, lit(0.0)))
    return (
        describe(counts, _CURVE_KEYS, q1=quantile(0.25), q3=quantile(0.75))
        .withColumns({"origin": grid_min, "step": (grid_max - grid_min) / (points - 1)})
        .where(col("min") < col("max"))
        .select(
            *_CURVE_KEYS,
            "n",
            "origin",
            "step",
            (0.9 * spread * col("n") ** -0.2).alias("bandwidth"),
        )
    )
