"""Correlation and linear regression of measured pupil size on gaze distance from the screen centre."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    tanh,
    try_divide,
    when,
)

from gazelake.functions.gaze import is_tracked, is_gaze_in_region
from gazelake.functions.statistics import pearson, has_multiple_values
from gazelake.functions.student import t_critical_value, t_p_value
from gazelake.operators.timeline import Timeline
from gazelake.schemas import SESSION_KEYS
from gazelake.settings import Region

CONFIDENCE = 0.95
FIT_POINTS = 80

_MIN_P_VALUE = 1e-12

# A fit with a smaller fraction of unexplained variance is treated as perfect; the remainder is floating-point error.
_PERFECT_FIT_TOLERANCE = 1e-12


def center_gaze_and_correlation(
    samples: DataFrame, screen: Region, center: Region
) -> DataFrame:
    """Compute, per legacy session, the fraction of post-instruction gaze near the centre and Pearson's
    correlation test of pupil size against distance over all on-screen samples."""
    in_task = is_tracked("average") & (col("block") != "instructions")
    pupil = when(is_gaze_in_region(screen, "average"), col("average_pupil_size"))
    sessions = samples.groupBy(SESSION_KEYS).agg(
        count_if(in_task).alias("tracked_n"),
        avg(when(in_task, is_gaze_in_region(center, "average").cast("int"))).alias(
            "center_fraction"
        ),
        count(pupil).alias("pair_n"),
        pearson(col("average_gaze_dist"), pupil).alias("r"),
    )
    n = col("pair_n")
    r = when(1 - col("r") * col("r") >= _PERFECT_FIT_TOLERANCE, col("r"))
    margin = when(
        n > 3, round(NormalDist().inv_cdf((1 + CONFIDENCE) / 2), 6) / sqrt(n - 3)
    )
    return sessions.withColumn("t", r * sqrt((n - 2) / (1 - r * r))).withColumns(
        {
            "p_value": when(
                r.isNotNull(), greatest(t_p_value(col("t"), n - 2), lit(_MIN_P_VALUE))
            ),
            "conf_low": tanh(atanh(r) - margin),
            "conf_high": tanh(atanh(r) + margin),
        }
    )


def distance_pupil_pairs(timeline: Timeline, screen: Region) -> DataFrame:
    """Return ``distance`` and ``pupil`` for each on-screen legacy sample with a non-null pupil size."""
    pupil = col("average_pupil_size")
    samples = timeline.rows(is_gaze_in_region(screen, "average") & pupil.isNotNull())
    return samples.select(
        "session_id",
        "timestamp_ms",
        col("average_gaze_dist").alias("distance"),
        pupil.alias("pupil"),
    )


def fit_least_squares_lines(pairs: DataFrame) -> DataFrame:
    """Fit a line, with its residual standard error, per session with at least three pairs and two distinct distances."""
    distance = col("distance")
    pupil = col("pupil")
    slope = regr_slope(pupil, distance)
    total_ss = regr_syy(pupil, distance)
    residual_ss = total_ss - slope * regr_sxy(pupil, distance)
    residual_ss = when(
        residual_ss > _PERFECT_FIT_TOLERANCE * total_ss, residual_ss
    ).otherwise(0.0)
    return (
        pairs.groupBy(SESSION_KEYS)
        .agg(
            count("*").alias("n"),
            regr_intercept(pupil, distance).alias("intercept"),
            when(has_multiple_values(distance), slope).alias("slope"),
            sqrt(try_divide(residual_ss, count("*") - 2)).alias("residual_error"),
            avg(distance).alias("mean_distance"),
            regr_sxx(pupil, distance).alias("distance_squares"),
            F.min(distance).alias("min_distance"),
            F.max(distance).alias("max_distance"),
        )
        .where((col("n") >= 3) & col("slope").isNotNull())
    )


def confidence_bands(lines: DataFrame, num_points: int = FIT_POINTS) -> DataFrame:
    """Evaluate :func:`fit_least_squares_lines` at evenly spaced distances, with a confidence band for the mean."""
    n, distance = col("n"), col("distance")
    offset = (
        (col("max_distance") - col("min_distance"))
        * (col("point") - 1)
        / (num_points - 1)
    )
    fitted = col("intercept") + col("slope") * distance
    leverage = 1 / n + (distance - col("mean_distance")) ** 2 / col("distance_squares")
    half_width = col("critical_t") * col("residual_error") * sqrt(leverage)
    return (
        lines.withColumn("critical_t", t_critical_value(CONFIDENCE, n - 2))
        .withColumn("point", explode(sequence(lit(1), lit(num_points))))
        .withColumn("distance", col("min_distance") + offset)
        .select(
            "session_id",
            "point",
            "n",
            "intercept",
            "slope",
            "distance",
            fitted.alias("fitted"),
            (fitted - half_width).alias("band_low"),
            (fitted + half_width).alias("band_high"),
        )
    )
