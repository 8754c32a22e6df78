"""Huber regression of pupil size on gaze distance, robust to blink artefacts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from gazelake.functions.statistics import clamp
from gazelake.models.iteration import iterate_until_converged
from gazelake.operators.groups import arranged_for_joins
from gazelake.operators.regression import fit_least_squares_lines
from gazelake.operators.sequences import with_chunk
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize

# The cutoff, in residual standard errors, at which the fit keeps 95 percent efficiency on normal errors.
HUBER_CUTOFF = 1.345

# Outliers contribute no curvature. A small weight keeps the Hessian invertible when few points are inliers.
_DAMPING = 1e-4
_CONVERGENCE_TOLERANCE = 1e-11


def fit_huber_lines(pairs: DataFrame) -> DataFrame:
    """Fit a line per session by minimizing the Huber loss, with a fixed cutoff derived from a least-squares fit.

    Each iteration runs one aggregation over the pairs and takes a Newton step, which is exact once the outliers
    are known. If a step increases the loss, the next iteration falls back to an iteratively reweighted least
    squares (IRLS) step, which never increases it.
    """
    pairs = materialize(with_chunk(pairs).drop("timestamp_ms"))
    constant_columns = ["session_id", "n", "cutoff", "mean_distance"]
    level = col("line.level")
    slope = col("line.slope")
    cutoff = col("cutoff")
    centered = col("distance") - col("mean_distance")
    residual = col("pupil") - level - slope * centered
    clipped_residual = clamp(residual, -cutoff, cutoff)

    def compute_step(outlier_curvature: float) -> tuple[Column, Column]:
        """Return the line that minimizes a quadratic approximation of the loss, and the expected loss reduction."""
        weight = when(F.abs(residual) <= cutoff, 1.0).otherwise(
            outlier_curvature * cutoff / F.abs(residual)
        )
        sum_w = F.sum(weight)
        sum_wx = F.sum(weight * centered)
        sum_wxx = F.sum(weight * centered * centered)
        sum_r = F.sum(clipped_residual)
        sum_rx = F.sum(clipped_residual * centered)
        slope_step = try_divide(
            sum_w * sum_rx - sum_wx * sum_r, sum_w * sum_wxx - sum_wx * sum_wx
        )
        level_step = try_divide(sum_r - slope_step * sum_wx, sum_w)
        return (
            _line_struct(level + level_step, slope + slope_step),
            (level_step * sum_r + slope_step * sum_rx) / 2,
        )

    (newton_line, expected_gain), (irls_line, _) = compute_step(_DAMPING), compute_step(
        1.0
    )
    loss = F.sum(
        F.abs(clipped_residual) * (F.abs(residual) - F.abs(clipped_residual) / 2)
    )
    loss_increased = loss > col("loss_to_beat")

    def update_fit(
        join_pairs: Callable[[DataFrame], DataFrame], state: DataFrame
    ) -> DataFrame:
        candidates = state.select(
            *constant_columns,
            col("next_line").alias("line"),
            "fallback",
            col("loss").alias("loss_to_beat")
        )
        return (
            join_pairs(candidates)
            .groupBy(candidates.columns)
            .agg(
                loss.alias("loss"),
                when(loss_increased, col("fallback"))
                .otherwise(newton_line)
                .alias("next_line"),
                irls_line.alias("next_fallback"),
                coalesce(
                    expected_gain <= _CONVERGENCE_TOLERANCE * loss, lit(True)
                ).alias("settled"),
            )
            .withColumn("fallback", col("next_fallback"))
        )

    ols_line = _line_struct(
        col("intercept") + col("slope") * col("mean_distance"), col("slope")
    )
    initial_state = fit_least_squares_lines(pairs).withColumns(
        {
            "cutoff": HUBER_CUTOFF * col("residual_error"),
            "next_line": ols_line,
            "fallback": ols_line,
            "loss": lit(float("inf")),
        }
    )
    intercept = level - slope * col("mean_distance")
    initial_state = materialize(initial_state)
    with arranged_for_joins(
        pairs, initial_state, SESSION_KEYS, ["chunk"]
    ) as join_pairs:
        fitted = iterate_until_converged(initial_state, partial(update_fit, join_pairs))
    return fitted.select(
        "session_id",
        "n",
        "cutoff",
        "loss",
        intercept.alias("intercept"),
        slope.alias("slope"),
    )


def _line_struct(level: Column, slope: Column) -> Column:
    """Build a struct of a line's ``level`` (its value at the session's mean distance) and ``slope``."""
    return struct(level.alias("level"), slope.alias("slope"))
