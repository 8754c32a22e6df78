"""Correct measured pupil size for gaze position (pupil foreshortening error).

The pupil appears foreshortened when the eye rotates away from the camera. The effect is modeled per session as a
quadratic surface over screen coordinates.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    lit,
    pandas_udf,
    regr_slope,
    var_pop,
    when,
)

from gazelake.functions.gaze import gaze
from gazelake.operators.groups import join_salted
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize

# A session with fewer distinct gaze positions gets a flat surface.
MIN_POSITIONS = 100

# Relative tolerance below which variance is treated as floating-point noise.
_EPSILON = 1e-12

# Size of the screen patches used as the join salt, which spreads a long session's positions across tasks.
_PATCH_PX = 4


def _polynomial_terms() -> list[Column]:
    """Return the six monomials of a quadratic in gaze coordinates that are centered and whitened per session.
    Whitening keeps the normal equations well conditioned even when gaze positions are nearly collinear.
    """
    x, y = gaze("comb")
    dx = x - col("origin_x")
    dy = y - col("origin_y")
    u = dx * col("scale_x")
    v = (dy - col("shear") * dx) * col("scale_y")
    return [lit(1.0), u, v, u * u, u * v, v * v]


def fit_surfaces(samples: DataFrame, min_positions: int = MIN_POSITIONS) -> DataFrame:
    """Fit one least-squares surface per session from samples that have combined gaze and a pupil size."""
    x, y = gaze("comb")
    positions = materialize(
        samples.groupBy("session_id", x, y).agg(
            count("*").alias("count"), F.sum("comb_pupil_size").alias("pupil_sum")
        )
    )
    shear = coalesce(regr_slope(y, x), lit(0.0))
    residual_variance = var_pop(y) - shear * covar_pop(x, y)
    session_stats = positions.groupBy(SESSION_KEYS).agg(
        count("*").alias("positions"),
        (F.sum("pupil_sum") / F.sum("count")).alias("mean_pupil"),
        avg(x).alias("origin_x"),
        avg(y).alias("origin_y"),
        shear.alias("shear"),
        when(var_pop(x) > 0, var_pop(x) ** -0.5).otherwise(0.0).alias("scale_x"),
        when(residual_variance > _EPSILON * var_pop(y), residual_variance**-0.5)
        .otherwise(0.0)
        .alias("scale_y"),
    )

    terms = _polynomial_terms()
    triu = np.triu_indices(len(terms))
    centered_sum = col("pupil_sum") - col("count") * col("mean_pupil")
    centered_sum = when(col("positions") >= min_positions, centered_sum).otherwise(0.0)
    xtx = array(
        *[
            F.sum(col("count") * terms[row] * terms[column])
            for row, column in zip(*triu)
        ]
    )
    xty = array(*[F.sum(centered_sum * term) for term in terms])

    @pandas_udf("array<double>")
    def solve(upper_triangles: pd.Series, rhs_vectors: pd.Series) -> pd.Series:
        rhs = np.stack(rhs_vectors)
        gram = np.empty((*rhs.shape, rhs.shape[1]))
        gram[:, triu[0], triu[1]] = gram[:, triu[1], triu[0]] = np.stack(
            upper_triangles
        )
        return pd.Series(
            list(
                np.einsum(
                    "sij,sj->si", np.linalg.pinv(gram, _EPSILON, hermitian=True), rhs
                )
            )
        )

    return (
        join_salted(
            positions,
            materialize(session_stats),
            SESSION_KEYS,
            [floor(axis / _PATCH_PX) for axis in (x, y)],
        )
        .groupBy(session_stats.columns)
        .agg(solve(xtx, xty).alias("coefficients"))
    )


def with_pupil_correction(samples: DataFrame) -> DataFrame:
    """Add ``expected_pupil`` and ``corrected_pupil`` to samples already joined with their session's surface."""
    effect = sum(
        term * col("coefficients")[index]
        for index, term in enumerate(_polynomial_terms())
    )
    return samples.withColumns(
        {
            "expected_pupil": col("mean_pupil") + effect,
            "corrected_pupil": col("comb_pupil_size") - effect,
        }
    )
