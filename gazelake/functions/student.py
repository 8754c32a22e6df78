"""Student's t distribution, which Spark does not provide. Intended for aggregated data, such as one row per session."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)
_TAIL_LOG_CUTOFF = 40.0


def _density_factor(dof: np.ndarray) -> np.ndarray:
    """Compute Gamma((dof + 1) / 2) / (Gamma(dof / 2) sqrt(pi)), using a series for large dof to avoid cancellation."""
    half_dof = dof / 2
    log_ratio = np.array(
        [math.lgamma(value + 0.5) - math.lgamma(value) for value in half_dof]
    )
    return np.exp(
        np.where(half_dof < 1e4, log_ratio, np.log(half_dof) / 2 - 1 / (8 * half_dof))
    ) / math.sqrt(math.pi)


def _log_cosh(angle: np.ndarray) -> np.ndarray:
    return np.log1p(np.sinh(angle) ** 2) / 2


def _tail_integral(angle: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Integrate cosh(u) ** -dof from ``angle`` until the integrand has decayed by a factor of ``e ** 40``."""
    upper_limit = np.arcsinh(
        np.sqrt(np.expm1(2 * (_log_cosh(angle) + _TAIL_LOG_CUTOFF / dof)))
    )
    half_width = (upper_limit - angle) / 2
    nodes = angle[:, None] + half_width[:, None] * (_NODES + 1)
    return half_width * (np.exp(-dof[:, None] * _log_cosh(nodes)) @ _WEIGHTS)


def two_sided_tail(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute P(|T| >= |t|). Substituting t = sqrt(dof) sinh(u) makes the density smooth enough for Gauss quadrature."""
    angle = np.arcsinh(np.abs(t) / np.sqrt(dof))
    return np.minimum(2 * _density_factor(dof) * _tail_integral(angle, dof), 1.0)


def critical_value(level: float, dof: np.ndarray) -> np.ndarray:
    """Solve P(|T| <= t) = level for t. The tail is convex, so Newton's method starting from 0 never overshoots."""
    target_integral = (1 - level) / (2 * _density_factor(dof))
    angle = np.zeros_like(dof)
    step = np.ones_like(dof)
    while np.any(step > 1e-12 * angle):
        step = (_tail_integral(angle, dof) - target_integral) * np.exp(
            dof * _log_cosh(angle)
        )
        angle = angle + step
    return np.sqrt(dof) * np.sinh(angle)


def t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic with ``dof`` degrees of freedom; null if the statistic is null."""

    @pandas_udf("double")
    def p_value(t_values: pd.Series, dof_values: pd.Series) -> pd.Series:
        return pd.Series(
            two_sided_tail(
                t_values.to_numpy(float), dof_values.clip(lower=1).to_numpy(float)
            )
        )

    return p_value(t, dof)


def t_critical_value(level: float, dof: Column) -> Column:
    """Return the two-sided critical value: the half-width of the confidence interval in standard errors."""

    @pandas_udf("double")
    def half_width(dof_values: pd.Series) -> pd.Series:
        return pd.Series(
            critical_value(level, dof_values.clip(lower=1).to_numpy(float))
        )

    return half_width(dof)
