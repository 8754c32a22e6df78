"""Mixed-effects growth curves of dilation, with random intercepts for participants, pictures and trials.

    dilation = curve(cohort, trial type, epoch) + participant effect + picture effect + trial effect + noise

Each curve is a polynomial in log(epoch), which captures the rapid initial dilation and limits the leverage of
the sparse late epochs of unusually long trials. Epochs within a trial share a random effect because they are
normalized by the same baseline.

Likelihood methods for crossed random effects scale superlinearly, so variance components are estimated by the
method of moments (Gao and Owen, 2017). Trials are nested within the other factors, so their effects are absorbed
in closed form as per-trial weights. The generalized least-squares fit is then computed by centered backfitting
(Ghosh, Hastie and Owen, 2022). Below, X is the fixed-effects design matrix and y is the dilation. Backfitting
processes every column of [X y] the same way and stores them in long format, keyed by ``column``. This supports
any number of curves, and only the coefficients and their covariance are collected to the driver.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    get,
    grouping,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from gazelake.operators.columns import stack
from gazelake.operators.groups import join_group_stats, join_salted
from gazelake.schemas import TRIAL_KEYS
from gazelake.scratch import materialize, run_concurrently

MAX_SWEEPS = 100

_CURVE_KEYS = ["cohort", "trial_type"]
_FACTORS = ["participant_id", "stimuli"]


@dataclass(frozen=True)
class GrowthCurves:
    curves: DataFrame
    coefficients: DataFrame
    participant_effects: DataFrame
    picture_effects: DataFrame


@dataclass(frozen=True)
class _VarianceComponents:
    """Variances of the two crossed factors, the trial effect and the residual, plus each factor's level count."""

    factors: np.ndarray
    trial: float
    noise: float
    levels: np.ndarray


@dataclass(frozen=True)
class _Design:
    """The augmented design matrix [X y]: ``terms`` powers of log(epoch) for each of the ``curves``, then dilation.

    ``trials`` holds per-trial sufficient statistics: the epoch count ``n``, the ``sums`` of the trial's terms and
    dilation, and the sums of their pairwise ``products``.
    """

    trials: DataFrame
    curves: list[tuple]
    terms: int

    @classmethod
    def of(cls, observations: DataFrame, num_terms: int) -> "_Design":
        values = [*_log_epoch_powers(num_terms), col("dilation")]
        trials = materialize(
            observations.groupBy(*TRIAL_KEYS, *_FACTORS, *_CURVE_KEYS).agg(
                F.count("*").cast("double").alias("n"),
                array(*map(F.sum, values)).alias("sums"),
                array(
                    *[F.sum(left * right) for left in values for right in values]
                ).alias("products"),
            )
        )
        return cls(
            trials,
            sorted(
                map(tuple, trials.select(_CURVE_KEYS).distinct().collect()), key=repr
            ),
            num_terms,
        )

    @property
    def size(self) -> int:
        return len(self.curves) * self.terms

    def with_curve_table(self, df: DataFrame, **arrays: np.ndarray) -> DataFrame:
        """Join each curve's ``first_column`` index and its slice of each array to that curve's rows in ``df``."""
        slices = [
            values.reshape(len(self.curves), -1).tolist()
            for values in arrays.values()
            if self.curves
        ]
        rows = [
            (*curve, i * self.terms, *values)
            for i, (curve, *values) in enumerate(zip(self.curves, *slices))
        ]
        schema = "cohort string, trial_type string, first_column int" + "".join(
            f", {n} array<double>" for n in arrays
        )
        return join_group_stats(
            df, df.sparkSession.createDataFrame(rows, schema), _CURVE_KEYS
        )

    def normal_equations(self, trial_variance_ratio: float = 0.0) -> np.ndarray:
        """Return X'W[X y], where W accounts for within-trial correlation. Each curve contributes one block."""
        shrinkage = trial_variance_ratio / (1 + col("n") * trial_variance_ratio)
        width = self.terms + 1
        sums, products = col("sums"), col("products")
        entries = [
            F.sum(products[row * width + column] - shrinkage * sums[row] * sums[column])
            for row in range(self.terms)
            for column in range(width)
        ]
        blocks = {
            row[:2]: row[2:]
            for row in self.trials.groupBy(_CURVE_KEYS).agg(*entries).collect()
        }
        equations = np.zeros((self.size, self.size + 1))
        for indices, curve in zip(
            np.arange(self.size).reshape(-1, self.terms), self.curves
        ):
            equations[np.ix_(indices, [*indices, -1])] = np.reshape(
                blocks[curve], (self.terms, width)
            )
        return equations


def fit_growth_curves(
    observations: DataFrame, degree: int = 2, tolerance: float = 1e-5
) -> GrowthCurves:
    """Fit growth curves to ``dilation``, given one row per session, trial and epoch with ``participant_id``,
    ``stimuli``, ``cohort`` and ``trial_type`` columns.

    Rows with a null participant, picture or epoch are dropped. A null cohort or trial type gets its own curve.
    """
    valid_df = observations.dropna(subset=[*_FACTORS, "epoch"])
    observations = materialize(
        valid_df.select(*TRIAL_KEYS, *_FACTORS, *_CURVE_KEYS, "epoch", "dilation")
    )
    design = _Design.of(observations, degree + 1)
    variances = _estimate_variance_components(
        design, _solve_normal_equations(design.normal_equations())[0]
    )

    trial_variance_ratio = variances.trial / variances.noise
    cells, totals = _build_weighted_tables(design, trial_variance_ratio)
    effects = _backfit(
        cells,
        totals,
        design.size + 1,
        (variances.factors / variances.noise).tolist(),
        tolerance,
    )
    coefficients, inverse = _solve_normal_equations(
        design.normal_equations(trial_variance_ratio)
        - _random_effects_adjustment(totals, effects, design.size)
    )
    # Centering excludes the variance of the mean random effects from the fit, so add it back to every intercept.
    indices = np.arange(design.size).reshape(-1, design.terms)
    covariances = variances.noise * inverse[indices[:, :, None], indices[:, None, :]]
    covariances[:, 0, 0] += (variances.factors / np.maximum(variances.levels, 1)).sum()

    epoch_means = observations.groupBy(*_CURVE_KEYS, "epoch").agg(
        F.count("*").alias("trial_count"), avg("dilation").alias("observed_dilation")
    )
    fitted = design.with_curve_table(
        epoch_means, estimates=coefficients, covariance=covariances
    )
    # Backfitting is linear, so the effect on the residual y - Xb is the same linear combination of per-column effects.
    effect = F.sum(col("effect") * _vector_entry(np.append(-coefficients, 1))).alias(
        "effect"
    )
    return GrowthCurves(
        fitted.select(
            *epoch_means.columns, *_fitted_curve_columns(design.terms, variances)
        ),
        _build_coefficient_table(fitted, design.terms),
        *(effects[factor].groupBy(factor).agg(effect) for factor in _FACTORS),
    )


def _log_epoch_powers(num_terms: int) -> list[Column]:
    return [log("epoch") ** power for power in range(num_terms)]


def _vector_entry(vector: np.ndarray) -> Column:
    """Look up the element of ``vector`` at each row's ``column`` index."""
    return get(lit(vector.astype(float)), "column")


def _quadratic_form(matrix: Column, vector: list[Column]) -> Column:
    pairs = [(left, right) for left in vector for right in vector]
    return sum(matrix[i] * left * right for i, (left, right) in enumerate(pairs))


def _solve_normal_equations(equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and the pseudoinverse of the left-hand side.

    If too few epochs make the system rank deficient, this is the minimum-norm solution.
    """
    inverse = np.linalg.pinv(equations[:, :-1], 1e-12)
    return inverse @ equations[:, -1], inverse


def _estimate_variance_components(
    design: _Design, ols_coefficients: np.ndarray
) -> _VarianceComponents:
    """Estimate the variance components by equating four residual sums of squares to their expectations.

    One sum is within trials. The other three are over trial means: within participants, within pictures and overall.
    """
    residual_weights = [-col("estimates")[term] for term in range(design.terms)] + [
        lit(1.0)
    ]
    n = col("n")
    mean = col("mean")
    count = col("count")
    sum_exprs = {
        "count": lit(1.0),
        "mean": mean,
        "squares": mean * mean,
        "n": n,
        "reciprocal": 1 / n,
    }
    sum_exprs["within"] = (
        _quadratic_form(col("products"), residual_weights) - n * mean * mean
    )
    level_stats = (
        design.with_curve_table(design.trials, estimates=ols_coefficients)
        .withColumn(
            "mean",
            sum(col("sums")[i] * weight for i, weight in enumerate(residual_weights))
            / n,
        )
        .groupBy(_FACTORS)
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        .groupingSets([[factor] for factor in _FACTORS], *_FACTORS)
        .agg(
            grouping(_FACTORS[0]).alias("factor"),
            F.sum(count * count).alias("cell_pairs"),
            *[F.sum(name).alias(name) for name in sum_exprs],
        )
    )
    moment_exprs = [
        lit(1),
        count * count,
        col("cell_pairs") / count,
        mean * mean / count,
        *sum_exprs,
    ]
    totals = np.array(
        sorted(level_stats.groupBy("factor").agg(*map(F.sum, moment_exprs)).collect()),
        float,
    )
    if not len(totals):
        return _VarianceComponents(np.zeros(2), 0.0, 1.0, np.zeros(2))
    level_counts, level_pairs, cell_pairs, ss_between = totals.T[1:5]
    num_trials, sum_means, ss_means, num_epochs, sum_reciprocals, ss_within = totals[
        0, 5:
    ]
    moment_matrix = [
        [0, num_trials - cell_pairs[0], num_trials - level_counts[0]],
        [num_trials - cell_pairs[1], 0, num_trials - level_counts[1]],
        [*(num_trials - level_pairs / num_trials), num_trials - 1],
    ]
    *factor_vars, trial_mean_var = np.linalg.lstsq(
        moment_matrix, [*(ss_means - ss_between), ss_means - sum_means**2 / num_trials]
    )[0]
    noise_var = max(
        (
            ss_within / (num_epochs - num_trials)
            if num_epochs > num_trials
            else trial_mean_var
        ),
        1e-6 * ss_means / num_trials,
        1e-24,
    )
    trial_var = max(trial_mean_var - noise_var * sum_reciprocals / num_trials, 0.0)
    return _VarianceComponents(
        np.maximum(factor_vars, 0.0), float(trial_var), float(noise_var), level_counts
    )


def _build_weighted_tables(
    design: _Design, trial_variance_ratio: float
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the ``weight`` per participant-picture cell and, for each factor, the ``total`` per level and column."""
    trial_weight = 1 / (1 + col("n") * trial_variance_ratio)
    column = when(
        col("term") < design.terms, col("first_column") + col("term")
    ).otherwise(design.size)
    entries = design.with_curve_table(design.trials).select(
        "*", posexplode("sums").alias("term", "sum")
    )
    tables = [
        design.trials.groupBy(_FACTORS).agg(
            F.sum(col("n") * trial_weight).alias("weight")
        )
    ] + [
        entries.groupBy(factor, column.alias("column")).agg(
            F.sum(col("sum") * trial_weight).alias("total")
        )
        for factor in _FACTORS
    ]
    cells, *totals = run_concurrently(
        entries.sparkSession, *[partial(materialize, table) for table in tables]
    )
    return cells, dict(zip(_FACTORS, totals))


def _backfit(
    cells: DataFrame,
    totals: dict[str, DataFrame],
    num_columns: int,
    variance_ratios: list[float],
    tolerance: float,
) -> dict[str, DataFrame]:
    """Backfit to convergence and return, for each factor, the shrunken ``effect`` per level and ``column``."""
    zero_effects = [
        explode(sequence(lit(0), lit(num_columns - 1))).alias("column"),
        lit(0.0).alias("effect"),
    ]
    effects = {
        "stimuli": materialize(
            cells.select("stimuli").distinct().select("*", *zero_effects)
        )
    }
    sq_norms = np.zeros((2, num_columns))
    for _ in range(MAX_SWEEPS):
        previous_sq_norms = sq_norms.copy()
        for index, (factor, other_factor) in enumerate((_FACTORS, _FACTORS[::-1])):
            cell_effects = join_salted(
                cells, effects[other_factor], [other_factor], [factor]
            )
            effects[factor], sq_norms[index] = _refit_factor(
                cell_effects,
                totals[factor],
                factor,
                variance_ratios[index],
                num_columns,
            )
        if np.all(
            np.abs(sq_norms - previous_sq_norms) <= tolerance * sq_norms.sum(axis=0)
        ):
            return effects
    raise RuntimeError(f"the random effects have not settled after {MAX_SWEEPS} sweeps")


def _refit_factor(
    cell_effects: DataFrame,
    totals: DataFrame,
    factor: str,
    variance_ratio: float,
    num_columns: int,
) -> tuple[DataFrame, np.ndarray]:
    """Update one factor's effects, given cells joined with the other factor's effects.

    Return the effects, centered to sum to zero, and a weighted squared norm per column for the convergence check.
    """
    shrinkage = col("shrinkage")
    residual = col("unexplained")
    levels = materialize(
        cell_effects.select(
            factor, "column", "weight", (-col("weight") * col("effect")).alias("total")
        )
        .unionByName(totals, allowMissingColumns=True)
        .groupBy(factor, "column")
        .agg(
            (variance_ratio / (F.sum("weight") * variance_ratio + 1)).alias(
                "shrinkage"
            ),
            F.sum("total").alias("unexplained"),
        )
    )
    mean = coalesce(try_divide(F.sum(shrinkage * residual), F.sum(shrinkage)), lit(0.0))
    center, sq_norm = np.zeros((2, num_columns))
    for column, *stats in (
        levels.groupBy("column")
        .agg(mean, F.sum(shrinkage * residual * residual))
        .collect()
    ):
        center[column], sq_norm[column] = stats
    return (
        levels.select(
            factor,
            "column",
            (shrinkage * (residual - _vector_entry(center))).alias("effect"),
        ),
        sq_norm,
    )


def _random_effects_adjustment(
    totals: dict[str, DataFrame], effects: dict[str, DataFrame], size: int
) -> np.ndarray:
    """Return the part of X'W[X y] explained by the participant and picture random effects."""
    participants, pictures = (
        join_group_stats(
            totals[factor].withColumnRenamed("column", "row"), effects[factor], [factor]
        ).drop(factor)
        for factor in _FACTORS
    )
    entries = (
        participants.union(pictures)
        .groupBy("row", "column")
        .agg(F.sum(col("total") * col("effect")))
    )
    rows, columns, values = (column.to_numpy() for column in entries.toArrow().columns)
    adjustment = np.zeros((size + 1, size + 1))
    adjustment[rows, columns] = values
    return adjustment[:-1]


def _fitted_curve_columns(
    num_terms: int, variances: _VarianceComponents
) -> list[Column]:
    powers = _log_epoch_powers(num_terms)
    names = ("participant_sd", "picture_sd", "trial_sd", "residual_sd")
    std_devs = np.sqrt([*variances.factors, variances.trial, variances.noise]).tolist()
    return [
        sum(col("estimates")[term] * power for term, power in enumerate(powers)).alias(
            "fitted_dilation"
        ),
        sqrt(F.abs(_quadratic_form(col("covariance"), powers))).alias("std_error"),
        *[lit(std_dev).alias(name) for name, std_dev in zip(names, std_devs)],
    ]


def _build_coefficient_table(fitted: DataFrame, num_terms: int) -> DataFrame:
    term_stats = {
        f"log_epoch^{term}": {
            "estimate": col("estimates")[term],
            "std_error": sqrt(F.abs(col("covariance")[term * (num_terms + 1)])),
        }
        for term in range(num_terms)
    }
    return (
        fitted.select(*_CURVE_KEYS, "estimates", "covariance")
        .distinct()
        .select(*_CURVE_KEYS, stack("term", term_stats))
    )
