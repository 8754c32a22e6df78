"""A hidden Markov model of picture-viewing behaviour.

Each dwell has two features: its duration and the length of the jump that led to it. Both are log-transformed
and modelled as Gaussian within a state. Short dwells after long jumps are known as ambient viewing, and long
ones after short jumps as focal viewing. States are numbered by their typical jump length, shortest first.

A scan path is stored in segments of bounded size, indexed by the ``leg`` column, but inference always covers the
whole path. Each segment of a long trial is reduced to a transfer matrix from the preceding state to its last
state. Prefix and suffix products of these matrices give each segment the evidence from all earlier and later dwells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    hypot,
    inline,
    lit,
    log1p,
    pandas_udf,
    sort_array,
    struct,
    var_pop,
)

from gazelake.models.iteration import MAX_ITERATIONS
from gazelake.operators.groups import join_group_stats
from gazelake.schemas import TRIAL_KEYS
from gazelake.scratch import materialize

# Maximum number of dwells per row, and of matrices multiplied per block. Does not affect the results.
SEGMENT_LENGTH = 256

_FEATURES = ("log_duration", "log_jump")
_CONTEXT_COLUMNS = ("before", "after")
_MIN_VARIANCE = 1e-3

# Pseudo-count that keeps the estimates well defined for states and transitions that never occur in the data.
_PRIOR = 1e-3


@dataclass(frozen=True)
class ViewingModel:
    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def posteriors(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        before: np.ndarray | None = None,
        after: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward on a batch of segments, whose dwells are the consecutive rows of ``features``.

        For each segment, ``before`` holds the filtered state probabilities of the preceding dwell, or zeros if the
        segment starts its trial. ``after`` is proportional to the likelihood of all later dwells given its last state.
        Returns each dwell's state probabilities, the expected transition counts and the log-likelihood.
        """
        density, max_log_density = self._densities(features)
        before = np.zeros((len(lengths), len(self.start))) if before is None else before
        last_rows = np.cumsum(lengths) - 1
        rows_by_step = [
            (last_rows - lengths + 1)[lengths > step] + step
            for step in range(lengths.max())
        ]

        initial_probs = np.where(
            before.any(axis=1, keepdims=True), before @ self.transitions, self.start
        )
        forward = np.empty_like(density)
        scale = np.empty_like(max_log_density)
        for step, rows in enumerate(rows_by_step):
            joint = density[rows] * (
                forward[rows - 1] @ self.transitions if step else initial_probs
            )
            scale[rows] = joint.sum(axis=1, keepdims=True)
            forward[rows] = joint / scale[rows]
        backward = np.ones_like(density)
        transition_counts = np.zeros_like(self.transitions)
        if after is not None:
            backward[last_rows] = after / (forward[last_rows] * after).sum(
                axis=1, keepdims=True
            )
        for step, rows in reversed(list(enumerate(rows_by_step))):
            evidence = density[rows] * backward[rows] / scale[rows]
            transition_counts += self.transitions * (
                (forward[rows - 1] if step else before).T @ evidence
            )
            if step:
                backward[rows - 1] = evidence @ self.transitions.T
        return (
            forward * backward,
            transition_counts,
            float((np.log(scale) + max_log_density).sum()),
        )

    def transfers(
        self, features: np.ndarray, lengths: np.ndarray, starts_trial: np.ndarray
    ) -> np.ndarray:
        """Return each segment's transfer matrix: its likelihood, up to a factor, by preceding state and last state."""
        density, _ = self._densities(features)
        first_rows = np.cumsum(lengths) - lengths
        matrices = (
            np.where(starts_trial[:, None, None], self.start, self.transitions)
            * density[first_rows, None]
        )
        for step in range(1, lengths.max()):
            active = lengths > step
            matrices[active] = _scaled_matmul(
                matrices[active],
                self.transitions * density[first_rows[active] + step, None],
            )
        return matrices

    def _densities(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each dwell's emission densities relative to its maximum over states, and the log of that maximum."""
        squared_z_scores = (features[:, None, :] - self.means) ** 2 / self.variances
        log_density = (
            -(squared_z_scores + np.log(2 * np.pi * self.variances)).sum(axis=2) / 2
        )
        max_log_density = log_density.max(axis=1, keepdims=True)
        return np.exp(log_density - max_log_density), max_log_density

    def states_table(self, spark: SparkSession) -> DataFrame:
        (durations, jumps), (duration_sds, jump_sds) = (
            np.expm1(self.means).T,
            np.sqrt(self.variances).T,
        )
        states = {
            "state": np.arange(len(self.start)) + 1,
            "start_probability": self.start,
            "typical_duration_ms": durations,
            "typical_jump_px": jumps,
            "log_duration_sd": duration_sds,
            "log_jump_sd": jump_sds,
        }
        return spark.createDataFrame(pd.DataFrame(states))

    def transitions_table(self, spark: SparkSession) -> DataFrame:
        from_states, to_states = np.indices(self.transitions.shape).reshape(2, -1) + 1
        transitions = {
            "from_state": from_states,
            "to_state": to_states,
            "probability": self.transitions.ravel(),
        }
        return spark.createDataFrame(pd.DataFrame(transitions))


def _scaled_matmul(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Multiply two transfer matrices, or two stacks of them, and normalize the product to prevent underflow."""
    product = first @ second
    return product / product.sum(axis=(-2, -1), keepdims=True)


@dataclass(frozen=True)
class ScanPaths:
    """Materialized scan paths, with one row of ordered ``dwells`` per trial and segment.

    ``leg`` is the zero-based segment index, and ``legs`` is the number of segments in the trial.
    """

    rows: DataFrame
    most_legs: int
    leg_length: int

    def in_context(self, model: ViewingModel) -> DataFrame:
        """Add the products of the transfer matrices ``before`` and ``after`` each segment. Null means the identity."""
        if self.most_legs <= 1:
            return _with_null_context(self.rows)

        @pandas_udf("array<double>")
        def compute_transfers(
            segment_index: pd.Series, durations: pd.Series, jumps: pd.Series
        ) -> pd.Series:
            matrices = model.transfers(
                *_stack_observations(durations, jumps), segment_index.to_numpy() == 0
            )
            return pd.Series(list(matrices.reshape(len(segment_index), -1)))

        long_paths = self.rows.where("legs > 1")
        matrices = long_paths.select(
            *TRIAL_KEYS,
            "leg",
            compute_transfers("leg", *_feature_array_columns()).alias("matrix"),
        )
        with_context = long_paths.join(
            self._products_around(matrices, self.most_legs, len(model.start)),
            [*TRIAL_KEYS, "leg"],
        )
        return _with_null_context(self.rows.where("legs = 1")).unionByName(with_context)

    def _products_around(
        self, matrices: DataFrame, max_segments: int, states: int
    ) -> DataFrame:
        """Compute prefix and suffix products within blocks of segments, recursing if a trial has several blocks."""
        key_schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in matrices.select(*TRIAL_KEYS, "leg").dtypes
        )

        def get_sorted_matrices(block: pd.DataFrame) -> list[np.ndarray]:
            return [
                _to_matrix(entries, states)
                for entries in block.sort_values("leg").matrix
            ]

        def reduce_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                [(*key, reduce(_scaled_matmul, get_sorted_matrices(block)).ravel())]
            )

        def scan_block(block: pd.DataFrame) -> pd.DataFrame:
            block_matrices = get_sorted_matrices(block)
            outer_before, outer_after = (
                _to_matrix(block[side].iloc[0], states) for side in _CONTEXT_COLUMNS
            )
            before = accumulate(
                block_matrices[:-1], _scaled_matmul, initial=outer_before
            )
            after = [
                *accumulate(
                    block_matrices[:0:-1],
                    lambda acc, matrix: _scaled_matmul(matrix, acc),
                    initial=outer_after,
                )
            ][::-1]
            products = {
                side: [matrix.ravel() for matrix in scan]
                for side, scan in zip(_CONTEXT_COLUMNS, (before, after))
            }
            return block.sort_values("leg")[[*TRIAL_KEYS, "leg"]].assign(**products)

        with_block = matrices.withColumn("block", floor(col("leg") / self.leg_length))
        if max_segments > self.leg_length:
            block_products = with_block.groupBy(*TRIAL_KEYS, "block").applyInPandas(
                reduce_block, f"{key_schema}, matrix array<double>"
            )
            outer_context = self._products_around(
                block_products, -(-max_segments // self.leg_length), states
            )
            with_block = with_block.join(
                outer_context.withColumnRenamed("leg", "block"), [*TRIAL_KEYS, "block"]
            )
        else:
            with_block = _with_null_context(with_block)
        schema = f"{key_schema}, before array<double>, after array<double>"
        return with_block.groupBy(*TRIAL_KEYS, "block").applyInPandas(
            scan_block, schema
        )


def _with_null_context(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(_CONTEXT_COLUMNS, lit(None).cast("array<double>"))
    )


def _to_matrix(entries: np.ndarray | None, states: int) -> np.ndarray:
    return np.eye(states) if entries is None else entries.reshape(states, states)


def build_scan_paths(
    dwells: DataFrame, origin: tuple[float, float], segment_length: int = SEGMENT_LENGTH
) -> ScanPaths:
    """Compute dwell features and segment each trial. The first jump starts at ``origin``, the fixation cross."""
    previous_positions = dwells.select(
        *TRIAL_KEYS,
        (col("dwell_no") + 1).alias("dwell_no"),
        col("mean_x").alias("from_x"),
        col("mean_y").alias("from_y"),
    )
    jump = hypot(col("mean_x") - col("from_x"), col("mean_y") - col("from_y"))
    dwell = struct(
        *dwells.drop(*TRIAL_KEYS).columns,
        log1p(col("end_ms") - col("start_ms")).alias("log_duration"),
        log1p(jump).alias("log_jump"),
    )
    segment_counts = dwells.groupBy(TRIAL_KEYS).agg(
        ceil(F.max("dwell_no") / segment_length).alias("legs")
    )
    segments = (
        dwells.join(previous_positions, [*TRIAL_KEYS, "dwell_no"], "left")
        .fillna(dict(zip(("from_x", "from_y"), origin)))
        .groupBy(
            *TRIAL_KEYS, floor((col("dwell_no") - 1) / segment_length).alias("leg")
        )
        .agg(sort_array(collect_list(dwell)).alias("dwells"))
    )
    rows = materialize(join_group_stats(segments, segment_counts, TRIAL_KEYS))
    return ScanPaths(rows, rows.agg(F.max("legs")).first()[0] or 0, segment_length)


def _feature_array_columns() -> list[Column]:
    return [col("dwells")[name].alias(name) for name in _FEATURES]


def _stack_observations(*features: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.column_stack([np.concatenate(feature.to_list()) for feature in features]),
        features[0].map(len).to_numpy(),
    )


def _forward_backward(
    model: ViewingModel, segments: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward on a batch of rows from :meth:`ScanPaths.in_context`."""
    before, after = (
        np.array([_to_matrix(entries, len(model.start)) for entries in segments[side]])
        for side in _CONTEXT_COLUMNS
    )
    filtered_probs = (
        before[:, 0]
        / before[:, 0].sum(axis=1, keepdims=True)
        * (segments.leg.to_numpy() > 0)[:, None]
    )
    return model.posteriors(
        *_stack_observations(*[segments[name] for name in _FEATURES]),
        filtered_probs,
        after.sum(axis=2),
    )


def fit_viewing_model(
    paths: ScanPaths,
    states: int = 3,
    tolerance: float = 1e-3,
    max_passes: int = MAX_ITERATIONS,
) -> ViewingModel:
    """Fit the model with Baum-Welch, until the log-likelihood per dwell improves by less than ``tolerance``.

    Each pass sums the expected counts over all paths. Raises ``RuntimeError`` if the model has not converged
    after ``max_passes``.
    """
    model = _initial_model(paths.rows, states)
    log_likelihood = -np.inf
    for _ in range(max_passes):
        totals = expected_counts(paths, model)
        if not totals:
            break
        model = _reestimate_model(model, totals)
        previous = log_likelihood
        log_likelihood = totals["likelihood"][0] / totals["weight"].sum()
        if log_likelihood - previous < tolerance:
            break
    else:
        raise RuntimeError(
            f"the viewing model has not converged after {max_passes} passes"
        )
    order = np.argsort(model.means[:, _FEATURES.index("log_jump")], kind="stable")
    return ViewingModel(
        model.start[order],
        model.transitions[np.ix_(order, order)],
        model.means[order],
        model.variances[order],
    )


def _reestimate_model(
    model: ViewingModel, totals: dict[str, np.ndarray]
) -> ViewingModel:
    """Re-estimate the model parameters from the expected counts (the M-step)."""
    weight = totals["weight"][:, None] + _PRIOR
    shape = model.means.shape
    means = (totals["sums"].reshape(shape) + _PRIOR * model.means) / weight
    mean_squares = (
        totals["squares"].reshape(shape) + _PRIOR * (model.variances + model.means**2)
    ) / weight
    transitions = _shares(totals["moves"].reshape(model.transitions.shape))
    return ViewingModel(
        _shares(totals["starts"]),
        transitions,
        means,
        np.maximum(mean_squares - means**2, _MIN_VARIANCE),
    )


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts + _PRIOR) / (counts + _PRIOR).sum(axis=-1, keepdims=True)


def _initial_model(paths: DataFrame, states: int) -> ViewingModel:
    """Initialize state means evenly from long dwells after short jumps to short dwells after long jumps."""
    moments = [
        coalesce(moment(feature), lit(0.0))
        for moment in (avg, var_pop)
        for feature in _FEATURES
    ]
    mean, variance = np.reshape(
        paths.select(inline("dwells")).agg(*moments).first(), (2, -1)
    )
    means = mean + np.outer(np.linspace(-1, 1, states), np.sqrt(variance) * (-0.5, 1))
    variances = np.tile(np.maximum(variance / 2, _MIN_VARIANCE), (states, 1))
    return ViewingModel(
        _shares(np.zeros(states)), _shares(np.zeros((states, states))), means, variances
    )


def expected_counts(paths: ScanPaths, model: ViewingModel) -> dict[str, np.ndarray]:
    """Compute the sufficient statistics, keyed by name (the E-step).

    Only a few dozen numbers are collected to the driver, regardless of the number of paths.
    """

    def compute_batch_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, lengths = _stack_observations(
                *[batch[name] for name in _FEATURES]
            )
            posteriors, transition_counts, log_likelihood = _forward_backward(
                model, batch
            )
            counts = {
                "starts": posteriors[
                    (np.cumsum(lengths) - lengths)[batch.leg == 0]
                ].sum(axis=0),
                "moves": transition_counts,
                "weight": posteriors.sum(axis=0),
                "sums": posteriors.T @ features,
                "squares": posteriors.T @ features**2,
                "likelihood": log_likelihood,
            }
            yield pd.DataFrame(
                [
                    (name, *entry)
                    for name, values in counts.items()
                    for entry in enumerate(np.ravel(values))
                ]
            )

    totals = (
        paths.in_context(model)
        .select("leg", *_CONTEXT_COLUMNS, *_feature_array_columns())
        .mapInPandas(compute_batch_counts, "name string, position long, value double")
        .groupBy("name", "position")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    return {
        name: np.array([row.value for row in rows])
        for name, rows in groupby(sorted(totals), lambda row: row.name)
    }


def label_dwells(paths: ScanPaths, model: ViewingModel) -> DataFrame:
    """Label each dwell with its most probable ``state`` given the whole path, and that state's ``probability``."""

    @pandas_udf("array<array<double>>")
    def compute_posteriors(segments: pd.DataFrame) -> pd.Series:
        dwell_posteriors, _, _ = _forward_backward(model, segments)
        return pd.Series(
            [
                list(segment)
                for segment in np.split(
                    dwell_posteriors, segments.log_jump.map(len).cumsum()[:-1]
                )
            ]
        )

    posteriors = compute_posteriors(
        struct("leg", *_CONTEXT_COLUMNS, *_feature_array_columns())
    )
    max_prob = array_max("chances")
    return (
        paths.in_context(model)
        .withColumn("chances", posteriors)
        .select(*TRIAL_KEYS, inline(arrays_zip("dwells", "chances")))
        .select(
            *TRIAL_KEYS,
            "dwells.*",
            array_position("chances", max_prob).cast("int").alias("state"),
            max_prob.alias("probability"),
        )
        .drop(*_FEATURES)
    )
