"""Site-aware document quality classifier based on hierarchical empirical Bayes.

A logistic regression on text statistics scores each document. The scores are aggregated by host, and by path
within each host, to estimate site quality. Path rates are shrunk towards their host rate, and host rates towards
the corpus rate, with stronger shrinkage for smaller groups. The prior strength is also estimated from the data: if
sites differ no more than expected by chance, they all get the corpus rate. The final score combines a document's
text evidence with the leave-one-out rate of its path.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
)

from gazelake.llm.corpus import select_id_and_text, row_key
from gazelake.llm.labelled import MAX_LABELLED, collect_labelled_sample
from gazelake.llm.text_statistics import with_statistics
from gazelake.operators.groups import join_salted
from gazelake.scratch import materialize

FEATURES = (
    "n_words",
    "word_length",
    "symbols_per_word",
    "capital_share",
    "non_letter_share",
    "distinct_word_share",
    "words_per_line",
    "dup_line_share",
)

HOST, PATH = ["host"], ["host", "path"]

# Added to each feature before the log transform to avoid log(0).
_SMALL_SHARE = 0.05
# At this prior strength (in pseudo-documents), a site's own data has effectively no influence on its rate.
_MAX_PRIOR_STRENGTH = 1e12


@dataclass(frozen=True)
class TextModel:
    """Logistic model of the log odds that a text is good, relative to the ``base_rate`` of the labelled sample."""

    base_rate: float
    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "TextModel":
        """Fit a ridge logistic regression with Newton's method. Coefficients are zero unless both classes occur."""
        base_rate = float(labels.sum() + 1) / (len(labels) + 2)
        if labels.all() or not labels.any():
            return cls(base_rate, 0.0, (0.0,) * features.shape[1])
        log_features = np.log(features + _SMALL_SHARE)
        mean = log_features.mean(axis=0)
        std = np.maximum(log_features.std(axis=0), 1e-6)
        design = np.column_stack([np.ones(len(labels)), (log_features - mean) / std])
        weights = _fit_ridge_logistic(
            design, labels, math.log(base_rate / (1 - base_rate)), penalty
        )
        slopes = weights[1:] / std
        return cls(base_rate, float(weights[0] - slopes @ mean), tuple(slopes.tolist()))

    def evidence(self) -> Column:
        terms = [
            slope * log(col(name) + _SMALL_SHARE)
            for name, slope in zip(FEATURES, self.slopes)
        ]
        return sum(terms, lit(self.intercept))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host and first path segment of a URL. Both are null for an invalid URL."""
    path = try_parse_url(url, lit("PATH"))
    return lower(try_parse_url(url, lit("HOST"))), regexp_extract(path, "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = MAX_LABELLED,
    key: Column | None = None,
) -> DataFrame:
    """Score every document. The text model is fitted on at most ``max_labelled`` rows; site rates use all rows.

    Returns ``doc_id``, ``row_key``, ``host``, ``path``, the text-only ``text_score``, the shrunk ``host_rate`` and
    ``path_rate``, the final probability ``score``, and ``kept``, which is true if ``score >= threshold``.
    ``row_key`` is ``key``, or a hash of id and text by default. The texts are read once and never shuffled.

    Each input row produces one output row, including duplicates and null ids; empty input gives empty output. Null
    text is treated as empty, and long texts are not truncated. A null host or path forms its own group. Without
    labels every score is 0.5, and a score equal to the threshold is kept. Other columns are ignored.
    """
    key = (row_key() if key is None else key).alias("row_key")
    texts = select_id_and_text(
        docs, key, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    statistics = materialize(
        with_statistics(texts).select("doc_id", "row_key", *PATH, *FEATURES)
    )
    model = TextModel.fit(
        *collect_labelled_sample(statistics, labels, FEATURES, max_labelled)
    )
    evidence = col("evidence")
    text_score = col("text_score")
    scored = statistics.select(
        "doc_id", "row_key", *PATH, model.evidence().alias("evidence")
    )
    scored = scored.withColumn(
        "text_score", _bayes_update(lit(model.base_rate), evidence)
    )

    moments = [
        count("*").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score**2).alias("squares"),
    ]
    paths = materialize(scored.groupBy(*PATH).agg(*moments))
    hosts = paths.groupBy(*HOST).agg(
        *[F.sum(name).alias(name) for name in ("n", "good", "squares")]
    )
    corpus_rate = hosts.agg(
        (F.sum("good") + model.base_rate) / (F.sum("n") + 1)
    ).first()[0]
    host_totals = hosts.select(
        *HOST, col("n").alias("host_n"), col("good").alias("host_good")
    )
    site_totals = materialize(join_salted(paths, host_totals, HOST, ["path"]))

    def shrink(sum_col: str, count_col: str, prior: Column, strength: float) -> Column:
        return (col(sum_col) - text_score + strength * prior) / (
            col(count_col) - 1 + strength
        )

    classified = (
        join_salted(scored, site_totals, PATH, ["row_key"])
        .withColumn(
            "host_rate",
            shrink(
                "host_good",
                "host_n",
                lit(corpus_rate),
                estimate_prior_strength(hosts, []),
            ),
        )
        .withColumn(
            "path_rate",
            shrink("good", "n", col("host_rate"), estimate_prior_strength(paths, HOST)),
        )
        .withColumn("score", _bayes_update(col("path_rate"), evidence))
        .withColumn("kept", col("score") >= threshold)
    )
    return classified.select(
        "doc_id",
        "row_key",
        *PATH,
        "text_score",
        "host_rate",
        "path_rate",
        "score",
        "kept"
    )


def estimate_prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the weight of the parent rate, in pseudo-documents, as within-group over between-group variance.

    ``groups`` must have the count ``n`` and the sums ``good`` and ``squares``. The variances are method-of-moments
    estimates from a nested ANOVA, and their ratio is the concentration of the corresponding beta prior.
    """
    n = col("n").cast("double")
    score_sum = col("good")
    per_parent = groups.groupBy(*parent_keys).agg(
        F.sum(col("squares") - score_sum**2 / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(score_sum**2 / n) - F.sum(score_sum) ** 2 / F.sum(n)).alias("between"),
        (count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
    )
    sums = per_parent.agg(
        *[F.sum(name).alias(name) for name in per_parent.columns[len(parent_keys) :]]
    ).first()
    if not sums.within_freedom or not sums.between_freedom:
        return _MAX_PRIOR_STRENGTH
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - sums.between_freedom * within_var) / sums.weight
    return (
        min(max(within_var / between_var, 1.0), _MAX_PRIOR_STRENGTH)
        if between_var > 0
        else _MAX_PRIOR_STRENGTH
    )


def _bayes_update(prior: Column, evidence: Column) -> Column:
    """Return the posterior probability, given a prior probability and evidence in log odds."""
    return prior / (prior + (1 - prior) * exp(-evidence))


def _fit_ridge_logistic(
    design: np.ndarray, labels: np.ndarray, offset: float, penalty: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        logits = offset + design @ weights
        return (
            np.logaddexp(0, np.where(labels, -logits, logits)).sum()
            + penalty / 2 * weights @ weights
        )

    weights, step = np.zeros(design.shape[1]), np.ones(design.shape[1])
    while np.abs(step).max() > 1e-8:
        probs = (1 + np.tanh((offset + design @ weights) / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        while np.abs(step).max() > 1e-8 and loss(weights + step) >= loss(weights):
            step /= 2
        weights += step
    return weights
