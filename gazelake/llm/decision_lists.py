"""Quality rules that are learned from labels, yet can be read, reviewed and run as one ``CASE`` expression.

The learner covers the bad documents rule by rule, as in Cohen, "Fast Effective Rule Induction" (1995). A rule
grows, threshold by threshold, on two thirds of the rows that no rule covers yet, and is pruned on the other third.
The corpus itself meets only built-in functions.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from gazelake.llm.corpus import select_id_and_text
from gazelake.llm.labelled import MAX_LABELLED, collect_labelled_sample
from gazelake.llm.text_statistics import RATIOS, with_statistics
from gazelake.scratch import materialize

FEATURES = ("n_words", *RATIOS)

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Threshold:
    feature: str
    comparison: str
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return _COMPARISONS[self.comparison](values, self.value)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules that each reject the documents meeting all their thresholds. A document that meets no rule is kept."""

    rules: tuple[Rule, ...]

    def describe(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self) -> Column:
        """The first rule that a row of statistics meets, in words, or null."""
        cases = when(lit(False), lit(None).cast("string"))
        for rule, description in zip(self.rules, self.describe()):
            cases = cases.when(
                reduce(operator.and_, [test.holds(col(test.feature)) for test in rule]),
                description,
            )
        return cases


@dataclass(frozen=True)
class BaseRules:
    """What fails whatever the labels say: too few words, or too large a share of words in repeated windows."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        words = col("n_words")
        return (words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * words
        )


def classify_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    base: BaseRules = BaseRules(),
    max_labelled: int = MAX_LABELLED,
) -> tuple[DataFrame, DecisionList]:
    """Learn rules from at most ``max_labelled`` labelled documents that pass ``base``, and apply both to all.

    Returns the rules and, per row, ``doc_id``, the statistics, ``base_failed``, ``kept`` and the ``rule`` that
    it meets. The texts are read once and never shuffled.

    Every row gives one row, be it repeated or without an id, and an empty table gives none. A null or empty text
    has no words and fails the base rules; a very long one is measured whole. Without bad labels nothing is
    learned. Between thresholds that are equally good, the earlier feature wins. Other columns are ignored.
    """
    statistics = materialize(with_statistics(select_id_and_text(docs)))
    values, good = collect_labelled_sample(
        statistics.where(~base.failed()), labels, FEATURES, max_labelled
    )
    rules = learn_decision_list(dict(zip(FEATURES, values.T)), ~good)
    return apply_rules(statistics, rules, base), rules


def apply_rules(
    statistics: DataFrame, rules: DecisionList, base: BaseRules = BaseRules()
) -> DataFrame:
    """Add ``base_failed``, ``rule`` and ``kept`` to rows of text statistics."""
    judged = statistics.withColumns(
        {"base_failed": base.failed(), "rule": rules.first_match()}
    )
    return judged.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def learn_decision_list(
    features: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Add rules until one fails on its pruning rows, or covers fewer than ``min_support`` bad rows in all.

    The rows must come in random order.
    """
    rules = []
    uncovered = np.argsort(bad, kind="stable")
    while bad[uncovered].any():
        pruning = uncovered[2::3]
        growing = np.delete(uncovered, np.s_[2::3])
        rule = _prune_rule(_grow_rule(features, bad, growing), features, bad, pruning)
        covered, tested = _covered_rows(rule, features, uncovered), _covered_rows(
            rule, features, pruning
        )
        reliable = all(
            bad[rows].sum() >= min_precision * len(rows) for rows in (covered, tested)
        )
        if not rule or not reliable or bad[covered].sum() < min_support:
            break
        rules.append(rule)
        uncovered = uncovered[~np.isin(uncovered, covered)]
    return DecisionList(tuple(rules))


def _covered_rows(
    rule: Sequence[Threshold], features: dict[str, np.ndarray], rows: np.ndarray
) -> np.ndarray:
    for test in rule:
        rows = rows[test.holds(features[test.feature][rows])]
    return rows


def _grow_rule(
    features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray
) -> Rule:
    """Add the most informative threshold until no good row is covered, or none helps."""
    rule: Rule = ()
    while bad[rows].any() and not bad[rows].all():
        options = [
            best
            for name in features
            for best in _find_best_thresholds(name, features[name][rows], bad[rows])
        ]
        gain, test = max(options, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        rule, rows = (*rule, test), _covered_rows([test], features, rows)
    return rule


def _find_best_thresholds(
    feature: str, values: np.ndarray, bad: np.ndarray
) -> list[tuple[float, Threshold]]:
    """For either comparison, the border between two values with the highest information gain, and that gain."""
    levels, level = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    rows_below = np.bincount(level).cumsum()[:-1]
    bad_below = np.bincount(level, bad).cumsum()[:-1]
    sides = {
        "<=": (rows_below, bad_below),
        ">": (len(bad) - rows_below, bad.sum() - bad_below),
    }
    options = []
    for comparison, (rows, hits) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / rows / bad.mean())
        best = gains.argmax()
        halfway = min(
            levels[best : best + 2].mean(), np.nextafter(levels[best + 1], -np.inf)
        )
        options.append((gains[best], Threshold(feature, comparison, float(halfway))))
    return options


def _prune_rule(
    rule: Rule, features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray
) -> Rule:
    """The shortest beginning of the rule that is the most precise on rows it has not seen, by Laplace's estimate."""

    def precision(size: int) -> float:
        covered = _covered_rows(rule[:size], features, rows)
        return (bad[covered].sum() + 1) / (len(covered) + 2)

    return rule[: max(range(1, len(rule) + 1), key=precision, default=0)]
