"""Test text statistics against reference counts, and both quality classifiers on held-out documents."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from gazelake.llm import queries
from gazelake.llm.corpus import select_id_and_text
from gazelake.llm.decision_lists import (
    DecisionList,
    Threshold,
    apply_rules,
    classify_by_rules,
    learn_decision_list,
)
from gazelake.llm.site_quality import (
    classify_quality,
    estimate_prior_strength,
    parse_host_and_path,
)
from gazelake.llm.text_statistics import with_statistics
from gazelake.sources.tables import read_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    get_corpus_path,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EDGE_CASE_LABELS = [(906, 1), (906, 1), (None, 0), (907, None), (900, 0), (12345, 1)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def reference_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def by_site(docs, labels):
    return classify_quality(docs, labels, col("source"), col("lang"))


def by_rules(docs, labels):
    return classify_by_rules(docs, labels)[0]


def test_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A ", "\n", "\n", "\r\n", "#é\t", "🙂 "]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
            for doc_id in range(300)
        ],
    ]
    statistics = with_statistics(
        select_id_and_text(documents(spark, rows).repartition(2))
    )
    assert to_multiset(statistics.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert not any(
        keyword in statistics._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_apply_rules_handles_boundary_values_and_reports_first_match(spark):
    statistics = spark.createDataFrame(
        [(49, 0), (50, 25), (50, 26), (70, 0), (90, 0)], ["n_words", "n_repeat_words"]
    )
    rules = DecisionList(
        ((Threshold("n_words", ">", 70),), (Threshold("n_words", ">", 60),))
    )
    assert [tuple(row)[2:] for row in apply_rules(statistics, rules).collect()] == [
        (True, None, False),
        (False, None, True),
        (True, None, False),
        (False, "n_words > 60", False),
        (False, "n_words > 70", False),
    ]


def test_learner_recovers_true_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) & (features["b"] <= 0.5) | (
        features["c"] <= 0.1
    )
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.02))
    rule_masks = [
        np.all(
            [condition.holds(features[condition.feature]) for condition in rule], axis=0
        )
        for rule in model.rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99
    assert sum(map(len, model.rules)) <= 12


@pytest.mark.parametrize("judge", [by_site, by_rules])
def test_classifies_held_out_documents_correctly(spark, judge):
    docs, labels = read_tables(spark, get_corpus_path(), "documents", "labels")
    is_held_out = col("doc_id") % 3 == 0
    predictions = judge(docs, labels.where(~is_held_out)).join(
        labels.where(is_held_out), "doc_id"
    )
    if "base_failed" in predictions.columns:
        predictions = predictions.where(~col("base_failed"))
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


@pytest.mark.parametrize("judge", [by_site, by_rules])
@pytest.mark.parametrize(
    ("rows", "labels"),
    [(EDGE_CASE_ROWS, EDGE_CASE_LABELS), (EDGE_CASE_ROWS, []), ([], [])],
    ids=["odd", "unlabelled", "empty"],
)
def test_every_row_gets_a_prediction(spark, judge, rows, labels):
    predictions = judge(documents(spark, rows), make_labels_df(spark, labels)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(row.kept is not None for row in predictions) and all(
        row.kept for row in predictions if row.doc_id == 906
    )


def test_site_prior_resolves_ambiguous_texts_and_shrinks_sparse_sites(spark):
    ambiguous_text, rows, labels = generate_text(0, 60).replace(" ", " # ", 12), [], []

    def add_document(url, is_good, text=None, labelled=True):
        clean_text = generate_text(len(rows), 60)
        rows.append(
            (
                len(rows),
                text or (clean_text if is_good else clean_text.replace(" ", "### ")),
                url,
            )
        )
        labels.extend([(len(rows) - 1, int(is_good))] * labelled)

    for i in range(100):
        add_document("https://fine.example/news/page", i % 20 > 0)
        add_document("https://spam.example/news/page", i % 20 == 0)
        add_document("https://mixed.example/articles/page", i % 20 > 0)
        add_document("https://mixed.example/forum/page", i % 20 == 0)
        add_document("https://torn.example/a/page", i % 2, ambiguous_text)
    for host, path in (
        ("fine", "news"),
        ("fine", "new"),
        ("spam", "new"),
        ("mixed", "articles"),
        ("mixed", "forum"),
    ):
        add_document(
            f"https://{host}.example/{path}/page", False, ambiguous_text, labelled=False
        )
    add_document("https://tiny.example/a/page", True, labelled=False)
    add_document("https://tiny.example/a/page", False, labelled=False)

    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    predictions = sorted(
        classify_quality(
            docs, make_labels_df(spark, labels), *parse_host_and_path(col("url"))
        ).collect()
    )[500:]
    assert [row.kept for row in predictions] == [
        True,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert predictions[2].host_rate < 0.15 < predictions[5].host_rate < 0.5


def test_prior_strength_recovers_concentration_of_simulated_rates(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 2000)
    for rates, low, high in ((rng.beta(16, 4, 2000), 17, 23), (0.8, 500, np.inf)):
        good_counts = rng.binomial(sizes, rates).astype(float).tolist()
        groups = spark.createDataFrame(
            zip(sizes.tolist(), good_counts, good_counts),
            "n long, good double, squares double",
        )
        assert low < estimate_prior_strength(groups, []) < high


def test_queries_return_one_row_per_document(spark):
    rule_report = queries.rule_verdicts(spark, get_corpus_path())
    site_report = queries.quality_scores(spark, get_corpus_path())
    assert rule_report.columns[:8] == ["doc_id", *COUNT_COLUMNS, "base_failed", "kept"]
    assert (
        rule_report.count()
        == site_report.count()
        == spark.read.parquet(f"{get_corpus_path()}/documents.parquet").count()
    )


def reference_decision_list(rows, is_bad, min_precision=0.8, min_support=3):
    """Learn a decision list by sequential covering, trying each feature's thresholds in order. Ties go to the first."""

    def filter_covered(rule, indices):
        return [
            i
            for i in indices
            if all(condition.holds(rows[i][condition.feature]) for condition in rule)
        ]

    def count_bad(indices):
        return sum(is_bad[i] for i in indices)

    def grow_rule(indices):
        candidates = [
            Threshold(feature, comparison, (low + high) / 2)
            for feature in rows[0]
            for comparison in ("<=", ">")
            for low, high in pairwise(sorted({rows[i][feature] for i in indices}))
        ]
        subsets = [filter_covered([condition], indices) for condition in candidates]
        bad_rate = count_bad(indices) / len(indices)
        gains = [
            count_bad(subset)
            and count_bad(subset)
            * math.log2(count_bad(subset) / len(subset) / bad_rate)
            for subset in subsets
        ]
        best = gains.index(max(gains)) if max(gains, default=0) > 0 else None
        return () if best is None else (candidates[best], *grow_rule(subsets[best]))

    rules, remaining = [], sorted(range(len(rows)), key=is_bad.__getitem__)
    while count_bad(remaining) and (
        rule := grow_rule(
            [i for position, i in enumerate(remaining) if position % 3 != 2]
        )
    ):
        prune_coverage = {
            rule[:size]: filter_covered(rule[:size], remaining[2::3])
            for size in range(1, len(rule) + 1)
        }
        rule = max(
            prune_coverage,
            key=lambda prefix: (count_bad(prune_coverage[prefix]) + 1)
            / (len(prune_coverage[prefix]) + 2),
        )
        covered = filter_covered(rule, remaining)
        if count_bad(covered) < min_support or any(
            count_bad(subset) < min_precision * len(subset)
            for subset in (covered, prune_coverage[rule])
        ):
            break
        rules.append(rule)
        remaining = [i for i in remaining if i not in covered]
    return DecisionList(tuple(rules))


@pytest.mark.parametrize("seed", range(4))
def test_learner_matches_exhaustive_search_and_breaks_ties_by_feature_order(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 300).astype(float) for name in "abc"}
    features["same_as_a"] = features["a"]
    is_bad = ((features["a"] > 8) & (features["b"] <= 6) | (features["c"] < 2)) ^ (
        rng.random(300) < 0.02
    )
    model = learn_decision_list(features, is_bad)
    assert model == reference_decision_list(
        [dict(zip(features, row)) for row in zip(*features.values())], is_bad.tolist()
    )
    assert model.rules and "same_as_a" not in str(model)


def test_reported_site_rates_match_reference(spark, tmp_path):
    rng, rows, labels = random.Random(0), [], []
    host_quality = {"fine": 0.9, "spam": 0.25, None: 0.6, "sparse": 0.5}
    for doc_id in range(300):
        host, path = rng.choices(list(host_quality), [10, 10, 5, 0.3])[0], rng.choice(
            ["en", "de", None]
        )
        is_good = rng.random() < host_quality[host] * (0.4 if path == "de" else 1)
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 60).replace(
                    " ", " # ", rng.randrange(12) + 8 * (not is_good)
                ),
                path,
                host,
            )
        )
        labels += [(doc_id, int(is_good))] * (doc_id % 2)
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, labels).write.parquet(f"{tmp_path}/labels.parquet")
    report = queries.quality_scores(spark, str(tmp_path)).collect()

    def get_scores(**filters):
        return np.array(
            [
                row.text_score
                for row in report
                if all(row[column] == value for column, value in filters.items())
            ]
        )

    def reference_prior_strength(groups_by_parent):
        groups = [group for siblings in groups_by_parent for group in siblings]
        within_variance = sum(len(group) * group.var() for group in groups) / (
            len(report) - len(groups)
        )
        between_ss = sum(
            len(group) * (group.mean() - np.hstack(siblings).mean()) ** 2
            for siblings in groups_by_parent
            for group in siblings
        )
        weight = len(report) - sum(
            len(group) ** 2 / len(np.hstack(siblings))
            for siblings in groups_by_parent
            for group in siblings
        )
        return max(
            within_variance
            * weight
            / (between_ss - (len(groups) - len(groups_by_parent)) * within_variance),
            1,
        )

    paths_by_host = {
        host: {row.path for row in report if row.host == host} for host in host_quality
    }
    corpus_prior_strength = reference_prior_strength(
        [[get_scores(host=host) for host in paths_by_host]]
    )
    host_prior_strength = reference_prior_strength(
        [
            [get_scores(host=host, path=path) for path in paths_by_host[host]]
            for host in paths_by_host
        ]
    )
    base_rate = (sum(is_good for _, is_good in labels) + 1) / (len(labels) + 2)
    corpus_rate = (get_scores().sum() + base_rate) / (len(report) + 1)
    for row in report:
        host_scores = get_scores(host=row.host)
        path_scores = get_scores(host=row.host, path=row.path)
        host_rate = (
            host_scores.sum() - row.text_score + corpus_prior_strength * corpus_rate
        ) / (len(host_scores) - 1 + corpus_prior_strength)
        path_rate = (
            path_scores.sum() - row.text_score + host_prior_strength * host_rate
        ) / (len(path_scores) - 1 + host_prior_strength)
        odds = (
            path_rate
            / (1 - path_rate)
            * row.text_score
            / (1 - row.text_score)
            * (1 - base_rate)
            / base_rate
        )
        assert (row.host_rate, row.path_rate, row.score) == pytest.approx(
            (host_rate, path_rate, odds / (1 + odds))
        )
    assert any(row.kept != (row.text_score >= 0.5) for row in report)
