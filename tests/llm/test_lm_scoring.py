"""Tests for the attention model's numerical correctness and training, and for the unigram baseline."""

import math
import random
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gazelake.llm import lm_scoring, queries
from gazelake.llm.arrays import lengths_to_offsets
from gazelake.llm.attention import ModelConfig, AttentionModel
from gazelake.llm.lm_scoring import TrainingConfig, score_corpus, score_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_corpus_path,
    split_words,
)
from tests.plans import get_physical_plan

SMALL_ARCHITECTURE = ModelConfig(context=5, overlap=2, width=4, units=3)


def make_small_model(config=SMALL_ARCHITECTURE):
    """Build a model with six token IDs seen in training, two unseen IDs and the end-of-text token."""
    return AttentionModel(np.array([40, 9, 7, 3, 3, 1, 0, 0, 5]), config)


def flatten_with_offsets(texts):
    return np.array(
        [token for text in texts for token in text], int
    ), lengths_to_offsets([len(text) for text in texts])


def softmax(logits):
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


def next_id_probabilities(model, context_ids):
    """Compute the next-token distribution for the given context with a reference double-precision forward pass."""
    weights = model.weights(model.parameters.astype(float))
    vocabulary = model.vocabulary
    inputs = np.array(
        [
            weights.embedding[vocabulary.row_of[token]] + weights.position[pos]
            for pos, token in enumerate(context_ids)
        ]
    )
    query = inputs[-1] @ weights.query
    keys = inputs @ weights.key
    values = inputs @ weights.value
    attention = softmax(
        keys @ query / math.sqrt(len(query))
        + weights.distance[: len(context_ids)][::-1]
    )
    attended = inputs[-1] + attention @ values
    hidden = np.append(
        (attended + np.maximum(attended @ weights.expand, 0) @ weights.contract)[:-1], 1
    )
    classes = zip(
        softmax(weights.to_class @ hidden), pairwise(vocabulary.class_offsets)
    )
    row_probs = np.concatenate(
        [
            class_prob * softmax(weights.to_row[start:end] @ hidden)
            for class_prob, (start, end) in classes
        ]
    )
    return (row_probs / np.bincount(vocabulary.row_of))[vocabulary.row_of]


def reference_log_probability(model, text):
    padded = [model.end_id] * (model.shape.overlap + 1) + text
    pad_length = model.shape.overlap + 1
    return sum(
        math.log10(
            next_id_probabilities(
                model, padded[pos - pos % model.shape.stride : pos + pad_length]
            )[token]
        )
        for pos, token in enumerate([*text, model.end_id])
    )


def encode_subwords(library_tokenizer, text):
    return library_tokenizer.encode(
        "".join(f" {word}" for word in split_words(text))
    ).ids


def test_gradient_matches_finite_differences_of_reference_forward_pass():
    model = make_small_model()
    texts = [[0, 1, 2, 3, 4, 5, 0, 7], [], [2, 2]]
    parameters = model.parameters * 3
    actual = model.gradient(
        next(model.windows(*flatten_with_offsets(texts), batch=10)), parameters
    )

    def loss(values):
        model.parameters = values
        return (
            -math.log(10)
            * sum(reference_log_probability(model, text) for text in texts)
            / 13
        )

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert actual.dtype == np.float32 and actual == pytest.approx(expected, abs=2e-6)


def test_next_token_probabilities_sum_to_one_and_depend_on_context():
    probs_a, probs_b = (
        next_id_probabilities(make_small_model(), [first_id, 1, 2])
        for first_id in (0, 3)
    )
    assert probs_a.sum() == pytest.approx(1) and probs_a[6] == probs_a[7] > 0
    assert len(set(np.round(probs_a / probs_b, 12))) == len(probs_a) - 1


def test_overlapping_windows_score_each_token_once_using_only_preceding_tokens():
    model, rng = make_small_model(), random.Random(0)
    model.parameters *= 3
    texts = [rng.choices(range(8), k=length) for length in range(14)]
    scores = model.log10_probabilities(*flatten_with_offsets(texts), batch_windows=4)
    assert scores == pytest.approx(
        [reference_log_probability(model, text) for text in texts], rel=1e-5
    )


@pytest.mark.parametrize("drift", [-90, 90])
def test_probabilities_and_gradient_are_invariant_to_logit_shift(drift):
    model = make_small_model()
    inputs = flatten_with_offsets([[0, 1, 2, 3, 4, 5, 0, 7], [2, 2]])
    windows = next(model.windows(*inputs, batch=10))
    scores = model.log10_probabilities(*inputs)
    gradient = model.gradient(windows, model.parameters)
    model.weights().to_class[:, -1] += drift
    model.weights().to_row[:, -1] += drift
    assert model.log10_probabilities(*inputs) == pytest.approx(scores, rel=1e-4)
    assert model.gradient(windows, model.parameters) == pytest.approx(
        gradient, abs=1e-4
    )


def test_large_attention_logits_match_reference_forward_pass():
    model = make_small_model()
    text = [0, 1, 2, 3, 4, 5, 0, 7]
    model.parameters *= 5
    model.weights().query[:] *= 2000
    assert model.log10_probabilities(*flatten_with_offsets([text])) == pytest.approx(
        [reference_log_probability(model, text)], rel=1e-4
    )


def test_training_matches_reference_adam_and_leaves_unused_embeddings_unchanged():
    model = make_small_model()
    inputs = flatten_with_offsets([[0, 2, 4, 0, 7], [4, 4], [2, 0, 0, 2]])
    unused_rows = model.vocabulary.row_of[[1, 3, 5]]
    model.weights().embedding[unused_rows] = 0
    expected = model.parameters.copy()
    first_moment = 0
    second_moment = 0
    for step, windows in enumerate(model.windows(*inputs, batch=2, shuffled=True), 1):
        gradient = model.gradient(windows, expected)
        first_moment = 0.9 * first_moment + gradient
        second_moment = 0.99 * second_moment + gradient**2
        expected -= (
            0.03
            * step
            / 20
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-4)
        )
    actual = model.trained_on(*inputs, rates=(0.03, 0.03), batch_windows=2)
    assert actual == pytest.approx(expected, abs=1e-6)
    assert not model.weights(actual).embedding[unused_rows].any()


def test_scores_all_positions_of_high_frequency_token_class():
    model, text = make_small_model(), [0] * 8 + [1, 7]
    assert model.log10_probabilities(
        *flatten_with_offsets([text] * 1000)
    ) == pytest.approx(reference_log_probability(model, text), rel=1e-5)


def test_model_is_comparable_to_unigram_baseline_on_small_corpus(spark, tokenizer):
    rng = random.Random(0)
    words = generate_text(0, 150).split()
    weights = [1 / rank for rank in range(1, 151)]
    rows = [
        (doc_id, " ".join(rng.choices(words, weights, k=doc_id % 60)))
        for doc_id in range(400)
    ]
    scored_df, _ = score_corpus(
        documents(spark, rows), tokenizer, col("doc_id") % 7 == 2
    )
    score, base_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0 > score > 1.1 * base_score


def test_attention_learns_dependencies_beyond_previous_token():
    rng = random.Random(0)
    texts = [rng.choices(range(6), k=2) * 12 for _ in range(6000)]
    model = make_small_model(ModelConfig(context=6, overlap=3))
    model.parameters = model.trained_on(
        *flatten_with_offsets(texts[100:]), rates=(0.03, 0), batch_windows=64
    )
    log_prob_per_token = (
        model.log10_probabilities(*flatten_with_offsets(texts[:100])).mean() / 25
    )
    assert log_prob_per_token > -0.4 > -math.log10(6)


def test_training_uses_every_token_regardless_of_partitioning(
    spark, tokenizer, library_tokenizer
):
    rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100)]
    config = TrainingConfig(shard_bytes=10_000)
    docs_df = documents(spark, rows)
    (_, model_a), (_, model_b) = (
        score_corpus(docs_df.repartition(n), tokenizer, lit(False), config)
        for n in (1, 4)
    )
    counts = Counter(
        token
        for _, text in rows
        for token in [*encode_subwords(library_tokenizer, text), model_a.end_id]
    )
    vocab_rows = model_a.vocabulary.row_of[list(counts)]
    assert len(set(vocab_rows)) == len(counts)
    assert model_a.vocabulary.frequencies[vocab_rows] * (
        counts.total() + 1
    ) == pytest.approx(list(counts.values()))
    assert np.array_equal(model_a.parameters, model_b.parameters)


def test_large_corpus_trains_in_multiple_rounds_with_partition_pruning(
    spark, tokenizer, monkeypatch
):
    shards_per_round = []

    def record_round(model, round_df, *_):
        shards_per_round.append(
            {row.shard for row in round_df.select("shard").collect()}
        )
        assert "PartitionFilters: [isnotnull(wave)" in get_physical_plan(round_df)
        return model.parameters

    monkeypatch.setattr(lm_scoring, "_averaged_copies", record_round)
    docs_df = documents(spark, [(doc_id, "x" * 36) for doc_id in range(240)])
    score_corpus(docs_df, tokenizer, lit(False), TrainingConfig(shard_bytes=2000))
    assert shards_per_round == [{0}, {1, 2, 3}, {4, 5, 6, 7, 8}, {9, 10, 11}]


def test_query_holds_out_one_seventh_and_outperforms_smoothed_bigram(
    spark, library_tokenizer, monkeypatch
):
    results = []
    monkeypatch.setattr(
        queries,
        "score_corpus",
        lambda *args: results.append(score_corpus(*args)) or results[0],
    )
    scores_by_id = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, get_corpus_path()).collect()
    }
    model = results[0][1]
    corpus_rows = pq.read_table(f"{get_corpus_path()}/documents.parquet").to_pylist()
    token_ids = {
        row["doc_id"]: encode_subwords(library_tokenizer, row["text"])
        for row in corpus_rows
    }
    held_out_ids = {
        doc_id for doc_id in token_ids if crc32(str(doc_id).encode()) % 7 == 2
    }
    assert {
        doc_id for doc_id, row in scores_by_id.items() if row.held_out
    } == held_out_ids and scores_by_id.keys() == token_ids.keys()
    for doc_id in sorted(token_ids, key=lambda doc_id: len(token_ids[doc_id]))[:200:20]:
        assert scores_by_id[doc_id].score == pytest.approx(
            reference_log_probability(model, token_ids[doc_id]), rel=1e-5
        )

    def get_bigrams(doc_ids):
        return [
            pair
            for doc_id in doc_ids
            for pair in pairwise([model.end_id, *token_ids[doc_id], model.end_id])
        ]

    train_bigrams = get_bigrams(token_ids.keys() - held_out_ids)
    bigram_counts = Counter(train_bigrams)
    unigram_counts = Counter(first for first, _ in train_bigrams)
    distinct_successors = Counter(first for first, _ in bigram_counts)

    def witten_bell(first, second):
        unigram_prob = (unigram_counts[second] + 1) / (
            len(train_bigrams) + model.end_id + 1
        )
        num_types = max(distinct_successors[first], 1)
        return (bigram_counts[first, second] + num_types * unigram_prob) / (
            unigram_counts[first] + num_types
        )

    bigram_score = sum(
        math.log10(witten_bell(*pair)) for pair in get_bigrams(held_out_ids)
    )
    assert sum(scores_by_id[doc_id].score for doc_id in held_out_ids) > bigram_score


def test_held_out_text_scores_higher_in_order_than_shuffled(spark, tokenizer):
    words = "the quick brown fox jumps over a lazy dog while six men sing".split() * 6
    rng = random.Random(0)
    rows = [(doc_id, " ".join(words[doc_id % 13 :])) for doc_id in range(300)]
    rows += [(-1, " ".join(words)), (-2, " ".join(rng.sample(words, len(words))))]
    config = TrainingConfig(batch_windows=16, shard_bytes=40_000)
    scored_df, model = score_corpus(
        documents(spark, rows), tokenizer, col("doc_id") < 0, config
    )
    shuffled, ordered, *_ = sorted(scored_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert 0 > ordered.score > shuffled.score + 50
    assert score_texts(
        documents(spark, rows[-1:]), tokenizer, model
    ).first().score == pytest.approx(shuffled.score)


@pytest.mark.parametrize(
    ("rows", "held_out_from"),
    [(EDGE_CASE_ROWS, 907), (EDGE_CASE_ROWS[:6], 0), ([], 0)],
    ids=["odd", "untrained", "empty"],
)
def test_scores_every_row_and_baseline_matches_unigram_counts(
    spark, tokenizer, rows, held_out_from
):
    tokenized = [
        (doc_id, (doc_id or 0) >= held_out_from, [*split_words(text), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                round(base_score, 5),
            )
        )
    held_out = col("doc_id") >= held_out_from
    scored_df, model = score_corpus(
        documents(spark, rows), tokenizer, held_out, TrainingConfig(shard_bytes=60_000)
    )
    scored = scored_df.collect()
    rescored = score_texts(documents(spark, rows), tokenizer, model).collect()
    assert sorted(row.score for row in rescored) == pytest.approx(
        sorted(row.score for row in scored), rel=1e-5
    )
    assert Counter(row.doc_id for row in rescored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert Counter((*row[:5], round(row.base_score, 5)) for row in scored) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in scored)
