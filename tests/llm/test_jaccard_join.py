"""Tests for the prefix-filtered Jaccard join and connected components against a brute-force all-pairs reference."""

import itertools
import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from gazelake.llm import jaccard_join, queries, sql
from gazelake.llm.components import connected_components
from gazelake.llm.jaccard_join import JaccardJoin, cluster_near_duplicates
from gazelake.llm.shingles import SimilarityConfig, choose_min_matches
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    get_corpus_path,
    split_words,
)


def shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_similar_pairs(rows, similarity):
    shingle_sets = sorted(
        (doc_id, frozenset(shingles(text, similarity.words)))
        for doc_id, text in rows
        if doc_id is not None
    )
    pairs = (
        (a, b, len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets, 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and Fraction(*pair[2:]) >= Fraction(str(similarity.threshold))
    ]


def reference_components(edges):
    components = {}
    for src, dst, *_ in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def reference_clusters(rows, similarity):
    component_ids = reference_components(reference_similar_pairs(rows, similarity))
    return to_multiset(
        (
            doc_id,
            len(shingles(text, similarity.words)),
            component_ids.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    )


def make_near_duplicates():
    """Generate variants above and below the similarity threshold, a chain of small edits, and shared boilerplate."""
    rng = random.Random(1)
    boilerplate = generate_text(0, 25)
    texts = [
        apply_random_edits(
            generate_text(seed % 6, 40 + 20 * (seed % 6)), seed, 1 + seed % 4
        )
        for seed in range(90)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, seed: apply_random_edits(text, seed, 1),
        initial=generate_text(77, 90),
    )
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 12)} last{seed}"
        for seed in range(100, 150)
    ]
    texts += [
        " ".join(generate_text(8, 100).split()[:size]) for size in range(60, 100, 3)
    ]
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.5, max_matches=3)],
    ids=str,
)
def test_pairs_and_clusters_match_brute_force(large_scale, similarity):
    rows = make_near_duplicates()
    duplicates = [(1000 + doc_id, text) for doc_id, text in rows[::20]]
    join = JaccardJoin(
        documents(large_scale, rows + duplicates), similarity, shard_bytes=20_000
    )
    assert all(
        row.representative_id == row.doc_id % 1000
        for row in join.representatives().collect()
    )
    assert to_multiset(join.links()) == to_multiset(
        reference_similar_pairs(rows, similarity)
    )
    assert to_multiset(join.classes()) == reference_clusters(
        rows + duplicates, similarity
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases_and_pair_exactly_at_threshold(spark, rows):
    rows = rows and [
        *rows,
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g"),
    ]
    clusters = to_multiset(
        cluster_near_duplicates(documents(spark, rows), shard_bytes=30_000)
    )
    assert clusters == reference_clusters(rows, SimilarityConfig())
    assert not rows or {(2, 5, 1), (3, 3, 3)} <= set(clusters)


def test_large_near_duplicate_cluster_avoids_pairwise_cell_comparison(spark):
    class CountingJoin(JaccardJoin):
        placed = 0

        def _joined(self, assignments_df):
            self.placed += assignments_df.count()
            return super()._joined(assignments_df)

    rows = [
        (seed, apply_random_edits(generate_text(1, 150), seed, 1))
        for seed in range(1500)
    ]
    join = CountingJoin(documents(spark, rows), shard_bytes=200_000)
    assert to_multiset(join.classes().select("component_id")) == {(0,): 1500}
    assert join.placed < 5 * len(
        rows
    ), "pairing its fifty cells would place each document fifty times"


def test_shuffles_text_only_for_candidates_and_splits_skewed_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PARTITIONS_PER_TILE", 2)
    monkeypatch.setattr(jaccard_join, "_SMALLEST_SPLIT_TILE", 1)
    shuffled_rows = {}

    class RecordingJoin(JaccardJoin):
        def _in_tiles(self, sides_df, profiles_df, func, schema):
            shuffled_rows["texts" if "text" in profiles_df.columns else "prefixes"] = (
                sides_df.collect()
            )
            return super()._in_tiles(sides_df, profiles_df, func, schema)

    rng = random.Random(3)
    similarity = SimilarityConfig(4, 0.85)
    rows = [(doc_id, " ".join(rng.choices("abcdefg", k=200))) for doc_id in range(400)]
    rows += [(1000 + doc_id, f"{text} a") for doc_id, text in rows[:20]]
    pairs_df = RecordingJoin(documents(spark, rows), similarity).links()
    assert (
        to_multiset(pairs_df) == to_multiset(reference_similar_pairs(rows, similarity))
        and pairs_df.count() == 20
    )
    assert (
        len({row.doc_id for row in shuffled_rows["prefixes"]}) == len(rows)
        and len(shuffled_rows["texts"]) < 60
    )
    assert max(
        to_multiset((row.one, row.other) for row in shuffled_rows["prefixes"]).values()
    ) < 0.6 * len(rows)


def test_extends_prefix_while_posting_lists_are_short():
    assert choose_min_matches(np.array([2] * 100), size=100, needed=80, most=8) == 8
    assert (
        choose_min_matches(
            np.array([2] * 23 + [5000] * 77), size=100, needed=80, most=8
        )
        == 3
    )
    assert choose_min_matches(np.array([7]), size=1, needed=1, most=8) == 1


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *[(199, leaf) for leaf in range(100, 200)],
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = [
        (node, component_id)
        for node, component_id in reference_components(edges).items()
        if node != component_id
    ]
    assert to_multiset(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == to_multiset(expected)


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_corpus_path()}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(sql.NEAR_DUPLICATES).to_arrow_table()
    assert_tables_equal(queries.near_duplicates(spark, get_corpus_path()), expected)
