"""Test tree contraction and the conversation trie against reference traversals. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from gazelake.llm import queries, tree_contraction
from gazelake.llm.digests import compute_id_list_digests
from gazelake.llm.prefix_trie import build_trie, with_turn_depth
from gazelake.llm.tree_contraction import compute_subtree_sums
from gazelake.scratch import materialize
from tests.llm.corpora import to_multiset, get_corpus_path
from tests.plans import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = "depth chunk prefix size node parent high total is_last turn_digest n_children".split()

EDGE_CASE_TURNS = [
    *[(1, turn, "user", text) for turn, text in enumerate(["hi", "é世", "bye"])],
    *[(2, 10 * turn, "user", text) for turn, text in enumerate(["hi", "é世", "bye"])],
    *[(3, turn, "user", text) for turn, text in enumerate(["é世", "hi", "bye"])],
    *[(4, None, "user", "hi"), (4, -9000, "user", "é世")],
    *[(5, 0, "user", "hi"), (5, 0, "user", "hi")],
    *[(6, 0, None, None), (7, 0, "", ""), (8, 0, "us", "erhi"), (9, 0, "user:hi", "")],
    *[
        (10, 1, "user", "one"),
        (10, 1, "user", "other"),
        (11, 4, "user", "other"),
        (11, 4, "user", "one"),
    ],
    *[
        (-3, 0, "user", "x" * 200_000),
        (2**63 - 1, 0, "user", "x" * 200_000),
        (None, 0, "user", "hi"),
    ],
]


def reference_report(rows, turnless=()) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        _, turn, role, text = row
        return (
            turn is not None,
            turn or 0,
            sha256(f"{len(role.encode())}:{role}:{text}".encode()).digest(),
        )

    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    normalized_rows = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, role, text in sorted(normalized_rows, key=sort_key):
        conversations[conv_id] += ((role, text),)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        (
            conv_ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
        )
        + (
            saved_bytes[node],
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if conversations[conv_id] == node
                ).encode()
            ).hexdigest(),
        )
        for node, conv_ids in ids_by_prefix.items()
    ]


def test_subtree_sums_converge_in_few_rounds_for_varied_tree_shapes(
    large_scale, monkeypatch
):
    rng = random.Random(1)
    parents = {0: None, 1000: None, 2000: None, 3000: None, -7: None}
    parents |= {node: node - 1 for node in range(1, 300)}
    parents |= dict.fromkeys(range(1001, 1300), 1000)
    parents |= {
        node: rng.randrange(max(2000, node - 6), node) for node in range(2001, 2300)
    }
    parents |= {node: (node - 1) // 2 * 2 for node in range(3001, 3300)}
    values = {node: rng.choice([None, *range(-5, 20)]) for node in parents}
    totals, sizes = Counter(), Counter()
    for node in parents:
        ancestor = node
        while ancestor is not None:
            totals[ancestor] += values[node] or 0
            sizes[ancestor] += 1
            ancestor = parents[ancestor]

    materialized_dfs = []
    monkeypatch.setattr(
        tree_contraction,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    rows = [(node, parent, values[node]) for node, parent in parents.items()]
    nodes = large_scale.createDataFrame(rows, "node long, parent long, removed long")
    actual = compute_subtree_sums(nodes, {"total": col("removed"), "size": lit(1)})
    child_counts = Counter(parents.values())
    assert to_multiset(actual) == to_multiset(
        (*row, child_counts[row[0]], totals[row[0]], sizes[row[0]]) for row in rows
    )
    assert len(materialized_dfs) <= 2 * 14
    assert sum("original" in df.columns for df in materialized_dfs) == 1
    assert (
        max(
            len({file.rpartition("/")[0] for file in df.inputFiles()})
            for df in (*materialized_dfs, actual)
        )
        <= 2
    )


def test_subtree_sums_reject_cycles(spark):
    nodes = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, 1)], "node long, parent long"
    )
    with pytest.raises(ValueError, match="forest"):
        compute_subtree_sums(nodes, {"size": lit(1)})


def test_edge_case_conversations_match_reference_trie(large_scale):
    conversations = large_scale.createDataFrame(EDGE_CASE_TURNS, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    all_ids = large_scale.createDataFrame(
        [(40,), (40,), (-8,), (1,), (None,)], "conv_id long"
    )
    trie = build_trie(conversations.repartition(5), all_ids)
    assert to_multiset(queries.trie_report(trie)) == to_multiset(
        reference_report(EDGE_CASE_TURNS, turnless=[40, -8])
    )

    stored_turns = trie.with_turns(conversations).collect()
    total_bytes = sum(
        len((text or "").encode())
        for conv_id, _, _, text in EDGE_CASE_TURNS
        if conv_id is not None
    )
    assert len(stored_turns) == trie.nodes.count() - 1
    saved_bytes = trie.nodes.where("depth = 0").first().saved_bytes
    assert (
        sum(len(node.text.encode()) for node in stored_turns) + saved_bytes
        == total_bytes
    )


def test_multi_chunk_and_single_chunk_conversations_share_prefixes(spark):
    rng = random.Random(2)
    rows = [
        (conv_id, turn * spacing, "user", "same" if turn < 12 else rng.choice("ab"))
        for conv_id, spacing in enumerate([1, 1500, 5000] * 8)
        for turn in range(rng.randint(10, 16))
    ]
    trie = build_trie(spark.createDataFrame(rows, SCHEMA), chunk_turns=11)
    assert to_multiset(queries.trie_report(trie)) == to_multiset(reference_report(rows))


def test_edge_case_conversations_match_reference_with_single_turn_chunks(large_scale):
    trie = build_trie(
        large_scale.createDataFrame(EDGE_CASE_TURNS, SCHEMA), chunk_turns=1
    )
    assert to_multiset(queries.trie_report(trie)) == to_multiset(
        reference_report(EDGE_CASE_TURNS)
    )


def test_chunk_size_is_bounded_regardless_of_turn_numbers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(0, None, "user", "again")] * 600
    rows += [(1, 7, "user", f"{i:03d}") for i in range(600)]
    rows += [(2, i << 40, "user", "far apart") for i in range(600)]
    turns = session.createDataFrame(random.Random(3).sample(rows, len(rows)), SCHEMA)
    actual = (
        with_turn_depth(turns, ["text"], chunk_turns=50)
        .sort("conv_id", "depth")
        .collect()
    )
    assert [(row.conv_id, row.turn, row.role, row.text) for row in actual] == rows
    assert [(row.depth, row.is_last) for row in actual] == [
        (depth, depth == 600) for depth in range(1, 601)
    ] * 3
    chunk_sizes = Counter((row.conv_id, row.chunk) for row in actual)
    assert (
        max(chunk_sizes.values()) <= 50
        and len(chunk_sizes) < 2 * len(rows) / 50
        and list(chunk_sizes) == sorted(chunk_sizes)
    )


def test_turn_depth_uses_one_shuffle_for_short_conversations(large_scale):
    plan = get_physical_plan(
        with_turn_depth(large_scale.createDataFrame(EDGE_CASE_TURNS, SCHEMA), ["text"])
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_shared_prefixes_query_matches_reference_trie(spark):
    rows = [
        tuple(row.values())
        for row in pq.read_table(
            f"{get_corpus_path()}/conversations.parquet"
        ).to_pylist()
    ]
    assert to_multiset(
        queries.shared_prefixes(spark, get_corpus_path())
    ) == to_multiset(reference_report(rows))


def test_empty_input_yields_at_most_a_root_node(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert queries.trie_report(build_trie(empty_df)).count() == 0
    root_only_report = queries.trie_report(
        build_trie(empty_df, spark.range(3).toDF("conv_id"))
    )
    assert to_multiset(root_only_report) == to_multiset(
        reference_report([], turnless=range(3))
    )


def test_id_list_digest_of_group_spanning_many_chunks(spark):
    df = spark.range(-9000, 30_000).select(
        least(F.abs("id"), lit(2)).alias("group"), "id"
    )
    ids_by_group = {
        0: [0],
        1: [-1, 1],
        2: [i for i in range(-9000, 30_000) if abs(i) > 1],
    }
    expected = {
        group: sha256(",".join(map(str, ids)).encode()).hexdigest()
        for group, ids in ids_by_group.items()
    }
    assert dict(compute_id_list_digests(df, "group", "id").collect()) == expected
