"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force sliding window."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gazelake.llm import queries, routing, substring_dedup
from gazelake.llm.substring_dedup import remove_repeated_substrings
from gazelake.llm.suffix_arrays import (
    compute_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    get_corpus_path,
)

_REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcabcabcab"]), max_size=60
).map(b"".join)


def reference_substring_dedup(rows, length):
    rows, min_doc_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window |= {
            data[start : start + length]: doc_id
            for start in range(len(data) - length + 1)
        }
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(data), tuple(map(tuple, spans.tolist())), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def run_substring_dedup(docs, **options):
    rows = remove_repeated_substrings(docs, **options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.remaining))
        for row in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(_REPETITIVE_BYTES | st.binary(), st.sampled_from([1, 9, 20, 1000]))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([b"", *prefixes])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_merged_runs_are_sorted():
    rng = random.Random(0)
    record_dtype = np.dtype([("key", "S3"), ("run", "<i8")])
    keys = [
        sorted(bytes(rng.choices(b"\0a\xff", k=3)) for _ in range(run * 4))
        for run in range(7)
    ]
    merged = merge_sorted(
        [np.array([(key, run) for key in keys[run]], record_dtype) for run in range(7)],
        "key",
    )
    assert [key.ljust(3, b"\0") for key in merged["key"]] == sorted(
        itertools.chain(*keys)
    )
    assert np.bincount(merged["run"]).tolist() == [len(run) for run in keys]


@pytest.mark.parametrize(
    ("length", "crowd", "fan_out"), [(50, 256, 99), (50, 2, 99), (13, 4, 3), (1, 8, 99)]
)
def test_removes_duplicates_within_and_across_shards(
    large_scale, monkeypatch, length, crowd, fan_out
):
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    shared_text = generate_text(0, 40)
    rows = [
        (
            seed,
            f"{generate_text(seed, seed % 30)} {shared_text[seed % 7 :]} {generate_text(-seed, 9)}",
        )
        for seed in range(1, 60)
    ]
    rows += [
        (100 + seed, apply_random_edits(generate_text(99, 300), seed, seed))
        for seed in range(12)
    ]
    rows += [
        (200, "é" * 5000),
        (201, "xé" + "é" * 30),
        (202, shared_text[:30]),
        (203, shared_text[30:60]),
        (204, shared_text[:50]),
    ]
    actual = run_substring_dedup(
        documents(large_scale, rows), length=length, shard_bytes=16_000, crowd=crowd
    )
    assert actual == to_multiset(reference_substring_dedup(rows, length))


def test_passages_larger_than_input_run_in_waves_that_delete_scratch_files(
    spark, monkeypatch
):
    scratch_files = []
    leftover_file_counts = []
    materialize = substring_dedup.materialize

    def spy_materialize(df):
        assert "content" not in df.columns
        materialized_df = materialize(df)
        if "windows" in df.columns:
            leftover_file_counts.append(sum(map(os.path.exists, scratch_files)))
            scratch_files.extend(
                path.removeprefix("file://") for path in materialized_df.inputFiles()
            )
            assert os.path.exists(scratch_files[-1])
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", spy_materialize)
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_SHARDS", 1)
    rng = random.Random(0)
    sentences = [generate_text(seed, 16) for seed in range(40)]
    rows = [(doc_id, " ".join(rng.choices(sentences, k=6))) for doc_id in range(80)]
    assert run_substring_dedup(
        documents(spark, rows), shard_bytes=16_000
    ) == to_multiset(reference_substring_dedup(rows, 50))
    assert len(leftover_file_counts) > 1 and not any(leftover_file_counts)


def test_extra_waves_do_not_rescan_input(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    wave_flags = []
    excerpt_bytes = []
    materialize = substring_dedup.materialize

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_materialize(df):
        materialized_df = materialize(df)
        wave_flags.append("windows" in df.columns)
        if "excerpt" in df.columns:
            excerpt_bytes.extend(len(row.excerpt) for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", spy_materialize)
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_SHARDS", 1)
    rng = random.Random(0)
    sentences = [generate_text(seed, 16) for seed in range(40)]
    rows = [
        (doc_id, " ".join(rng.choices(sentences, k=6 if doc_id else 90)))
        for doc_id in range(80)
    ]
    docs = documents(spark, rows)
    assert run_substring_dedup(
        docs.mapInArrow(count_rows, docs.schema), shard_bytes=16_000
    ) == to_multiset(reference_substring_dedup(rows, 50))
    # The input is scanned three times: to size the shards, find the passages, and remove the duplicates.
    assert sum(wave_flags) > 1 and rows_read.value == 3 * len(rows)
    assert 0 < sum(excerpt_bytes) <= 1.03 * sum(len(text.encode()) for _, text in rows)


def test_frequent_passages_stay_salted_only_if_they_exceed_shard_size(spark):
    small_key, oversized_key = -3 << 32, 5 << 32
    rows = [
        (60, small_key, True),
        (61, small_key + 1, True),
        (600, oversized_key, True),
        (601, oversized_key + 1, True),
        (70, oversized_key, False),
    ]
    extents = spark.createDataFrame(rows, "size long, home long, spread boolean")
    expected = [(60, small_key, False), (61, small_key, False), *rows[2:]]
    assert to_multiset(
        substring_dedup._salt_only_oversized_homes(extents, 1000)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (906, generate_text(5, 60)), (999, generate_text(907, 9000))],
        [],
    ],
    ids=["odd", "empty"],
)
def test_edge_case_rows_match_reference(spark, rows):
    assert run_substring_dedup(
        documents(spark, rows), shard_bytes=60_000
    ) == to_multiset(reference_substring_dedup(rows, 50))


def test_repeated_passages_query_matches_reference(spark):
    corpus = pq.read_table(f"{get_corpus_path()}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_substring_dedup(
            list(zip(corpus["doc_id"], corpus["text"])), 50
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, get_corpus_path())
    ) == to_multiset(expected)
