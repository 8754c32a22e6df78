"""Test the BPE automaton against a reference implementation and the tokenizer against the tokenizers library."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gazelake.llm import queries
from gazelake.llm.arrays import flatten_bytes
from gazelake.llm.bpe_automaton import MergeAutomaton
from gazelake.llm.tokenization import (
    decode_documents,
    encode_documents,
    load_tokenizer,
    get_vocabulary_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, get_corpus_path

_EDGE_CASE_FRAGMENTS = [
    *" \n\t'sStdm1!é世　\x85\x1c ٣",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "  ",
]


def split(values, offsets):
    return [values[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def reference_bpe_merge(word: bytes, merges) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        index = 0
        while index < len(tokens) - 1:
            if tuple(tokens[index : index + 2]) == merge:
                tokens[index : index + 2] = [b"".join(merge)]
            index += 1
    return tokens


def random_merges(rng: random.Random) -> list[tuple[bytes, bytes]]:
    tokens, merges = [b"a", b"b", b"c"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe_and_rejects_other_tokenizations(seed):
    rng = random.Random(seed)
    merges = random_merges(rng)
    automaton = MergeAutomaton(merges)
    words = [bytes(rng.choices(b"aabc", k=rng.randrange(30))) for _ in range(300)]
    paths = split(*automaton.paths(*flatten_bytes(pa.array(words))))
    for word, path in zip(words, paths):
        assert [automaton.spellings[label] for label in path] == reference_bpe_merge(
            word, merges
        )
    for labels in itertools.product([*b"abc", *range(256, automaton.none)], repeat=2):
        tokens = [automaton.spellings[label] for label in labels]
        assert automaton.accepts(labels) == (
            reference_bpe_merge(b"".join(tokens), merges) == tokens
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=25,
    )
)
def test_encode_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert split(ids, offsets) == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids, offsets).to_pylist() == texts


def test_decode_matches_library_for_random_ids(tokenizer, library_tokenizer):
    rng = np.random.default_rng(0)
    ids = np.where(
        rng.random(3000) < 0.7,
        rng.integers(0, 256, 3000),
        rng.integers(50200, 50300, 3000),
    )
    offsets = np.arange(0, 3001, 6)
    expected = library_tokenizer.decode_batch(
        split(ids, offsets), skip_special_tokens=False
    )
    assert tokenizer.decode(ids, offsets).to_pylist() == expected


def test_invalid_utf8_decodes_to_replacement_characters(tokenizer):
    # Synthetic input with deliberately invalid UTF-8.
    assert tokenizer.decode(
        *tokenizer.encode(pa.array([b"a\xff\xc3"]))
    ).to_pylist() == ["a��"]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(get_vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier"):
        MergeAutomaton([(b"ab", b"c")])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_documents_round_trip(spark, tokenizer, library_tokenizer, rows):
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    expected = [
        (doc_id, *library_tokenizer.encode(text or "").ids) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, *row.ids) for row in encoded_df.collect()
    ) == to_multiset(expected)
    assert to_multiset(decode_documents(encoded_df, tokenizer)) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -3, 10**6, 65])], "doc_id long, ids array<int>"
    )
    assert to_multiset(decode_documents(encoded_df, tokenizer)) == to_multiset(
        [(1, ""), (2, "ab")]
    )


def test_round_trip_query_hashes_match_library(spark, library_tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{get_corpus_path()}/documents.parquet").to_pylist():
        ids = library_tokenizer.encode(row["text"]).ids
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row["text"]),
            )
        )
    assert to_multiset(
        queries.token_round_trip(spark, get_corpus_path())
    ) == to_multiset(expected)
