"""Test the alignment of two tokenizers against the tokenizer libraries and a byte-by-byte reference."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gazelake.llm import queries
from gazelake.llm.intervals import coalesce
from gazelake.llm.token_alignment import align_tokens, compute_link_statistics
from gazelake.llm.tokenization import get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    get_corpus_path,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a <|endoftext|> b <s> c </s><unk> <0x41>"),
    (2, "the piece model reads \N{LOWER ONE EIGHTH BLOCK} as a space"),
    (3, " "),
    (4, "  indented\n\n\tcode  = 12345678 ;  "),
    (5, "ab" * 500),
    *((doc_id, generate_text(doc_id, 40)) for doc_id in range(10, 40)),
]


class ReferenceAlignment:
    """Align two tokenizations by mapping each byte to the token that contains it in each."""

    def __init__(
        self,
        a_tokenizer: Tokenizer,
        b_tokenizer: SentencePieceProcessor,
        text: str | None,
    ) -> None:
        encoded = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        self.a = encoded.ids
        self.b = b_tokenizer.encode(text or "")
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(b_tokenizer.id_to_piece, self.b)
        ]
        a_byte_to_token = [
            index for index, token in enumerate(encoded.tokens) for _ in token
        ]
        b_byte_to_token = [index for index, token in enumerate(b_bytes) for _ in token]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            self.a = []
            self.b = []
            a_byte_to_token = []
            b_byte_to_token = []
        self.links = sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True)))
        self.pairs = [(self.a[i], self.b[j]) for i, j in self.links]
        groups = []
        for prev_link, link in pairwise([(-1, -1), *self.links]):
            groups += [({}, {})] * (link[0] != prev_link[0] and link[1] != prev_link[1])
            for side, ids, index in zip(groups[-1], (self.a, self.b), link):
                side[index] = str(ids[index])
        self.groups = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        self.counts = len(self.a), len(self.b), len(groups), len(self.links)


@pytest.fixture(scope="module")
def plainly():
    a_tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    return lambda rows: [
        (doc_id, ReferenceAlignment(a_tokenizer, b_tokenizer, text))
        for doc_id, text in rows
    ]


def reference_pairs(alignments) -> dict[tuple[int, int], tuple[int, bool]]:
    counts = Counter(
        pair for _, alignment in alignments for pair in set(alignment.pairs)
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def reference_report(alignments) -> list[tuple]:
    pair_stats = reference_pairs(alignments)
    return [
        (
            doc_id,
            *alignment.counts,
            sum(pair_stats[pair][1] for pair in alignment.pairs),
            sum(pair_stats[pair][0] for pair in alignment.pairs),
        )
        + (sha256(alignment.groups.encode()).hexdigest() if alignment.groups else "",)
        for doc_id, alignment in alignments
    ]


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_matches_brute_force_overlap_check(a_boundaries, b_boundaries):
    a, b = (sorted({0, 30} | boundaries) for boundaries in (a_boundaries, b_boundaries))
    actual = coalesce(np.array(a), np.array(b))
    assert list(zip(actual.a_links, actual.b_links)) == [
        (i, j)
        for i, (a_start, a_end) in enumerate(pairwise(a))
        for j, (b_start, b_end) in enumerate(pairwise(b))
        if a_start < b_end and b_start < a_end
    ]
    assert (
        [a[i] for i in actual.a_groups]
        == [b[j] for j in actual.b_groups]
        == sorted(set(a) & set(b))
    )


def test_links_and_groups_match_reference_on_edge_cases(spark, plainly):
    actual = align_tokens(
        documents(spark, ROWS), queries.load_default_tokenizer_pair()
    ).collect()
    assert to_multiset(
        (*row[:6], tuple(row.a_ids), tuple(row.b_ids), *zip(row.a_links, row.b_links))
        for row in actual
    ) == to_multiset(
        (
            doc_id,
            *alignment.counts,
            alignment.groups,
            tuple(alignment.a),
            tuple(alignment.b),
            *alignment.links,
        )
        for doc_id, alignment in plainly(ROWS)
    )
    assert {row.doc_id for row in actual if not row.n_a} == {900, 901, None, 2}


def test_link_statistics_aggregate_across_blocks(large_scale, plainly):
    statistics = compute_link_statistics(
        documents(large_scale, ROWS).repartition(3),
        queries.load_default_tokenizer_pair(),
        block_bytes=600,
    )
    alignments = plainly(ROWS)
    assert to_multiset(statistics.pairs) == to_multiset(
        (*pair, *stats) for pair, stats in reference_pairs(alignments).items()
    )
    assert to_multiset(statistics.documents) == to_multiset(
        row[:-1] for row in reference_report(alignments)
    )


def test_tokenizer_agreement_query_matches_reference(spark, plainly):
    table = pq.read_table(f"{get_corpus_path()}/documents.parquet")
    expected = reference_report(
        plainly(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert to_multiset(
        queries.tokenizer_agreement(spark, get_corpus_path())
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_reports_zero_counts(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        queries.tokenizer_agreement(spark, str(tmp_path))
    ) == to_multiset((row[0], *[0] * 6, "") for row in rows)


def test_invalid_utf8_yields_no_tokens(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert to_multiset(
        align_tokens(docs, queries.load_default_tokenizer_pair()).select(
            "n_a", "n_b", "groups"
        )
    ) == to_multiset([(0, 0, "")])
