"""Tests that tiered and best-fit packing preserve every token, limit padding and match reference implementations."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gazelake.llm import queries
from gazelake.llm.pieces import Piece
from gazelake.llm.tiered_packing import (
    TierConfig,
    pack_in_tiers,
    plan_sequences,
    plan_steps,
)
from gazelake.llm.token_files import Block, best_fit_decreasing, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    get_corpus_path,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(200)],
]


def expected_tokens(library_tokenizer, rows):
    tokenized = [
        (doc_id, [*library_tokenizer.encode(text or "").ids, 1])
        for doc_id, text in rows
    ]
    return to_multiset(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized
        for indexed_token in enumerate(ids)
    )


def unpack_tokens(pieces, get_ids):
    return to_multiset(
        (p.doc_id, p.doc_tokens, *indexed_token)
        for p in pieces
        for indexed_token in enumerate(get_ids(p).tolist(), p.start)
    )


def get_contiguous_lengths(pieces) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def make_pieces(lengths):
    return [Piece(length, row, 0) for row, length in enumerate(lengths)]


def get_piece_lengths(sequences):
    return [[piece.length for piece in pieces] for pieces in sequences]


def test_fills_long_sequences_from_shorter_tiers_and_keeps_remainder_short():
    pieces = make_pieces([13, 10, 7, 5, 3, 3, 2, 2])
    without_splits = plan_sequences(pieces, TierConfig((4, 8, 16), close_gaps=False))
    assert get_piece_lengths(without_splits) == [[13, 3], [10, 5], [7], [3], [2, 2]]
    with_splits = plan_sequences(pieces, TierConfig((4, 8, 16), min_cut=1))
    assert get_piece_lengths(with_splits) == [[13, 3], [10, 5, 1], [6, 2], [3, 1], [1]]
    assert get_piece_lengths(
        plan_sequences(pieces, TierConfig((4, 8, 16), min_cut=2))
    ) == [[13, 3], [10, 3, 3], [5, 2], [4], [2]]


def reference_packing(pieces, tiers):
    """Apply the same packing rules as plan_sequences, using a brute-force search over all pending pieces."""

    def choose_tier(length, max_length):
        fillable_sizes = [
            size
            for size in tiers.lengths
            if size == length or size - length >= tiers.min_cut
        ]
        return min([*fillable_sizes, max_length])

    pending = {piece: choose_tier(piece.length, tiers.lengths[-1]) for piece in pieces}
    split_rows = set()
    sequences = []
    while pending:
        gap, _, piece = max(
            (size, piece.row in split_rows, piece) for piece, size in pending.items()
        )
        sequences.append([])
        while piece:
            size = pending.pop(piece)
            if piece.length > gap:
                split_rows.add(piece.row)
                pending[Piece(piece.length - gap, piece.row, piece.start + gap)] = (
                    choose_tier(piece.length - gap, size)
                )
            sequences[-1].append(piece._replace(length=min(piece.length, gap)))
            gap -= sequences[-1][-1].length
            splittable = [
                p
                for p in pending
                if gap and p.row not in split_rows and p.length - gap >= tiers.min_cut
            ]
            length_counts = Counter(p.length for p in pending)
            piece = (
                max((p for p in pending if p.length == gap), default=None)
                or max(
                    (
                        p
                        for p in pending
                        if p.row in split_rows and p.length <= gap - tiers.min_cut
                    ),
                    default=None,
                )
                or max(
                    (
                        p
                        for p in pending
                        if length_counts[gap - p.length] > (2 * p.length == gap)
                    ),
                    default=None,
                )
                or max(
                    (p for p in pending if p.length <= gap - tiers.min_cut),
                    default=None,
                )
                or max(splittable, default=None)
                or max((p for p in pending if p.length <= gap), default=None)
            )
    while (
        len(tail_lengths := [*map(sum, get_piece_lengths(sequences[-2:]))]) == 2
        and tail_lengths[0] not in tiers.lengths
    ):
        if sum(tail_lengths) > tiers.lengths[-1]:
            break
        sequences.append(sequences.pop(-2) + sequences.pop())
    return sequences


@pytest.mark.parametrize("min_cut", [1, 3, 9])
def test_plan_sequences_matches_brute_force(min_cut):
    rng = random.Random(min_cut)
    tiers = TierConfig((16, 32, 64), min_cut=min_cut)
    for count in (5, 30, 300):
        pieces = make_pieces(
            [min(64, 1 + int(rng.expovariate(1 / 20))) for _ in range(count)]
        )
        assert plan_sequences(pieces, tiers) == reference_packing(pieces, tiers)


def test_plan_steps_groups_sequences_by_tier_and_cost():
    sequences = [
        make_pieces(lengths) for lengths in ([8], [4, 4], [7, 1], [4], [5, 3], [2, 2])
    ]
    context_lengths, steps = plan_steps(sequences, TierConfig((4, 8), step_tokens=16))
    assert context_lengths.tolist() == [8, 8, 8, 4, 8, 4]
    assert steps.tolist() == [2, 1, 2, 0, 1, 0]


def test_tiered_packing_emits_each_token_once_regardless_of_partitioning(
    spark, tokenizer, library_tokenizer
):
    docs_df = documents(spark, ROWS)
    tiers = TierConfig((32, 64, 128), step_tokens=512, min_cut=1)
    pieces = pack_in_tiers(docs_df, tokenizer, 1, tiers, shard_bytes=100_000).collect()
    assert unpack_tokens(
        pieces, lambda piece: np.frombuffer(piece.token_ids, "<u4")
    ) == expected_tokens(library_tokenizer, ROWS)
    lengths = get_contiguous_lengths(pieces)
    context_lengths = {piece.sequence_id: piece.context_length for piece in pieces}
    assert all(
        lengths[sequence_id] <= context
        for sequence_id, context in context_lengths.items()
    )
    assert sum(
        lengths[sequence_id] < context
        for sequence_id, context in context_lengths.items()
    ) <= len({s >> 32 for s in lengths})
    assert to_multiset(
        pack_in_tiers(docs_df.repartition(5), tokenizer, 1, tiers, shard_bytes=100_000)
    ) == to_multiset(pieces)


def test_sharded_packing_limits_partial_steps_and_document_fragmentation(
    large_scale, tokenizer
):
    docs_df = large_scale.read.parquet(f"{get_corpus_path()}/documents.parquet")
    tiers = TierConfig()
    pieces = pack_in_tiers(
        docs_df, tokenizer, 1, tiers, shard_bytes=500_000, with_ids=False
    ).collect()
    lengths = get_contiguous_lengths(pieces)
    assert len({sequence_id >> 32 for sequence_id in lengths}) > 4
    assignments = {
        (piece.step_id, piece.context_length, piece.sequence_id) for piece in pieces
    }
    step_sizes = Counter((step, context) for step, context, _ in assignments)
    assert len(assignments) == len(lengths) and len(step_sizes) == len(
        {step for step, _ in step_sizes}
    )
    partial_steps = Counter(
        context
        for (_, context), count in step_sizes.items()
        if count * context != tiers.step_tokens
    )
    assert set(partial_steps.values()) <= {1}
    short_doc_pieces = [piece for piece in pieces if piece.doc_tokens <= 2048]
    assert max(Counter(piece.doc_id for piece in short_doc_pieces).values()) == 2
    assert sum(
        piece.length < min(tiers.min_cut, piece.doc_tokens)
        for piece in short_doc_pieces
    ) < 0.01 * len(short_doc_pieces)
    assert sum(lengths.values()) > 0.99 * sum(context for _, context, _ in assignments)


def test_packing_query_leaves_little_padding(spark, library_tokenizer):
    packed_df = queries.packed_pieces(spark, get_corpus_path())
    assert packed_df.columns[:7] == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    pieces = packed_df.collect()
    texts = dict(
        spark.read.parquet(f"{get_corpus_path()}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for piece in pieces[::10]:
        ids = np.array([*library_tokenizer.encode(texts[piece.doc_id]).ids, 1], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    lengths = get_contiguous_lengths(pieces).values()
    assert sum(length not in (512, 1024, 2048) for length in lengths) <= 1

    token_counts = [
        len(library_tokenizer.encode(text).ids) + 1 for text in texts.values()
    ]
    input_pieces = make_pieces(
        [
            min(2048, count - start)
            for count in token_counts
            for start in range(0, count, 2048)
        ]
    )
    assert sorted(lengths) == sorted(
        map(sum, get_piece_lengths(reference_packing(input_pieces, TierConfig())))
    )


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_decreasing_matches_brute_force(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    packed = get_piece_lengths(best_fit_decreasing(make_pieces(lengths), capacity))
    assert sorted(capacity - sum(sequence) for sequence in packed) == sorted(
        remaining_capacities
    )


def test_block_records_segment_boundaries_and_padding():
    block = Block.of(
        [[np.array([5, 6, 7]), np.array([8, 9])], [np.array([4, 4, 4])]],
        5,
        np.uint16(1),
    )
    assert block.input_ids.tolist() == [[5, 6, 7, 8, 9], [4, 4, 4, 1, 1]]
    assert (block.lengths.tolist(), block.cu_seqlens.tolist()) == (
        [5, 3],
        [0, 3, 5, 8, 10],
    )
    assert block.position_ids().tolist() == [[0, 1, 2, 0, 1], [0, 1, 2, 0, 1]]


def test_token_files_round_trip_and_split_only_oversized_documents(
    spark, tokenizer, library_tokenizer, tmp_path
):
    output_dir = str(tmp_path / "token files")
    version = write_token_files(
        documents(spark, ROWS),
        tokenizer,
        output_dir,
        1,
        context=100,
        shard_bytes=100_000,
    )
    pieces = version.read("index").collect()
    blocks = {
        name: Block.read(version.path(f"blocks/{name}"))
        for name in {piece.block for piece in pieces}
    }
    positions = {name: block.position_ids() for name, block in blocks.items()}

    def get_block_slice(piece):
        return piece.block_row, slice(piece.offset, piece.offset + piece.length)

    stored_tokens = unpack_tokens(
        pieces, lambda piece: blocks[piece.block].input_ids[get_block_slice(piece)]
    )
    assert len(blocks) > 1 and stored_tokens == expected_tokens(library_tokenizer, ROWS)
    lengths = get_contiguous_lengths(pieces)
    for piece in pieces:
        block = blocks[piece.block]
        assert piece.length == min(100, piece.doc_tokens - piece.start)
        assert positions[piece.block][get_block_slice(piece)].tolist() == list(
            range(piece.length)
        )
        assert piece.ids_crc32 == zlib.crc32(
            block.input_ids[get_block_slice(piece)].astype("<u4")
        )
        assert (
            block.lengths[piece.block_row] == lengths[piece.sequence_id]
            and block.input_ids.dtype == np.uint16
        )


def test_empty_input_produces_no_pieces(spark, tokenizer, tmp_path):
    assert pack_in_tiers(documents(spark, []), tokenizer, 1).count() == 0
    assert (
        write_token_files(documents(spark, []), tokenizer, str(tmp_path), 1)
        .read("index")
        .count()
        == 0
    )
