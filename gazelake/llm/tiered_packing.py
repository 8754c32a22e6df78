"""Pack documents into training sequences of several context lengths, grouped into cost-balanced steps.

Follows Yao et al., "Hierarchical Balance Packing" (2025). Short documents do not need a long context, so each is
routed to the shortest tier it fits in. Tiers are packed from longest to shortest, and gaps in long sequences are
filled from the shorter tiers. Finally, sequences of the same tier and similar attention cost are grouped into steps
to avoid straggler devices. Sequences that do not fill a step within their shard are grouped across shards.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, crc32, lit, shiftright, struct

from gazelake.functions.numbers import integer_divide
from gazelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_offsets,
)
from gazelake.llm.corpus import MIB, Shards, select_id_and_text, broadcast_model
from gazelake.llm.pieces import PIECE_SCHEMA, Piece, TokenizedShard
from gazelake.llm.tokenization import BpeTokenizer
from gazelake.operators.sequences import ROW_CHUNK_BITS, with_running_count
from gazelake.scratch import materialize

# Number of attention cost buckets used to order leftover sequences.
_COST_LEVELS = 256


@dataclass(frozen=True)
class TierConfig:
    """Context lengths in ascending order, and the number of tokens per training step.

    With ``close_gaps``, a gap that one or two whole pieces cannot fill exactly is closed by splitting a piece. Each
    piece is split at most once, and both parts have at least ``min_cut`` tokens unless a single piece has left a
    smaller gap. Without ``close_gaps``, only documents that exceed the longest tier are split.
    """

    lengths: tuple[int, ...] = (512, 1024, 2048)
    step_tokens: int = 32768
    close_gaps: bool = True
    min_cut: int = 16

    def __post_init__(self) -> None:
        if (
            not self.lengths
            or self.lengths[0] < 1
            or list(self.lengths) != sorted(set(self.lengths))
        ):
            raise ValueError("the context lengths must be positive and rising")
        if self.step_tokens < self.lengths[-1]:
            raise ValueError(
                "a step must hold at least one sequence of the longest tier"
            )
        if self.min_cut < 1:
            raise ValueError("a cut must leave at least one id on either side")


def pack_in_tiers(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    end_id: int,
    tiers: TierConfig = TierConfig(),
    shard_bytes: int = 8 * MIB,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack all documents, each followed by ``end_id``, and return one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It is placed at
    ``offset`` in sequence ``sequence_id``, which has its tier's ``context_length`` and belongs to step ``step_id``.
    If ``with_ids`` is set, ``token_ids`` holds the ids as little-endian uint32. ``ids_crc32`` is their checksum.
    A document that fits in a context window has at most two pieces. Each tier has at most one partial step.

    The texts are shuffled once, into random shards of ``shard_bytes`` that are packed independently. This mixes the
    sources and makes the result independent of input partitioning. Ties in length are broken by that random order.
    All rows are packed, including duplicates and null ids. Null or empty text produces only ``end_id``, long texts
    are split without dropping tokens, and empty input gives empty output. Other columns are ignored.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def pack_shard(texts: pa.Table) -> pa.Table:
        shard = TokenizedShard(texts, broadcast_tokenizer.value, end_id)
        sequences = plan_sequences(shard.pieces(tiers.lengths[-1]), tiers)
        contexts, steps = plan_steps(sequences, tiers)
        is_leftover = np.bincount(steps)[steps] < tiers.step_tokens // contexts
        layout = shard.layout(sequences)
        counts = [len(pieces) for pieces in sequences]
        token_ids = np.concatenate(
            [shard.ids(piece) for pieces in sequences for piece in pieces]
        )
        return pa.table(
            {
                **layout,
                "context_length": np.repeat(contexts, counts),
                "step_id": pa.array(
                    np.repeat(shard.corpus_wide(steps), counts),
                    mask=np.repeat(is_leftover, counts),
                ),
                "token_ids": to_binary_array(
                    token_ids, lengths_to_offsets(layout["length"])
                ),
            }
        )

    schema = f"{PIECE_SCHEMA}, context_length long, step_id long, token_ids binary"
    packed = Shards.of(select_id_and_text(docs), shard_bytes).apply(pack_shard, schema)
    leading_cols = ["doc_id", "start", "length"]
    pieces = packed.select(
        *leading_cols,
        crc32("token_ids").alias("ids_crc32"),
        *packed.drop(*leading_cols).columns,
    )
    return _with_cross_shard_steps(
        materialize(pieces if with_ids else pieces.drop("token_ids")), tiers
    )


def _with_cross_shard_steps(pieces: DataFrame, tiers: TierConfig) -> DataFrame:
    """Group sequences that did not fill a step within their shard into cross-shard steps with negative ids.

    The sequences are ranked in chunks using only their piece lengths, and only the leftover pieces are joined.
    """
    context = col("context_length")
    length = col("length")
    leftovers = pieces.where(col("step_id").isNull()).drop("step_id")
    cost = integer_divide(
        F.sum(length * length) * _COST_LEVELS, context * context
    ).alias("cost")
    chunk = struct("cost", shiftright("sequence_id", 32 + ROW_CHUNK_BITS))
    sequences = (
        leftovers.groupBy("context_length", "sequence_id")
        .agg(cost)
        .withColumn("chunk", chunk)
    )
    step_in_tier = integer_divide(
        col("preceding"), integer_divide(lit(tiers.step_tokens), context)
    )
    step_id = -(
        step_in_tier * len(tiers.lengths)
        + array_position(lit(list(tiers.lengths)), context)
    )
    ranked = with_running_count(sequences, ["context_length"], ["sequence_id"])
    steps = ranked.select("sequence_id", step_id.alias("step_id"))
    return pieces.dropna(subset="step_id").unionByName(
        leftovers.join(steps, "sequence_id")
    )


def plan_sequences(pieces: Iterable[Piece], tiers: TierConfig) -> list[list[Piece]]:
    """Pack pieces into sequences from the longest tier to the shortest, filling gaps with pieces from any tier."""
    queues = _TierQueues(tiers)
    for piece in sorted(pieces):
        queues.route(piece, tiers.lengths[-1])
    sequences = []
    for context in reversed(tiers.lengths):
        while queues.waiting[context]:
            sequence = [queues.take_first(context)]
            gap = context - sequence[0].length
            while gap and (piece := queues.take_for(gap)):
                sequence.append(piece)
                gap -= piece.length
            sequences.append(sequence)
    return (
        _merge_underfilled_sequences(sequences, tiers)
        if tiers.close_gaps
        else sequences
    )


def _merge_underfilled_sequences(
    sequences: list[list[Piece]], tiers: TierConfig
) -> list[list[Piece]]:
    """Merge trailing sequences, left underfilled when no pieces remain to split, while they fit the longest tier."""
    while len(sequences) > 1:
        prev_length, last_length = (
            sum(piece.length for piece in pieces) for pieces in sequences[-2:]
        )
        if (
            prev_length in tiers.lengths
            or prev_length + last_length > tiers.lengths[-1]
        ):
            break
        sequences[-2:] = [sequences[-2] + sequences[-1]]
    return sequences


def plan_steps(
    sequences: Sequence[Sequence[Piece]], tiers: TierConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's context length and step. Attention cost is the sum of squared piece lengths."""
    token_counts = [sum(piece.length for piece in pieces) for pieces in sequences]
    costs = [sum(piece.length**2 for piece in pieces) for pieces in sequences]
    contexts = np.array(tiers.lengths)[np.searchsorted(tiers.lengths, token_counts)]
    order = np.lexsort((costs, contexts))
    rank_in_tier = concat_ranges(0, np.diff(run_offsets(contexts[order])))
    steps = np.empty_like(order)
    steps[order] = (
        np.cumsum(
            is_run_start(
                contexts[order], rank_in_tier // (tiers.step_tokens // contexts[order])
            )
        )
        - 1
    )
    return contexts, steps


class _TierQueues:
    """Per-tier queues of pending pieces, shortest first. Split remainders take priority so they do not accumulate."""

    def __init__(self, tiers: TierConfig) -> None:
        self.waiting: dict[int, list[Piece]] = {length: [] for length in tiers.lengths}
        self._margin = tiers.min_cut if tiers.close_gaps else 0
        self._tier_of: dict[Piece, int] = {}
        self._rests: set[Piece] = set()
        self._of_length = np.zeros(tiers.lengths[-1] + 1, np.int64)

    def route(self, piece: Piece, longest: int) -> None:
        """Enqueue a piece in the shortest tier that it fills or leaves a closable gap in, capped at ``longest``."""
        eligible_tiers = [
            size
            for size in self.waiting
            if piece.length == size or piece.length <= size - self._margin
        ]
        self._tier_of[piece] = min([*eligible_tiers, longest])
        insort(self.waiting[self._tier_of[piece]], piece)
        self._of_length[piece.length] += 1

    def take_first(self, context: int) -> Piece:
        remainders = [piece for piece in self._rests if self._tier_of[piece] == context]
        return self._take(max(remainders, default=self.waiting[context][-1]), context)

    def take_for(self, gap: int) -> Piece | None:
        """Dequeue a piece for ``gap``. In order of preference: an exact fit, a remainder, the longer of a pair that
        fits exactly, a piece that leaves a closable gap, a split piece, or the longest piece that fits.
        """
        selected = self._longest_within(gap)
        if self._margin and not self._of_length[gap]:
            remainder = max(
                (piece for piece in self._rests if piece.length <= gap - self._margin),
                default=None,
            )
            whole_piece = remainder or self._longest_within(
                self._longer_of_a_pair(gap) or gap - self._margin
            )
            selected = (
                whole_piece
                or self._longest_uncut(shortest=gap + self._margin)
                or selected
            )
        return selected and self._take(selected, gap)

    def _take(self, piece: Piece, gap: int) -> Piece:
        """Dequeue a piece, return the part that fits in ``gap``, and requeue any remainder."""
        context = self._tier_of.pop(piece)
        del self.waiting[context][bisect_left(self.waiting[context], piece)]
        self._of_length[piece.length] -= 1
        self._rests.discard(piece)
        if piece.length > gap:
            remainder = Piece(piece.length - gap, piece.row, piece.start + gap)
            self.route(remainder, longest=context)
            self._rests.add(remainder)
        return piece._replace(length=min(piece.length, gap))

    def _longest_within(self, gap: int) -> Piece | None:
        bounds = [
            (queue, bisect_right(queue, gap, key=attrgetter("length")))
            for queue in self.waiting.values()
        ]
        return max((queue[end - 1] for queue, end in bounds if end), default=None)

    def _longer_of_a_pair(self, gap: int) -> int:
        counts = self._of_length[: gap + 1]
        is_half = 2 * np.arange(gap + 1) == gap
        return int(
            np.flatnonzero(np.minimum(counts, counts[::-1]) > is_half).max(initial=0)
        )

    def _longest_uncut(self, shortest: int) -> Piece | None:
        candidates = {
            piece
            for queue in self.waiting.values()
            for piece in queue[-len(self._rests) - 1 :]
        }
        return max(
            (piece for piece in candidates - self._rests if piece.length >= shortest),
            default=None,
        )
