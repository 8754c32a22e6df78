"""Shared utilities for sequence packing: tokenize a shard's documents and split them into sequence-sized pieces."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gazelake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    iter_chunk_slices,
)
from gazelake.llm.corpus import MIB
from gazelake.llm.tokenization import BpeTokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in the shard's document ``row``. Pieces sort by length."""

    length: int
    row: int
    start: int


class TokenizedShard:
    """The token ids of a shard's documents, with ``end_id`` appended to each document."""

    def __init__(self, shard: pa.Table, tokenizer: BpeTokenizer, end_id: int) -> None:
        self.number = shard["shard"][0].as_py()
        self._doc_ids = shard["doc_id"]
        self._ids: list[np.ndarray] = []
        # Encode in batches, because tokenization uses 20 times the memory of the input text.
        for batch_slice in iter_chunk_slices(flatten_bytes(shard["text"])[1], 2 * MIB):
            ids, offsets = tokenizer.encode(shard["text"][batch_slice])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            self._ids += np.split(
                terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
            )
        self._lengths = np.array([len(ids) for ids in self._ids])

    def pieces(self, max_length: int) -> Iterator[Piece]:
        """Split each document into pieces of ``max_length`` tokens. A document's last piece may be shorter."""
        for row, num_tokens in enumerate(self._lengths.tolist()):
            for start in range(0, num_tokens, max_length):
                yield Piece(min(max_length, num_tokens - start), row, start)

    def ids(self, piece: Piece) -> np.ndarray:
        """Return a piece's token ids as little-endian uint32."""
        return self._ids[piece.row][piece.start : piece.start + piece.length]

    def corpus_wide(self, local_ids: np.ndarray) -> np.ndarray:
        """Convert shard-local ids to globally unique ids."""
        return (self.number << 32) + local_ids

    def layout(
        self, sequences: Sequence[Sequence[Piece]]
    ) -> dict[str, np.ndarray | pa.ChunkedArray]:
        """Build the ``PIECE_SCHEMA`` columns, with one row per piece in sequence order."""
        length, row, start = np.array(
            [piece for pieces in sequences for piece in pieces]
        ).T
        piece_counts = np.array([len(pieces) for pieces in sequences])
        token_offsets = lengths_to_offsets(length)
        return {
            "doc_id": self._doc_ids.take(row),
            "start": start,
            "length": length,
            "doc_tokens": self._lengths[row],
            "sequence_id": self.corpus_wide(segment_ids(piece_counts)),
            "offset": token_offsets[:-1]
            - np.repeat(
                token_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
            ),
        }
