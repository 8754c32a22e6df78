"""Training-ready token id files, packed with best-fit decreasing to avoid splitting documents unnecessarily.

The packing follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Each shard of the
corpus becomes one uncompressed ``.npz`` file, a *block*, and a Parquet index records the location of every piece.
Block writes are atomic and idempotent, so task retries are safe.
"""

import io
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gazelake.llm.corpus import MIB, Shards, select_id_and_text, broadcast_model
from gazelake.llm.pieces import PIECE_SCHEMA, Piece, TokenizedShard
from gazelake.llm.tokenization import BpeTokenizer
from gazelake.sources.named_files import qualify_path, read_file, write_file
from gazelake.sources.outputs import Output, Version


@dataclass(frozen=True)
class Block:
    """Packed sequences, one per row of ``input_ids``. ``lengths`` holds each row's length before padding.

    ``cu_seqlens`` holds the cumulative segment lengths over the flattened matrix, starting at 0, as attention
    kernels expect. A segment is a piece of a document or a row's padding. ``position_resets`` is a bitmask with
    one bit per id, packed along the rows and set at the start of each segment.
    """

    input_ids: np.ndarray
    lengths: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    @classmethod
    def of(
        cls,
        sequences: Sequence[Sequence[np.ndarray]],
        context: int,
        pad_id: np.unsignedinteger,
    ) -> "Block":
        input_ids = np.full((len(sequences), context), pad_id)
        lengths = np.zeros(len(sequences), np.int32)
        resets = np.zeros(input_ids.shape, bool)
        for row, segments in enumerate(sequences):
            offsets = np.cumsum([0, *map(len, segments)])
            lengths[row] = offsets[-1]
            input_ids[row, : offsets[-1]] = np.concatenate(segments)
            resets[row, offsets[offsets < context]] = True
        cu_seqlens = np.append(np.flatnonzero(resets), resets.size).astype(np.int32)
        return cls(input_ids, lengths, cu_seqlens, np.packbits(resets, axis=1))

    @classmethod
    def read(cls, path: str) -> "Block":
        return cls(**np.load(io.BytesIO(read_file(path))))

    def write(self, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        write_file(path, [buffer.getbuffer()])

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.input_ids.shape[1])
        resets = np.unpackbits(self.position_resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


def write_token_files(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    out_dir: str,
    eos_id: int,
    context: int = 2048,
    shard_bytes: int = 8 * MIB,
) -> Version:
    """Tokenize all documents, append ``eos_id`` to each, and publish the packed ``blocks`` and their ``index``.

    The index has one row per piece: ``length`` ids starting at ``start``, out of the document's ``doc_tokens``, are
    stored at ``offset`` in row ``block_row`` of the file ``block``. That row is sequence ``sequence_id``, and
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. Rows are padded with ``eos_id``, and
    ids are stored as uint16 if the vocabulary fits. ``out_dir`` must be writable by both Spark and PyArrow.

    Every row is packed, including duplicates and null ids, and the result is independent of the input partitioning.
    Length ties are broken in a deterministic pseudorandom order. A null or empty text becomes just ``eos_id``.
    Only texts longer than ``context`` are split, and no tokens are dropped. Empty input gives an empty index.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_model(spark, tokenizer)
    pad_id = (
        np.uint16(eos_id)
        if max(tokenizer.size - 1, eos_id) < 2**16
        else np.uint32(eos_id)
    )
    with Output(spark, out_dir).publish() as version:
        blocks_dir = qualify_path(spark, version.path("blocks"))
        # Fail fast, before tokenizing, if PyArrow cannot write to the output directory.
        write_file(
            qualify_path(spark, version.path("context")), [str(context).encode()]
        )

        def write_block(texts: pa.Table) -> pa.Table:
            shard = TokenizedShard(texts, tokenizer_bc.value, eos_id)
            sequences = best_fit_decreasing(shard.pieces(context), context)
            segments = [[shard.ids(piece) for piece in pieces] for pieces in sequences]
            name = f"block-{shard.number:08d}.npz"
            layout = shard.layout(sequences)
            Block.of(segments, context, pad_id).write(f"{blocks_dir}/{name}")
            checksums = [zlib.crc32(ids) for row in segments for ids in row]
            block_row = layout["sequence_id"] - layout["sequence_id"][0]
            return pa.table(
                layout
                | {
                    "ids_crc32": checksums,
                    "block": [name] * len(checksums),
                    "block_row": block_row,
                }
            )

        schema = f"{PIECE_SCHEMA}, ids_crc32 long, block string, block_row long"
        version.write(
            "index",
            Shards.of(select_id_and_text(docs), shard_bytes).apply(write_block, schema),
        )
    return version


def best_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> list[list[Piece]]:
    """Pack pieces longest first, adding each to the fullest sequence it fits in, or to a new one if none fits."""
    sequences: list[list[Piece]] = []
    open_sequences = _CapacitySegmentTree(capacity)
    for piece in sorted(pieces, reverse=True):
        if remaining := open_sequences.smallest_from(piece.length):
            sequence = open_sequences.take(remaining)
        else:
            remaining, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(piece)
        if remaining > piece.length:
            open_sequences.put(remaining - piece.length, sequence)
    return sequences


class _CapacitySegmentTree:
    """Open sequences indexed by remaining capacity, using a range-maximum segment tree.

    There is one leaf per possible capacity, so search time is independent of the number of open sequences.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def smallest_from(self, min_capacity: int) -> int:
        """Return the smallest remaining capacity that is at least ``min_capacity``, or 0 if there is none."""
        if self._largest[1] < min_capacity:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= min_capacity else 2 * node + 1
        return node - self._leaves

    def put(self, remaining: int, sequence: list[Piece]) -> None:
        self._sequences[remaining].append(sequence)
        self._refresh(remaining)

    def take(self, remaining: int) -> list[Piece]:
        sequence = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._sequences[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
