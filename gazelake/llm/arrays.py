"""Helpers for ragged arrays: variable-length sequences stored as a flat values array plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_FINAL_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements with equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixer in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * HASH_MULTIPLIER
    values = (values ^ (values >> 27)) * _FINAL_MULTIPLIER
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, including ``padding`` zero-filled positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray((len(data) + padding,), "<u8", padded, strides=(1,))


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string or binary column, which must not contain nulls."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and offsets of a list column, treating null lists as empty."""
    lists = to_contiguous_array(lists)
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each sequence."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totalling about ``chunk_size`` elements, never splitting a sequence."""
    boundaries = run_offsets(offsets[:-1] // chunk_size).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with equal keys, merging runs across batch boundaries."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(*[batch[key].to_numpy() for key in keys])
        )
    )
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(runs, lambda run: run[:1].select(keys))
    )
