"""NumPy implementations of suffix arrays, longest common prefix (LCP) arrays, and merging of sorted suffixes."""

from collections.abc import Sequence

import numpy as np

from gazelake.llm.arrays import sliding_uint64, is_run_start


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``data``, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes with the same first
    ``h`` bytes form a group. Each pass sorts every group by the rank of the suffix ``h`` bytes later, which doubles
    ``h``. A suffix in a singleton group is already in its final position, so later passes skip it.
    """
    size = len(data)
    order, is_group_start, prefix_length = _sort_by_first_bytes(data)
    # A group's rank is its 1-based start index. The empty suffix has rank 0 and sorts first.
    ranks = np.zeros(size + 1, np.min_scalar_type(size))
    indices, suffixes = np.arange(size), order
    while prefix_length < depth and len(indices):
        ranks[suffixes] = np.maximum.accumulate(indices * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = np.cumsum(is_group_start[unsorted]) * (size + 1) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        # The keys are already sorted except within groups, which the merge-based stable sort exploits.
        key_order = np.argsort(keys, kind="stable")
        order[indices] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        prefix_length = 2 * prefix_length
    return order


def _sort_by_first_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort by the longest prefix that packs into an int64 with its position. Return (order, group starts, length)."""
    position_bits = len(data).bit_length()
    prefix_length = (62 - position_bits) // 8
    digits = np.concatenate(
        [data.astype(np.int16) + 1, np.zeros(prefix_length, np.int16)]
    )
    keys = np.zeros(len(data), np.int64)
    for offset in range(prefix_length):
        keys *= 257
        keys += digits[offset : offset + len(data)]
    packed = np.sort(keys << position_bits | np.arange(len(data)))
    return (
        packed & ((1 << position_bits) - 1),
        is_run_start(packed >> position_bits),
        prefix_length,
    )


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``limit`` bytes.

    As in Kasai et al. (2001), suffixes are processed in text order: dropping the first byte of two adjacent
    suffixes shortens their common prefix by one. Wherever the predecessor also advances by one byte, the length
    can be derived without a comparison, so bytes are compared only once per such run.
    """
    size = len(data)
    previous = np.empty(size, np.int64)
    previous[order] = np.append(size, order)[:-1]
    is_derivable = np.zeros(size, bool)
    is_derivable[:-1] = (previous[:-1] + 1 == previous[1:]) & (
        data[:-1] == np.append(data, data[:1])[previous[:-1]]
    )
    to_compare = np.flatnonzero(~is_derivable)
    match_ends = to_compare + _common_prefix_lengths(
        data, to_compare, previous[to_compare], limit
    )
    lengths = np.repeat(match_ends, np.diff(to_compare, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, limit).astype(np.min_scalar_type(limit))[order]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes. Comparison stops once ``limit`` is reached."""
    words = sliding_uint64(data, limit)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active_pairs = active_pairs[diff_bits == 0]
    return np.minimum(lengths, len(data) - np.maximum(left, right))


def merge_sorted(runs: Sequence[np.ndarray], field: str) -> np.ndarray:
    """Merge record arrays that are each sorted by ``field``, pairwise, using binary search for insertion points."""
    if len(runs) == 1:
        return runs[0]
    left = merge_sorted(runs[: len(runs) // 2], field)
    right = merge_sorted(runs[len(runs) // 2 :], field)
    raw = np.dtype((np.void, left.itemsize))
    return np.insert(
        left.view(raw), np.searchsorted(left[field], right[field]), right.view(raw)
    ).view(left.dtype)
