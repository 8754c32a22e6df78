"""Find the passages of a corpus that may contain a duplicated byte window, and assign each a shuffle key.

Every window has an *anchor*, or minimizer: the smallest hash among its substrings of half its length (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually do too.
A window whose anchor occurs in no other document cannot be a duplicate. The remaining windows are partitioned by
their anchor's ``home``, a key derived from one of the locations where the anchor occurs. This co-locates identical
windows and keeps a duplicated passage contiguous through the shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from gazelake.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)

ANCHOR_AGGREGATIONS = {
    "documents": ("int", np.add),
    "occurrences": ("int", np.add),
    "home": ("int", np.minimum),
}
# An excerpt stores the bytes of overlapping passages once, and its extents locate each passage within those bytes.
_EXTENTS_TYPE = "array<struct<offset:int,size:int,home:long,spread:boolean>>"
EXCERPT_SCHEMA = (
    f"doc_id long, row_key long, start long, excerpt binary, extents {_EXTENTS_TYPE}"
)

# Each home key covers this many windows of a document, so that a long document is split across many keys.
_HOME_WINDOWS = 4096
# All passages of an excerpt start within this many bytes, so that long documents do not produce oversized rows.
_EXCERPT_BYTES = 2048
# Anchors are computed for this many windows at a time, to keep the working set in the CPU cache.
_SCAN_CHUNK_SIZE = 32768


class AnchorAggregator:
    """Aggregates the runs of consecutive windows that share an anchor within a shard.

    Each home key receives up to about ``crowd`` occurrences of an anchor. More frequent anchors are salted across as
    many keys as needed and flagged as ``spread``, and their windows must then be compared across shards.
    """

    def __init__(self, shard: pa.Table, length: int, crowd: int) -> None:
        self._shard = shard
        self._length = length
        self._crowd = crowd
        self._data, self._offsets = flatten_bytes(shard["text"])
        has_id = shard["doc_id"].is_valid().to_numpy()
        start_limits = (
            self._offsets[:-1]
            + np.maximum(np.diff(self._offsets) - length + 1, 0) * has_id
        )

        change_positions, anchors = _find_anchor_changes(self._data, length)
        is_boundary = np.zeros(len(self._data) + 1, bool)
        is_boundary[change_positions] = is_boundary[self._offsets] = is_boundary[
            start_limits
        ] = is_boundary[::_HOME_WINDOWS] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(self._offsets, boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < start_limits[rows]
        self._starts = boundaries[:-1][is_valid]
        self._ends = boundaries[1:][is_valid]
        self._rows = rows[is_valid]

        encoded = pa.array(
            anchors[np.searchsorted(change_positions, self._starts, "right") - 1]
        ).dictionary_encode()
        self._hashes = mix64(encoded.dictionary.to_numpy())
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        section = (self._starts - self._offsets[self._rows]) // _HOME_WINDOWS
        self._places = (
            (shard["row_key"].to_numpy() >> 32)[self._rows] + section
        ).astype(np.int32)

    def partials(self) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return per-anchor partial aggregates.

        ``documents`` is capped at two per shard, which is enough to detect sharing. Key collisions only add candidates.
        """
        num_anchors = len(self._hashes)
        representative_row = np.empty(num_anchors, np.int64)
        doc_counts = np.ones(num_anchors, np.int32)
        representative_row[self._codes] = self._rows
        doc_counts[self._codes[representative_row[self._codes] != self._rows]] = 2
        occurrences = np.bincount(
            self._codes, (self._ends - self._starts) // self._length + 1, num_anchors
        ).astype(np.int32)
        home_keys = np.full(num_anchors, np.iinfo(np.int32).max, np.int32)
        np.minimum.at(home_keys, self._codes, self._places)
        aggregates = {
            "documents": doc_counts,
            "occurrences": occurrences,
            "home": home_keys,
        }
        return self._hashes >> 32, pa.record_batch(
            {"key": self._hashes.astype(np.int32), **aggregates}
        )

    def finish(self, totals: Mapping[str, np.ndarray]) -> pa.Table:
        """Return excerpts of the passages: maximal runs of windows with shared anchors and the same home key."""
        shared = np.flatnonzero(totals["documents"][self._codes] > 1)
        codes = self._codes[shared]
        starts = self._starts[shared]
        ends = self._ends[shared]
        rows = self._rows[shared]
        # Round up to a power of two, so that adjacent anchors with similar counts usually get the same number of salts.
        num_salts = np.exp2(
            np.ceil(np.log2(np.maximum(totals["occurrences"][codes] / self._crowd, 1)))
        ).astype(np.uint64)
        salt = (mix64(self._places[shared]) % num_salts).astype(np.int64)
        home_keys = totals["home"][codes].astype(np.int64) << 32 | salt
        is_salted = num_salts > 1

        runs = run_offsets(shared - np.arange(len(shared)), rows, home_keys, is_salted)
        first, last = runs[:-1], runs[1:] - 1
        return self._excerpts(
            rows[first],
            starts[first],
            ends[last] + self._length - 1,
            home_keys[first],
            is_salted[first],
        )

    def _excerpts(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        home_keys: np.ndarray,
        is_salted: np.ndarray,
    ) -> pa.Table:
        """Merge overlapping or adjacent passages, which are sorted by position in the shard's concatenated texts."""
        runs = run_offsets(
            rows, starts // _EXCERPT_BYTES, np.cumsum(starts > np.roll(ends, 1))
        )
        rows = rows[runs[:-1]]
        positions = starts[runs[:-1]]
        sizes = ends[runs[1:] - 1] - positions
        offsets = starts - np.repeat(positions, np.diff(runs))
        fields = [
            offsets.astype(np.int32),
            (ends - starts).astype(np.int32),
            home_keys,
            is_salted,
        ]
        return pa.table(
            {
                "doc_id": self._shard["doc_id"].take(rows),
                "row_key": self._shard["row_key"].take(rows),
                "start": positions - self._offsets[rows],
                "excerpt": to_binary_array(
                    self._data[concat_ranges(positions, sizes)],
                    lengths_to_offsets(sizes),
                ),
                "extents": to_list_array(
                    pa.StructArray.from_arrays(
                        fields, ["offset", "size", "home", "spread"]
                    ),
                    runs,
                ),
            }
        )


def shared_totals(totals: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Reduce the totals to what :meth:`AnchorAggregator.finish` needs, zeroing anchors found in only one document."""
    capped = {**totals, "documents": np.minimum(totals["documents"], 2)}
    return {name: values * (totals["documents"] > 1) for name, values in capped.items()}


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each position."""
    gram_size = max(length // 2, 1)
    grams_per_window = length - gram_size + 1
    words = sliding_uint64(data, length)
    change_positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data), _SCAN_CHUNK_SIZE):
        num_grams = (
            min(_SCAN_CHUNK_SIZE, len(data) - chunk_start) + grams_per_window - 1
        )
        chunk = words[chunk_start : chunk_start + num_grams + gram_size] & np.uint64(
            256 ** min(gram_size, 8) - 1
        )
        hashes = np.zeros(num_grams, np.uint64)
        for offset in (*range(0, gram_size - 8, 8), max(gram_size - 8, 0)):
            hashes *= HASH_MULTIPLIER
            hashes += chunk[offset : offset + num_grams]
        min_hashes, span = mix64(hashes), 1
        while step := min(span, grams_per_window - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        run_starts = run_offsets(min_hashes)[:-1]
        change_positions.append(chunk_start + run_starts)
        anchors.append(min_hashes[run_starts])
    return np.concatenate(change_positions), np.concatenate(anchors)
