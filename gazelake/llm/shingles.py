"""Word shingling and adaptive prefix filtering for set similarity joins.

Shingles are ordered globally by ascending frequency. If two sets share ``a`` shingles, the first ``m`` shared ones
fall within the first ``size - a + m`` shingles of each set. A longer prefix therefore costs more lookups, but can
require more matches and so yields fewer false positives. ``m`` is chosen per document, as in Wang, Li and Feng,
"Can We Beat the Prefix Filtering?" (2012).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gazelake.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
    mix64,
)
from gazelake.llm.words import Words

PROFILE_SCHEMA = "doc_id long, n_shingles long, n_shared long, matches long, prefix array<long>, text string"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their ``words``-word shingles is at least ``threshold``.

    ``max_matches`` caps the number of shared shingles an extended prefix may require. It affects only performance.
    """

    words: int = 5
    threshold: float = 0.8
    max_matches: int = 8

    def __post_init__(self) -> None:
        if self.words < 1 or self.max_matches < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and max_matches must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, so that every comparison is exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of unhashed shingles. A text with too few words forms a single shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )


class ShingleAggregator:
    """Holds a shard's shingle sets and builds their prefixes once global document frequencies are available."""

    def __init__(self, shard: pa.Table, similarity: SimilarityConfig) -> None:
        self._shard, self._similarity = shard, similarity
        hashes, rows = _hash_shingles(Words.of(shard["text"]), similarity.words)
        encoded = pa.array(hashes).dictionary_encode()
        row_code_pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
        row_code_pairs = row_code_pairs[is_run_start(row_code_pairs)]
        self._hashes = encoded.dictionary.to_numpy()
        self._rows = row_code_pairs >> 32
        self._codes = row_code_pairs & 0xFFFFFFFF

    def partials(self) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return shard-local document frequencies, bucketed by the high 32 hash bits and keyed by the low 32.

        A hash collision only overestimates a shingle's frequency.
        """
        doc_counts = np.bincount(self._codes, minlength=len(self._hashes)).astype(
            np.int32
        )
        return self._hashes >> 32, pa.record_batch(
            {"key": self._hashes.astype(np.int32), "documents": doc_counts}
        )

    def finish(self, totals: Mapping[str, np.ndarray]) -> pa.Table:
        """Return a profile per document. Only documents with enough shared shingles keep their text and prefix.

        Shingles unique to one document sort first but can never match, so they are omitted from ``prefix``.
        """
        num_docs = self._shard.num_rows
        doc_freq = totals["documents"]
        shared_indices = np.flatnonzero(doc_freq[self._codes] > 1)
        n_shingles = np.bincount(self._rows, minlength=num_docs)
        n_shared = np.bincount(self._rows[shared_indices], minlength=num_docs)
        numerator, denominator = self._similarity.ratio
        min_overlap = -(-numerator * n_shingles // denominator)
        is_candidate = (n_shared >= np.maximum(min_overlap, 1)) & self._shard[
            "doc_id"
        ].is_valid().to_numpy()

        codes = self._codes[shared_indices]
        offsets = lengths_to_offsets(n_shared)
        matches = np.zeros(num_docs, np.int64)
        prefixes = [self._hashes[:0]] * num_docs
        for row in np.flatnonzero(is_candidate):
            doc_codes = codes[offsets[row] : offsets[row + 1]]
            doc_codes = doc_codes[
                np.lexsort((self._hashes[doc_codes], doc_freq[doc_codes]))
            ]
            matches[row] = choose_min_matches(
                doc_freq[doc_codes],
                n_shingles[row],
                min_overlap[row],
                self._similarity.max_matches,
            )
            prefixes[row] = self._hashes[
                doc_codes[: len(doc_codes) - min_overlap[row] + matches[row]]
            ]
        return pa.table(
            {
                "doc_id": self._shard["doc_id"],
                "n_shingles": n_shingles,
                "n_shared": n_shared,
                "matches": matches,
                "prefix": to_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets(list(map(len, prefixes))),
                ),
                "text": self._shard["text"].take(
                    pa.array(np.arange(num_docs), mask=~is_candidate)
                ),
            }
        )


def choose_min_matches(
    frequencies: np.ndarray, size: int, needed: int, most: int
) -> int:
    """Return the number of required prefix matches, up to ``most``, that minimizes the estimated cost.

    The set has ``size`` shingles, of which a similar set must share ``needed``. ``frequencies`` holds the document
    frequencies of its shared shingles in ascending order. Each prefix shingle costs one lookup per other document
    containing it. With ``m`` required matches, at most one in ``m`` lookups triggers a verification costing ``size``.
    """
    lookups = np.cumsum(frequencies - 1.0)[len(frequencies) - needed :][:most]
    return int(np.argmin(lookups * (1 + size / np.arange(1, len(lookups) + 1)))) + 1


def _hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source row index of every shingle."""
    row_offsets = lengths_to_offsets(words.counts + size - 1)
    padded_hashes = np.zeros(row_offsets[-1] + size, np.uint64)
    padded_hashes[concat_ranges(row_offsets[:-1], words.counts)] = words.hashes().take(
        words.codes
    )
    window_hashes = np.zeros(row_offsets[-1], np.uint64)
    for shift in range(size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded_hashes[shift : shift + len(window_hashes)]
    shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return mix64(
        window_hashes[concat_ranges(row_offsets[:-1], shingle_counts)]
    ), segment_ids(shingle_counts)
