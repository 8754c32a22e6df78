"""Prefix-filtered similarity join within one *tile*: a pair of document cells, or one cell joined with itself."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from gazelake.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from gazelake.llm.shingles import SimilarityConfig

LINK_SCHEMA = "left_id long, right_id long, intersection long, union long"
MERGE_SCHEMA = "component long, merged long"
SIDE_SCHEMA = "doc_id long, component long, one long, other long, side int"


def candidate_rows(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows with enough prefix matches against another row, in ``SIDE_SCHEMA``. Does not need the text."""
    is_candidate = np.zeros(tile.num_rows, bool)
    for row, candidates, _ in _generate_candidates(
        tile, tile["component"].to_numpy(), similarity, is_candidate
    ):
        is_candidate[candidates] = is_candidate[row] = True
    yield from tile.select(["doc_id", "component", "one", "other", "side"]).filter(
        is_candidate
    ).to_batches()


def all_links(tile: pa.Table, similarity: SimilarityConfig) -> Iterator[pa.RecordBatch]:
    """Yield every similar pair in the tile, in ``LINK_SCHEMA``."""
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    for row, neighbors, overlaps in _find_similar_pairs(tile, ids, similarity):
        pairs = {
            "left_id": np.minimum(ids[row], ids[neighbors]),
            "right_id": np.maximum(ids[row], ids[neighbors]),
        }
        yield pa.record_batch(
            pairs
            | {
                "intersection": overlaps,
                "union": sizes[row] + sizes[neighbors] - overlaps,
            }
        )


def merged_components(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each ``component`` that the tile connects to a smaller label, with the smallest such label as ``merged``.

    Emits at most one row per document, and skips verification for pairs that are already connected.
    """
    original = tile["component"].to_numpy()
    merged = original.copy()
    for row, neighbors, _ in _find_similar_pairs(tile, merged, similarity):
        connected_labels = np.append(merged[neighbors], merged[row])
        merged[np.isin(merged, connected_labels)] = connected_labels.min()
    if (changed := original != merged).any():
        yield pa.record_batch(
            {"component": original[changed], "merged": merged[changed]}
        )


def _find_similar_pairs(
    tile: pa.Table, labels: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield each row with its similar rows and exact overlaps, skipping pairs whose current ``labels`` are equal."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    texts = tile["text"].cast(pa.binary())

    @cache
    def encode_shingles(row: int) -> np.ndarray:
        return np.array(
            [
                shingle_ids.setdefault(s, len(shingle_ids))
                for s in similarity.shingles(texts[row].as_py())
            ]
        )

    for row, candidates, min_overlap in _generate_candidates(tile, labels, similarity):
        row_shingles, candidate_shingles = encode_shingles(row), [
            encode_shingles(i) for i in candidates.tolist()
        ]
        in_row = np.zeros(len(shingle_ids), bool)
        in_row[row_shingles] = True
        starts = lengths_to_offsets([len(shingles) for shingles in candidate_shingles])[
            :-1
        ]
        overlaps = np.add.reduceat(
            in_row[np.concatenate(candidate_shingles)], starts, dtype=np.int64
        )
        if (is_similar := overlaps >= min_overlap).any():
            yield row, candidates[is_similar], overlaps[is_similar]


def _generate_candidates(
    tile: pa.Table,
    labels: np.ndarray,
    similarity: SimilarityConfig,
    is_candidate: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Yield each row of the first ``side``, the later rows with enough prefix matches, and their minimum overlaps.

    A pair needs the lower of its two ``matches`` values. A match counts only if enough shingles follow it in both
    rows for the pair to reach the threshold. Pairs with both rows already flagged in ``is_candidate`` are skipped.
    """
    sizes, n_shared, matches, side = (
        tile[name].to_numpy() for name in ("n_shingles", "n_shared", "matches", "side")
    )
    prefixes, offsets = flatten_lists(tile["prefix"])
    prefixes = prefixes.to_numpy()
    rows = segment_ids(np.diff(offsets))
    remaining = n_shared[rows] - concat_ranges(0, np.diff(offsets))
    index = np.flatnonzero(side[rows] == side[-1])
    index = index[np.argsort(prefixes[index])]
    posting_starts = np.searchsorted(prefixes[index], prefixes)
    posting_lengths = (
        np.searchsorted(prefixes[index], prefixes, "right") - posting_starts
    )

    numer, denom = similarity.ratio
    for row in np.flatnonzero(side == 0).tolist():
        min_overlap = -(-numer * (sizes + sizes[row]) // (numer + denom))
        min_hits = np.minimum(matches, matches[row])
        eligible = (
            (side == side[-1])
            & (labels != labels[row])
            & (np.minimum(n_shared, n_shared[row]) >= min_overlap)
        )
        eligible[:row] = False
        if is_candidate is not None and is_candidate[row]:
            eligible &= ~is_candidate
        if not eligible.any():
            continue
        prefix_slice = slice(offsets[row], offsets[row + 1])
        hits = index[
            concat_ranges(posting_starts[prefix_slice], posting_lengths[prefix_slice])
        ]
        min_remaining = np.minimum(
            remaining[hits],
            np.repeat(remaining[prefix_slice], posting_lengths[prefix_slice]),
        )
        is_viable = min_remaining > (min_overlap - min_hits)[rows[hits]]
        candidates = np.flatnonzero(
            eligible
            & (np.bincount(rows[hits[is_viable]], minlength=len(sizes)) >= min_hits)
        )
        if len(candidates):
            yield row, candidates, min_overlap[candidates]
