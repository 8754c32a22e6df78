"""Align two segmentations of the same bytes by coalescing their overlapping intervals."""

from typing import NamedTuple

import numpy as np


class Overlaps(NamedTuple):
    """The coalesced groups and overlapping interval pairs of two segmentations, A and B.

    Group ``g`` contains the A intervals with indices in ``[a_groups[g], a_groups[g + 1])``, and likewise for B.
    Link ``k`` pairs A interval ``a_links[k]`` with B interval ``b_links[k]``. Both link arrays are non-decreasing.
    """

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray


def coalesce(a_boundaries: np.ndarray, b_boundaries: np.ndarray) -> Overlaps:
    """Return the groups and links of two segmentations, given as strictly increasing boundaries over the same range.

    All intervals are sorted by start. A new group begins wherever a start is at or past the running maximum end.
    Any other interval starts inside the latest interval of the other side, which adds exactly one overlap. A group's
    links are therefore computed in time linear in its size, however long the segmentations stay misaligned.
    """
    starts = np.concatenate([a_boundaries[:-1], b_boundaries[:-1]])
    is_b = np.arange(len(starts)) >= len(a_boundaries) - 1
    order = np.lexsort((is_b, starts))
    max_ends = np.maximum.accumulate(
        np.concatenate([a_boundaries[1:], b_boundaries[1:]]).take(order)
    )
    is_group_start = np.ones(len(starts) + 1, bool)
    is_group_start[1:-1] = starts.take(order[1:]) >= max_ends[:-1]

    b_prefix_counts = np.concatenate([[0], np.cumsum(is_b.take(order))])
    group_starts = np.flatnonzero(is_group_start)
    link_counts = np.flatnonzero(~is_group_start) + 1
    b_groups = b_prefix_counts.take(group_starts)
    b_link_counts = b_prefix_counts.take(link_counts)
    return Overlaps(
        group_starts - b_groups,
        b_groups,
        link_counts - b_link_counts - 1,
        b_link_counts - 1,
    )
