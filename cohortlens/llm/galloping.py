"""Alignment of two tokenisations of the same bytes by galloping intersection of their token end offsets.

The texts of a batch are concatenated. Both tokenisations have a token boundary at the end of every text, so no group
or link spans two texts, and the batch can be aligned as one long text.
"""

from typing import NamedTuple, Self

import numpy as np

from cohortlens.llm.batches import concatenated_ranges

# Each search resumes from the previous result. Segments of this many targets run in lockstep so NumPy can vectorise.
_SEARCH_STRIDE = 64


def galloping_search(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each target, find the first index at or after its start where ``values`` is at least the target.

    ``values`` must be sorted ascending, and its last element must be at least as large as every target. The step
    doubles until it reaches the target, then a binary search narrows the last interval, so the cost is logarithmic
    in the distance covered.
    """
    low, high, step = starts.copy(), starts.copy(), 1
    galloping = np.flatnonzero(values[high] < targets)
    while len(galloping):
        prev_high = high[galloping]
        low[galloping], high[galloping] = prev_high + 1, np.minimum(
            prev_high + step, len(values) - 1
        )
        galloping = galloping[values[high[galloping]] < targets[galloping]]
        step = 2 * step
    bisecting = np.flatnonzero(low < high)
    while len(bisecting):
        middle = (low[bisecting] + high[bisecting]) // 2
        is_below = values[middle] < targets[bisecting]
        low[bisecting[is_below]], high[bisecting[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        bisecting = bisecting[low[bisecting] < high[bisecting]]
    return high


def search_sorted(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Count the values of ``longer`` below each value of ``shorter``. Both must be sorted and share a last value."""
    ranks = np.empty(len(shorter), np.intp)
    cursors = np.zeros(len(shorter[::_SEARCH_STRIDE]), np.intp)
    for offset in range(min(_SEARCH_STRIDE, len(shorter))):
        targets = shorter[offset::_SEARCH_STRIDE].copy()
        ranks[offset::_SEARCH_STRIDE] = cursors = galloping_search(
            longer, targets, cursors[: len(targets)]
        )
    return ranks


class Alignment(NamedTuple):
    """The alignment of two token sequences, A and B, that cover the same bytes.

    The cuts are the token counts before each boundary shared by both sequences; a group is the tokens between
    consecutive cuts. The links are the index pairs of tokens whose byte ranges overlap, in text order.
    """

    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray

    @classmethod
    def of(cls, a_ends: np.ndarray, b_ends: np.ndarray) -> Self:
        """Build an alignment from the tokens' end byte offsets. The side with fewer tokens drives the search."""
        if len(a_ends) > len(b_ends):
            b_cuts, a_cuts, b_links, a_links = cls.of(b_ends, a_ends)
            return cls(a_cuts, b_cuts, a_links, b_links)
        last = search_sorted(b_ends, a_ends)
        is_common = b_ends[last] == a_ends
        first = np.append(0, last + is_common)[:-1]
        common = np.flatnonzero(is_common)
        n_overlapped = last - first + 1
        a_links = np.repeat(np.arange(len(a_ends)), n_overlapped)
        return cls(
            common + 1,
            last[common] + 1,
            a_links,
            concatenated_ranges(first, n_overlapped),
        )
