"""A priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

import numpy as np

_WORD_BITS = 64


class BucketQueue:
    """A bucket queue of positions, keyed by ranks from 0 to ``n_ranks - 1``.

    Each bit in the bottom bitmap marks a non-empty bucket, and each bit in a higher one marks a non-zero word
    in the level below. Finding the minimum rank takes one find-first-set per level: three for 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps = [[0] * -(-n_ranks // _WORD_BITS)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * -(-len(self._bitmaps[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its corresponding rank."""
        if not len(ranks):
            return
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest rank, and return it with its positions in no particular order."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] &= ~(1 << bit)
            if bitmap[index]:
                return
