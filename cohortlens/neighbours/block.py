"""Nearest-neighbour search within a block of candidates that fits in a single task's memory."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from cohortlens.arrays import chunks, group_indices_by_value, to_list_array, to_matrix
from cohortlens.neighbours.cells import SearchFrontier, KdTree

NEIGHBOURS_TYPE = (
    "array<struct<distance: double, student_id: string, dropped_out: boolean>>"
)

# Distances below this are floating-point noise and are treated as 0.
ZERO_DISTANCE_TOLERANCE = 1e-6

# Query coordinates are clipped to this magnitude so that squared distances do not overflow float32.
MAX_COORDINATE = 1e12

# Conservative bound on the relative error of a squared distance in the float32 prefilter.
_SCREENING_ERROR = 4e-5

# Each stage searches the leaves within this fraction of a query's radius. The radius is tightened between stages.
_SEARCH_STAGES = (0.35, 0.65, 1.0)

_LEAF_ROWS = 512
_N_STRIPES = 32
_QUERY_BATCH_SIZE = 2**15

# Maximum total neighbours per query batch, so a larger k means fewer queries per batch.
_NEIGHBOUR_BATCH_SIZE = 2**17

# Once this many new pairs are buffered, the buffer is pruned to the top k per query.
_MAX_PENDING_PAIRS = 2**18

_CACHE_BLOCK_ELEMENTS = 2**16


def to_clipped_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(points).clip(-MAX_COORDINATE, MAX_COORDINATE)


class NeighbourPairs(NamedTuple):
    """Parallel arrays of query indices, candidate indices and the distances between them."""

    query: np.ndarray
    candidate: np.ndarray
    distance: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        empty = cls(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    @classmethod
    def nearest_of(cls, parts: Iterable[Self], k: int) -> Self:
        """Return the top ``k`` pairs per query, sorted by query, distance and candidate index."""
        pairs = cls.joined(parts)
        # Exact ties are rare, so use two fast sorts and run the slow three-key sort only on the tied pairs.
        by_distance = np.argsort(pairs.distance)
        downcast_queries = pairs.query.astype(
            np.min_scalar_type(pairs.query.max(initial=0))
        )
        pairs = pairs.take(
            by_distance[np.argsort(downcast_queries[by_distance], kind="stable")]
        )
        ties = np.flatnonzero(
            (np.diff(pairs.query) == 0) & (np.diff(pairs.distance) == 0)
        )
        tied_indices = np.union1d(ties, ties + 1)
        query, candidate, distance = pairs.take(tied_indices)
        pairs.candidate[tied_indices] = candidate[
            np.lexsort((candidate, distance, query))
        ]
        counts = np.bincount(pairs.query)
        return pairs.take(
            np.arange(len(pairs.query)) - (counts.cumsum() - counts)[pairs.query] < k
        )

    @classmethod
    def nearest_in_stream(cls, parts: Iterable[Self], k: int) -> Self:
        """Streaming version of :meth:`nearest_of` that prunes periodically to bound memory use."""
        buffer, n_pending = [], 0
        for part in parts:
            buffer.append(part)
            n_pending += len(part.query)
            if n_pending > _MAX_PENDING_PAIRS + len(buffer[0].query):
                buffer = [cls.nearest_of(buffer, k)]
                n_pending = len(buffer[0].query)
        return cls.nearest_of(buffer, k)

    def take(self, selection: np.ndarray) -> Self:
        return type(self)(*(column[selection] for column in self))

    def narrow(self, radius: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k``-th distance, or ``radius`` if it has fewer pairs. Requires :meth:`nearest_of` output."""
        counts = np.bincount(self.query, minlength=len(radius))
        new_radius = radius.copy()
        new_radius[counts == k] = self.distance[counts.cumsum()[counts == k] - 1]
        return new_radius


def compute_weighted_vote(nearest: NeighbourPairs, labels: np.ndarray) -> np.ndarray:
    """Return the inverse-distance-weighted dropout rate among each query's neighbours.

    If a query has exact matches (distance 0), only those count, with equal weight. Every query must have a neighbour.
    """
    is_exact_match = nearest.distance == 0
    has_exact_match = np.bincount(nearest.query, is_exact_match)[nearest.query] > 0
    weights = np.where(
        has_exact_match,
        is_exact_match,
        1 / np.maximum(nearest.distance, ZERO_DISTANCE_TOLERANCE),
    )
    return np.bincount(nearest.query, weights * labels) / np.bincount(
        nearest.query, weights
    )


class _Leaf(NamedTuple):
    """The row indices and folds of a leaf's candidates, with an augmented matrix for computing squared distances."""

    members: np.ndarray
    folds: np.ndarray
    lifted: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, points: np.ndarray, folds: np.ndarray) -> Self:
        leaf_points = points[members]
        augmented = np.column_stack(
            [-2 * leaf_points, np.square(leaf_points).sum(axis=1)]
        )
        return cls(
            members, folds[members], np.ascontiguousarray(augmented.T, np.float32)
        )


class _QueryBatch:
    """A batch of queries, prepared for prefiltering candidates with a float32 matrix product."""

    def __init__(self, points: np.ndarray, folds: np.ndarray):
        self.points = points
        self._folds = folds
        self._norms = np.square(points).sum(axis=1)
        self._lifted = np.column_stack([points, np.ones(len(points))]).astype(
            np.float32
        )

    def screen(
        self, rows: np.ndarray, radius: np.ndarray, leaf: _Leaf, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter to the cross-fold pairs that could be among a query's ``k`` nearest within its radius."""
        sq_norms = self._norms[rows]
        sq_limit = np.square(radius[rows])
        # Squared distances minus the query's squared norm, which is constant within a row.
        scores = self._lifted.take(rows, 0) @ leaf.lifted
        n_stripes = min(len(leaf.members), max(_N_STRIPES, k))
        if n_stripes >= k and np.isinf(sq_limit).any():
            np.putmask(scores, self._folds[rows, None] == leaf.folds, np.inf)
            # The k-th smallest stripe minimum is an upper bound on the k-th distance, and avoids sorting the full row.
            striped = scores[:, : len(leaf.members) // n_stripes * n_stripes].reshape(
                len(rows), -1, n_stripes
            )
            sq_limit = np.minimum(
                sq_limit,
                np.partition(striped.min(axis=1), k - 1, axis=1)[:, k - 1] + sq_norms,
            )
        threshold = (
            sq_limit
            - sq_norms
            + _SCREENING_ERROR * (sq_norms + np.abs(sq_limit))
            + ZERO_DISTANCE_TOLERANCE
        )
        row, column = np.divmod(
            np.flatnonzero(scores <= threshold.astype(np.float32)[:, None]),
            len(leaf.members),
        )
        is_eligible = self._folds[rows[row]] != leaf.folds[column]
        return rows[row[is_eligible]], leaf.members[column[is_eligible]]


class CandidateBlock:
    """Candidates with ``student_id``, ``point``, ``dropped_out`` and ``holdout``, sorted by id to break ties."""

    def __init__(self, candidates: pa.Table):
        self.rows = candidates.sort_by("student_id")
        self.ids = self.rows["student_id"].combine_chunks()
        self.labels, folds = (
            self.rows["dropped_out"].to_numpy(),
            self.rows["holdout"].to_numpy(),
        )
        self.points = to_matrix(self.rows["point"])
        self._space = KdTree.around(self.points, _LEAF_ROWS)
        members_by_cell = group_indices_by_value(self._space.home_cells(self.points))
        self._leaves = {
            cell: _Leaf.of(members, self.points, folds)
            for cell, members in members_by_cell.items()
        }

    def _distances(
        self, points: np.ndarray, query: np.ndarray, candidate: np.ndarray
    ) -> np.ndarray:
        sq_distances = np.empty(len(query))
        for chunk in chunks(len(query), points.shape[1], _CACHE_BLOCK_ELEMENTS):
            diffs = points.take(query[chunk], 0) - self.points.take(candidate[chunk], 0)
            sq_distances[chunk] = np.square(diffs, out=diffs).sum(axis=1)
        return np.sqrt(sq_distances)

    def _visit(
        self,
        cell: int,
        queries: _QueryBatch,
        rows: np.ndarray,
        radius: np.ndarray,
        k: int,
    ) -> Iterator[NeighbourPairs]:
        leaf = self._leaves[cell]
        for chunk in chunks(len(rows), len(leaf.members)):
            query, candidate = queries.screen(rows[chunk], radius, leaf, k)
            distance = self._distances(queries.points, query, candidate)
            distance[distance < ZERO_DISTANCE_TOLERANCE] = 0
            pairs = NeighbourPairs(query, candidate, distance).take(
                distance <= radius[query]
            )
            # Distant queries are almost equidistant from all candidates, so prune early to bound memory use.
            yield (
                NeighbourPairs.nearest_of([pairs], k)
                if len(pairs.query) > 4 * k * len(rows[chunk])
                else pairs
            )

    def _best_first(
        self,
        queries: _QueryBatch,
        radius: np.ndarray,
        k: int,
        radius_factor: float,
        n_compared: np.ndarray,
    ) -> NeighbourPairs:
        def search_leaves(
            leaf_queries: Iterable[tuple[int, np.ndarray]],
        ) -> Iterator[NeighbourPairs]:
            for cell, rows in leaf_queries:
                n_compared[rows] += len(self._leaves[cell].members)
                yield from self._visit(cell, queries, rows, radius, k)

        # Queries with an infinite radius search their home leaf first to get an initial bound.
        home_cells = np.where(
            np.isinf(radius), self._space.home_cells(queries.points), -1
        )
        nearest = NeighbourPairs.nearest_in_stream(
            search_leaves(
                group
                for group in group_indices_by_value(home_cells).items()
                if group[0] >= 0
            ),
            k,
        )
        frontier = SearchFrontier(self._space, queries.points)
        new_rows = np.arange(len(radius))
        for fraction in _SEARCH_STAGES:
            radius = nearest.narrow(radius, k)
            reached_leaves = frontier.advance(
                new_rows, radius * (fraction * radius_factor) + ZERO_DISTANCE_TOLERANCE
            )
            new_pairs = search_leaves(
                (cell, rows[home_cells[rows] != cell]) for cell, rows in reached_leaves
            )
            nearest = NeighbourPairs.nearest_in_stream(chain([nearest], new_pairs), k)
            new_rows = new_rows[:0]
        return nearest

    def nearest_pairs(
        self,
        queries: np.ndarray,
        folds: int | np.ndarray,
        radius: np.ndarray,
        k: int,
        radius_factor: float = 1.0,
        n_compared: np.ndarray | None = None,
    ) -> NeighbourPairs:
        """Return each query's ``k`` nearest candidates outside its fold and within its ``radius``.

        Leaves are searched best-first, so matches in nearer leaves tighten the radius for the rest. All folds
        share one traversal. ``n_compared`` is incremented in place by the size of each leaf that a query visits.
        """
        folds = np.broadcast_to(folds, len(queries))
        results = []
        n_compared = (
            np.zeros(len(queries), np.int64) if n_compared is None else n_compared
        )
        for chunk in chunks(
            len(queries), 1, min(_QUERY_BATCH_SIZE, _NEIGHBOUR_BATCH_SIZE // k)
        ):
            pairs = self._best_first(
                _QueryBatch(queries[chunk], folds[chunk]),
                radius[chunk],
                k,
                radius_factor,
                n_compared[chunk],
            )
            results.append(pairs._replace(query=pairs.query + chunk.start))
        return NeighbourPairs.joined(results)

    def neighbours(
        self,
        queries: np.ndarray,
        folds: np.ndarray,
        radius: np.ndarray,
        k: int,
        radius_factor: float = 1.0,
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbours outside its fold, nearest first, and the number of candidates compared."""
        n_compared = np.zeros(len(queries), np.int64)
        query, candidate, distance = self.nearest_pairs(
            queries, folds, radius, k, radius_factor, n_compared
        )
        columns = {
            "distance": distance,
            "student_id": self.ids.take(candidate),
            "dropped_out": self.labels[candidate],
        }
        counts = np.bincount(query, minlength=len(queries))
        return (
            to_list_array(pa.record_batch(columns).to_struct_array(), counts),
            n_compared,
        )
