"""Partition the feature space into cells, each with a bounding box and a bounding ball for search pruning."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np

# Relative margin subtracted from distance lower bounds. It is much larger than their rounding error.
_BOUND_EPSILON = 1e-9


def row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _compute_region_stats(
    points: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, np.ndarray]:
    """Return the bounding box, mean, radius and per-feature spread of the given rows, copying them only once."""
    subset = points.take(rows, 0).astype(float, copy=False)
    low = subset.min(axis=0)
    high = subset.max(axis=0)
    mean = subset.mean(axis=0)
    deviations = np.abs(np.subtract(subset, mean, out=subset), out=subset)
    return low, high, mean, row_norms(deviations).max(), deviations.sum(axis=0)


@dataclass(frozen=True, slots=True)
class KdTree:
    """A k-d tree node with the bounds of ``size`` points, and either a ``cell`` id or two children in ``halves``.

    The bounding box from ``low`` to ``high`` is tight when a few features dominate, such as flags. The bounding ball
    of ``radius`` around ``centre`` excludes the box's corners, which are far from any point in high dimensions.
    """

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float
    size: int
    cell: int | None = None
    feature: int | None = None
    threshold: float | None = None
    halves: tuple[Self, ...] = ()

    def __reduce__(self) -> tuple[Callable[..., Self], tuple]:
        """Pickle all bounds as one array. Unpickling three arrays per node would use several times their size."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack += nodes[-1].halves
        bounds = np.array([(node.low, node.high, node.centre) for node in nodes])
        return _deserialize_tree, (
            bounds,
            [
                (node.radius, node.size, node.cell, node.feature, node.threshold)
                for node in nodes
            ],
        )

    @classmethod
    def around(cls, points: np.ndarray, max_cell_rows: int) -> Self:
        """Build a tree by recursively splitting at the mean of the feature with the largest spread.

        Splitting stops when a cell has at most ``max_cell_rows`` points or contains only duplicates.
        """
        cell_ids = count()

        def build_node(points: np.ndarray, rows: np.ndarray) -> Self:
            low, high, mean, radius, spreads = _compute_region_stats(points, rows)
            bounds = (low, high, mean, radius, len(rows))
            if len(rows) <= max_cell_rows or np.array_equal(low, high):
                return cls(*bounds, next(cell_ids))
            feature = int(np.where(low < high, spreads, -1).argmax())
            threshold = (
                mean[feature]
                if low[feature] <= mean[feature] < high[feature]
                else low[feature]
            )
            goes_left = points[rows, feature] <= threshold
            return cls(
                *bounds,
                None,
                feature,
                threshold,
                (
                    build_node(points, rows[goes_left]),
                    build_node(points, rows[~goes_left]),
                )
            )

        return build_node(points, np.arange(len(points)))

    def leaves(self) -> list[Self]:
        """Return the leaf nodes in the order in which :meth:`around` assigns cell ids."""
        return [leaf for child in self.halves for leaf in child.leaves()] or [self]

    def measured(
        self, sizes: np.ndarray, lows: np.ndarray, highs: np.ndarray, radii: np.ndarray
    ) -> Self:
        """Return a copy of a tree built from a sample, updated with the cell sizes and bounds of the full data."""
        if not self.halves:
            cell = self.cell
            return replace(
                self,
                low=lows[cell],
                high=highs[cell],
                radius=radii[cell],
                size=int(sizes[cell]),
            )
        left, right = children = tuple(
            child.measured(sizes, lows, highs, radii) for child in self.halves
        )
        low = np.minimum(left.low, right.low)
        high = np.maximum(left.high, right.high)
        radius = max(
            np.linalg.norm(child.centre - self.centre) + child.radius
            for child in children
        )
        return replace(
            self,
            low=low,
            high=high,
            radius=radius,
            size=left.size + right.size,
            halves=children,
        )

    def joined_up_to(self, max_cell_rows: int) -> Self:
        """Merge each maximal subtree of at most ``max_cell_rows`` points into one cell, keeping all its nodes' bounds."""
        cell_ids = count()

        def assign_cells(node: Self, cell: int | None) -> Self:
            if cell is None and (node.size <= max_cell_rows or not node.halves):
                cell = next(cell_ids)
            return replace(
                node,
                cell=cell,
                halves=tuple(assign_cells(child, cell) for child in node.halves),
            )

        return assign_cells(self, None)

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        cells = np.empty(len(points), np.int32)
        stack = [(self, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node.cell is not None:
                cells[rows] = node.cell
            elif len(rows):
                goes_left = points[rows, node.feature] <= node.threshold
                stack += zip(
                    node.halves, (rows[goes_left], rows[~goes_left]), strict=True
                )
        return cells

    def least_distances(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on each point's distance to this node's points. Only leaf balls are tight enough to use."""
        buffer = np.maximum(points, self.low)
        box_distances = row_norms(
            np.subtract(points, np.minimum(buffer, self.high, out=buffer), out=buffer)
        ) * (1 - _BOUND_EPSILON)
        if self.halves:
            return box_distances
        return np.maximum(
            box_distances,
            row_norms(np.subtract(points, self.centre, out=buffer))
            * (1 - _BOUND_EPSILON)
            - self.radius,
        )

    def _near(
        self, points: np.ndarray, search_radius: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return (
            rows[self.least_distances(points.take(rows, 0)) <= search_radius[rows]]
            if len(rows)
            else rows
        )

    def _near_a_leaf(
        self, points: np.ndarray, search_radius: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        is_near = np.zeros(len(points), bool)
        stack = [(self, rows)]
        while stack:
            node, rows = stack.pop()
            rows = node._near(points, search_radius, rows[~is_near[rows]])
            if not node.halves:
                is_near[rows] = True
            elif len(rows):
                stack += [(child, rows) for child in node.halves]
        return np.flatnonzero(is_near)

    def cells_within(
        self, points: np.ndarray, search_radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching cell once, with the sorted indices of points within ``search_radius`` of any of its leaves."""
        stack = [(self, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            filter_rows = node._near if node.cell is None else node._near_a_leaf
            rows = filter_rows(points, search_radius, rows)
            if len(rows) and node.cell is None:
                stack += [(child, rows) for child in node.halves]
            elif len(rows):
                yield node.cell, rows


def _deserialize_tree(bounds: np.ndarray, details: list[tuple]) -> KdTree:
    """Rebuild a tree from nodes listed in pre-order, with the right subtree before the left."""
    stack = []
    for node_bounds, (radius, size, cell, feature, threshold) in zip(
        bounds[::-1], reversed(details), strict=True
    ):
        children = () if feature is None else (stack.pop(-2), stack.pop())
        stack.append(
            KdTree(*node_bounds, radius, size, cell, feature, threshold, children)
        )
    return stack.pop()


class SearchFrontier:
    """State of a batched best-first tree traversal: the points queued at a node and their distance lower bounds."""

    def __init__(self, node: KdTree, points: np.ndarray):
        self._region, self._points = node, points
        self._rows = np.zeros(0, np.intp)
        self._bounds = np.zeros(0)
        self._halves: list[SearchFrontier] = []

    def advance(
        self, new_rows: np.ndarray, max_distances: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Descend into the nodes within each point's distance limit. Yield each leaf's cell and the rows new to it."""
        if len(new_rows):
            self._rows = np.concatenate([self._rows, new_rows])
            self._bounds = np.concatenate(
                [
                    self._bounds,
                    self._region.least_distances(self._points.take(new_rows, 0)),
                ]
            )
        in_range = self._bounds <= max_distances[self._rows]
        active_rows, self._rows, self._bounds = (
            self._rows[in_range],
            self._rows[~in_range],
            self._bounds[~in_range],
        )
        if len(active_rows) and not self._region.halves:
            yield self._region.cell, active_rows
        elif len(active_rows) and not self._halves:
            self._halves = [
                SearchFrontier(child, self._points) for child in self._region.halves
            ]
        for child in self._halves:
            yield from child.advance(active_rows, max_distances)
