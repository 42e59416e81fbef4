"""Distributed k-NN voting on thousands of blends per student, without shuffling the blended points.

A blend is a synthetic point that takes some features from the student and fixed values for the rest, so it can be
rebuilt from the student and a blend id. Each student is sent to a cell once, with the blend ids to search there.

1. Find each blend's ``k`` nearest neighbours in its home cell. If no other cell is within the ``k``-th distance,
   compute the vote immediately.
2. Route the unresolved blends, as an id and a search radius, to the cells within that radius, which return any
   closer candidates.
3. Merge the results per student and compute the weighted sum of the votes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.arrays import (
    first_duplicate_indices,
    group_indices_by_value,
    to_list_array,
    to_matrix,
    from_matrix,
)
from cohortlens.neighbours.block import (
    ZERO_DISTANCE_TOLERANCE,
    CandidateBlock,
    NeighbourPairs,
    compute_weighted_vote,
)
from cohortlens.neighbours.cells import KdTree
from cohortlens.neighbours.index import CellIndex, CellPartitioner, serve_by_cell
from cohortlens.operators.frames import with_columns
from cohortlens.operators.ranking import number_rows
from cohortlens.runtime import materialize

_BLENDS_AT_ONCE = 2**15
_NO_FOLD = -1

# `voter` encodes a candidate as 2 * (rank by student id) + label, so it breaks ties in the same order as the id.
_ANSWERS = "number long, found array<int>, voter array<long>, distance array<double>"


@dataclass(frozen=True)
class Blends:
    """Per blend: a ``known`` mask of the student's features to keep, ``fill`` values for the rest, and ``weights``."""

    known: np.ndarray
    fill: np.ndarray
    weights: np.ndarray

    def originals(self, student: np.ndarray) -> np.ndarray:
        """Map each of a student's blends to the first blend with the same point, so that duplicates are searched once."""
        return first_duplicate_indices(np.where(self.known, student, self.fill))

    def total(
        self, student: np.ndarray, blend_ids: np.ndarray, votes: np.ndarray
    ) -> np.ndarray:
        """Return the weighted sum of votes for deduplicated ``blend_ids``, applying each vote to all its duplicates."""
        return (
            np.bincount(blend_ids, votes, len(self.known))[self.originals(student)]
            @ self.weights
        )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


class _BlendBatch:
    """Rows with a student's ``point`` and a list of ``blend`` ids, exploded into one point per blend."""

    def __init__(self, rows: pa.Table, blends: Blends):
        self.rows = rows
        self.students = to_matrix(rows["point"])
        self.blend = _flatten_lists(rows["blend"])
        self.owner = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["blend"])
        )
        self.points = np.where(
            blends.known[self.blend], self.students[self.owner], blends.fill[self.blend]
        )

    def per_row(self, point_indices: np.ndarray, values: np.ndarray) -> pa.ListArray:
        """Collect the points' ``values`` into one list per input row. ``point_indices`` must be in ascending order."""
        return to_list_array(
            values, np.bincount(self.owner[point_indices], minlength=len(self.rows))
        )

    def answers(
        self, pairs: NeighbourPairs, block: CandidateBlock
    ) -> dict[str, pa.Array]:
        voters = block.rows["voter"].to_numpy()[pairs.candidate]
        columns = {
            "found": self.blend[pairs.query],
            "voter": voters,
            "distance": pairs.distance,
        }
        return {"number": self.rows["number"]} | {
            name: self.per_row(pairs.query, values) for name, values in columns.items()
        }


def _iter_blend_batches(rows: pa.Table, blends: Blends) -> Iterator[_BlendBatch]:
    end_offsets = pc.list_value_length(rows["blend"]).to_numpy().cumsum()
    return (
        _BlendBatch(rows.take(indices), blends)
        for indices in group_indices_by_value(end_offsets // _BLENDS_AT_ONCE).values()
    )


def _make_blend_partitioner(blends: Blends) -> CellPartitioner:
    """Return a partitioner that routes each blend to its home cell or, given a ``radius``, to every cell within it."""

    def partition_rows(rows: pa.Table, tree: KdTree) -> Iterator[pa.Table]:
        for batch in _iter_blend_batches(rows, blends):
            flattened = {
                name: _flatten_lists(batch.rows[name])
                for name in ("blend", "radius")
                if name in rows.column_names
            }
            if "radius" in flattened:
                destinations = tree.cells_within(batch.points, flattened["radius"])
            else:
                destinations = group_indices_by_value(
                    tree.home_cells(batch.points)
                ).items()
            for cell, indices in destinations:
                columns = dict(zip(rows.column_names, batch.rows.columns, strict=True))
                columns |= {
                    name: batch.per_row(indices, values[indices])
                    for name, values in flattened.items()
                }
                columns["_inner"] = np.full(len(batch.rows), cell, np.int32)
                yield pa.table(columns).take(np.unique(batch.owner[indices]))

    return partition_rows


def _with_original_blends(students: DataFrame, blends: Blends) -> DataFrame:
    def add_blend_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blend_ids = [
                np.unique(blends.originals(student)).astype(np.int32)
                for student in to_matrix(batch["point"])
            ]
            yield batch.append_column(
                "blend", pa.array(blend_ids, pa.list_(pa.int32()))
            )

    # Materialize before and after, since chained Python operators in a task would each hold their own worker.
    blends_df = materialize(students).mapInArrow(
        add_blend_ids, "number long, point array<double>, blend array<int>"
    )
    return materialize(blends_df)


def _search_home_cells(
    index: CellIndex, students: DataFrame, blends: Blends, k: int
) -> DataFrame:
    """Per student and ``home`` cell, return the vote ``total`` of resolved blends and the neighbours of the rest."""
    is_within_home_cell = index.stays_home()

    def search_batch(batch: _BlendBatch, block: CandidateBlock) -> pa.Table:
        unbounded = np.full(len(batch.points), np.inf)
        pairs = block.nearest_pairs(batch.points, _NO_FOLD, unbounded, k)
        # Round up so that casting the radius to float32 cannot exclude a neighbour.
        radius = np.nextafter(
            (pairs.narrow(unbounded, k) + ZERO_DISTANCE_TOLERANCE).astype(np.float32),
            np.inf,
        )
        is_resolved = is_within_home_cell(batch.points, radius)
        votes = (
            compute_weighted_vote(pairs, block.labels[pairs.candidate]) * is_resolved
        )
        totals = [
            blends.total(batch.students[row], batch.blend[indices], votes[indices])
            for row, indices in group_indices_by_value(batch.owner).items()
        ]
        unresolved = np.flatnonzero(~is_resolved)
        return pa.table(
            batch.answers(pairs.take(~is_resolved[pairs.query]), block)
            | {
                "total": from_matrix(np.array(totals)),
                "point": batch.rows["point"],
                "home": batch.rows["cell"],
            }
            | {"blend": batch.per_row(unresolved, batch.blend[unresolved])}
            | {"radius": batch.per_row(unresolved, radius[unresolved])}
        )

    schema = f"{_ANSWERS}, total array<double>, point array<double>, home long, blend array<int>, radius array<float>"
    return _serve(
        index,
        index.route(
            _with_original_blends(students, blends), _make_blend_partitioner(blends)
        ),
        blends,
        search_batch,
        schema,
    )


def _search_adjacent_cells(
    index: CellIndex, home_results_df: DataFrame, blends: Blends, k: int
) -> DataFrame:
    """Return neighbours from every non-home cell within the radius of an unresolved blend."""

    def search_batch(batch: _BlendBatch, block: CandidateBlock) -> pa.Table:
        pairs = block.nearest_pairs(
            batch.points,
            _NO_FOLD,
            _flatten_lists(batch.rows["radius"]).astype(float),
            k,
        )
        return pa.table(batch.answers(pairs, block))

    unresolved_df = home_results_df.select(
        "number", "point", "home", "blend", "radius"
    ).filter("size(blend) > 0")
    return _serve(
        index,
        index.route(unresolved_df, _make_blend_partitioner(blends)).filter(
            "cell <> home"
        ),
        blends,
        search_batch,
        _ANSWERS,
    )


def _serve(
    index: CellIndex,
    routed_df: DataFrame,
    blends: Blends,
    search_fn: Callable[[_BlendBatch, CandidateBlock], pa.Table],
    schema: str,
) -> DataFrame:
    def search_cell(
        query_tables: Iterator[pa.Table], candidates: pa.Table
    ) -> Iterator[pa.Table]:
        block = CandidateBlock(candidates)
        return (
            search_fn(batch, block)
            for rows in query_tables
            for batch in _iter_blend_batches(rows, blends)
        )

    return serve_by_cell(
        materialize(routed_df),
        index.candidates,
        search_cell,
        schema,
        weight="size(blend) / 2",
    )


def prepare_voting_index(index: CellIndex) -> CellIndex:
    """Return the index with the ``voter`` column that :func:`sum_weighted_votes` requires on its candidates."""
    numbered_df = number_rows(index.candidates, ["student_id"], position="voter")
    return replace(
        index,
        candidates=with_columns(numbered_df, voter="2 * voter + int(dropped_out)"),
    )


def sum_weighted_votes(
    index: CellIndex, students: DataFrame, blends: Blends, k: int
) -> DataFrame:
    """Return the weighted ``total`` of exact k-NN blend votes per student, given a unique ``number`` and a ``point``."""

    def merge_results(results: pa.Table) -> pa.Table:
        home_rows = results.filter(results["total"].is_valid())
        blend_ids, query = np.unique(
            _flatten_lists(results["found"]), return_inverse=True
        )
        nearest = NeighbourPairs.nearest_of(
            [
                NeighbourPairs(
                    query,
                    _flatten_lists(results["voter"]),
                    _flatten_lists(results["distance"]),
                )
            ],
            k,
        )
        cross_cell_total = blends.total(
            to_matrix(home_rows["point"])[0],
            blend_ids,
            compute_weighted_vote(nearest, nearest.candidate % 2),
        )
        return pa.table(
            {
                "number": results["number"][:1],
                "total": [to_matrix(home_rows["total"]).sum(axis=0) + cross_cell_total],
            }
        )

    home_results_df = materialize(
        _search_home_cells(index, students.select("number", "point"), blends, k)
    )
    results_df = home_results_df.drop("home", "blend", "radius")
    if not home_results_df.filter("size(blend) > 0").isEmpty():
        results_df = results_df.unionByName(
            _search_adjacent_cells(index, home_results_df, blends, k),
            allowMissingColumns=True,
        )
    return results_df.groupBy("number").applyInArrow(
        merge_results, "number long, total array<double>"
    )
