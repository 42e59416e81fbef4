"""Spatial index that partitions any number of candidates into task-sized cells and routes queries to them.

A layout is a k-d tree whose leaves are small bounding boxes; adjacent boxes are merged into cells. Large cells limit
query replication, while small boxes still allow cells to be pruned. The root layout is shipped with every task.
Oversized cells are split recursively by child layouts, which are stored in a table and joined to each cell's rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import ArrayType, StructType

from cohortlens.arrays import rebatch, to_matrix, from_matrix
from cohortlens.functions.numeric import seeded_uniform
from cohortlens.neighbours.block import to_clipped_matrix
from cohortlens.neighbours.cells import KdTree, row_norms
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.runtime import collect_compressed, materialize

# Maximum number of candidates per cell.
CELL_ROWS = 65_536
BOX_ROWS = 512

# Approximate maximum number of boxes per layout. Larger inputs need more levels.
BOXES_PER_LAYOUT = 8192

# A cell's probe rows are salted into lanes of roughly these sizes. Each lane is a task with its own copy of the cell.
MIN_LANE_ROWS, MAX_LANE_ROWS = 8192, 262_144

# A task holds its cell and this many probe rows in memory at a time, regardless of lane size.
PIECE_ROWS = 16_384

_SAMPLE_PER_BOX = 32
_MAX_BROADCAST_CELLS = 500_000

# Column prefixes that prevent name collisions when the probe side (visits) and build side (contents) are unioned.
_VISIT, _CONTENT = "visit_", "content_"

# Yields each row once per target cell of a layout, with the cell id in ``_inner``.
CellPartitioner = Callable[[pa.Table, KdTree], Iterator[pa.Table]]


class _RowGroup(NamedTuple):
    """Consecutive rows of one lane, all from either the probe side or the build side."""

    lane: tuple[int, int]
    is_visit: bool
    rows: pa.RecordBatch


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_RowGroup]:
    for batch in filter(len, batches):
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("cell", "lane", "is_visit")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            cell, lane, is_visit = keys[start].tolist()
            prefix = _VISIT if is_visit else _CONTENT
            columns = {
                name.removeprefix(prefix): batch[name]
                for name in batch.column_names
                if name.startswith(prefix)
            }
            yield _RowGroup(
                (cell, lane), bool(is_visit), pa.record_batch(columns)[start:stop]
            )


def serve_by_cell(
    visits: DataFrame,
    contents: DataFrame,
    serve: Callable[[Iterator[pa.Table], pa.Table], Iterator[pa.Table]],
    schema: StructType | str,
    weight: str = "1",
) -> DataFrame:
    """Cogroup ``visits`` (probe side) and ``contents`` (build side) by cell and apply ``serve`` to each lane.

    A lane is a salt bucket of one cell. Build rows sort first, so probe rows can stream through ``serve`` in chunks.
    Each probe row must have a ``point`` and counts as ``weight`` rows when sizing lanes.
    """
    cell_counts = materialize(
        aggregate_by(visits, ["cell"], count=f"bigint(sum({weight}))")
    )
    n_cells, n_probe_rows = aggregate_by(
        cell_counts, n_cells="count(*)", n_visits="coalesce(sum(count), 0)"
    ).first()
    parallelism = visits.sparkSession.sparkContext.defaultParallelism
    rows_per_lane = min(
        max(math.ceil(n_probe_rows / parallelism), MIN_LANE_ROWS), MAX_LANE_ROWS
    )
    lane_counts = cell_counts.selectExpr(
        "cell", f"greatest(bigint(round(count / {rows_per_lane})), 1) AS _n_lanes"
    )
    lane_counts = (
        broadcast(lane_counts) if n_cells <= _MAX_BROADCAST_CELLS else lane_counts
    )

    def assign_lanes(rows: DataFrame, prefix: str, lane_expr: str) -> DataFrame:
        aliases = (f"{name} AS {prefix}{name}" for name in rows.columns)
        return rows.join(lane_counts, "cell").selectExpr(
            "cell", f"{lane_expr} AS lane", f"{prefix == _VISIT} AS is_visit", *aliases
        )

    chunk_size = PIECE_ROWS

    def process_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lane_groups in groupby(
            _iter_row_groups(batches), lambda group: group.lane
        ):
            build_table = pa.table({})
            # Arrow's pool would otherwise retain memory from earlier cells, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            for is_visit, groups in groupby(lane_groups, lambda group: group.is_visit):
                if is_visit:
                    for result in serve(
                        rebatch((group.rows for group in groups), chunk_size),
                        build_table,
                    ):
                        yield from result.to_batches()
                else:
                    build_table = pa.Table.from_batches(group.rows for group in groups)

    replicated = assign_lanes(contents, _CONTENT, "explode(sequence(0L, _n_lanes - 1))")
    combined = assign_lanes(
        visits, _VISIT, "pmod(xxhash64(point), _n_lanes)"
    ).unionByName(replicated, allowMissingColumns=True)
    # Spark converts long runs of null arrays to Arrow much more slowly than runs of empty arrays.
    array_columns = [
        field.name for field in combined.schema if isinstance(field.dataType, ArrayType)
    ]
    combined = with_columns(
        combined, **{name: f"coalesce({name}, array())" for name in array_columns}
    )
    # Use more partitions than lanes so that few lanes hash to the same partition.
    partitioned = combined.repartition(
        3 * (n_cells + n_probe_rows // rows_per_lane) + 1, "cell", "lane"
    )
    return partitioned.sortWithinPartitions("cell", "lane", "is_visit").mapInArrow(
        process_lanes, schema
    )


def place_points(rows: pa.Table, layout: KdTree) -> Iterator[pa.Table]:
    """Assign each row to its home cell or, if it has a ``reach``, to every cell in range, copying one cell at a time."""
    points = to_clipped_matrix(rows["point"])
    if "reach" not in rows.column_names:
        yield rows.append_column("_inner", pa.array(layout.home_cells(points)))
        return
    rows = rows.combine_chunks()
    for cell, indices in layout.cells_within(points, rows["reach"].to_numpy()):
        yield rows.take(indices).append_column(
            "_inner", pa.array(np.full(len(indices), cell, np.int32))
        )


def _assign_cells_with_distance(rows: pa.Table, layout: KdTree) -> Iterator[pa.Table]:
    """Assign each row to its home box and append its distance from the box centre as an extra coordinate."""
    points = to_matrix(rows["point"])
    boxes = layout.home_cells(to_clipped_matrix(rows["point"]))
    distances = row_norms(
        points - np.array([leaf.centre for leaf in layout.leaves()])[boxes]
    )
    yield pa.table(
        {
            "cell": rows["cell"],
            "point": from_matrix(np.column_stack([points, distances])),
            "_inner": boxes,
        }
    )


def _assign_inner_cells(
    rows: DataFrame, layouts: KdTree | DataFrame, partitioner: CellPartitioner
) -> DataFrame:
    """Add ``_inner`` using the root layout or the ``layout`` of each row's ``cell``; -1 if the cell has no layout."""

    def apply_root_layout(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, PIECE_ROWS):
            for assigned in partitioner(chunk, layouts):
                yield from assigned.to_batches()

    def apply_cell_layout(
        chunks: Iterator[pa.Table], layout_table: pa.Table
    ) -> Iterator[pa.Table]:
        layout = (
            cloudpickle.loads(layout_table["layout"][0].as_py())
            if len(layout_table)
            else None
        )
        for chunk in chunks:
            if layout is None:
                yield chunk.append_column(
                    "_inner", pa.array(np.full(len(chunk), -1, np.int32))
                )
            else:
                yield from partitioner(chunk, layout)

    schema = rows.withColumn("_inner", lit(None).cast("int")).schema.toNullable()
    if isinstance(layouts, KdTree):
        return rows.mapInArrow(apply_root_layout, schema)
    return serve_by_cell(materialize(rows), layouts, apply_cell_layout, schema)


def _descend_one_level(
    rows: DataFrame,
    layouts: KdTree | DataFrame,
    partitioner: CellPartitioner = place_points,
) -> DataFrame:
    return with_columns(
        _assign_inner_cells(rows, layouts, partitioner),
        cell="IF(_inner < 0, cell, xxhash64(cell, _inner))",
    ).drop("_inner")


def _build_layout(sample: pa.Table) -> KdTree:
    return KdTree.around(
        to_matrix(sample.sort_by("student_id")["point"]), _SAMPLE_PER_BOX
    )


def _compute_cell_bounds(
    candidates: DataFrame, layouts: KdTree | DataFrame
) -> DataFrame:
    assigned = _assign_inner_cells(candidates, layouts, _assign_cells_with_distance)
    coordinates = assigned.selectExpr(
        "cell", "_inner", "posexplode_outer(point) AS (slot, value)"
    )
    return aggregate_by(
        coordinates,
        ["cell", "_inner", "slot"],
        size="count(*)",
        low="min(value)",
        high="max(value)",
    )


def _finalize_layout(layout: KdTree, bounds: pa.Table) -> KdTree:
    sorted_bounds = bounds.sort_by([("_inner", "ascending"), ("slot", "ascending")])
    shape = (-1, len(layout.low) + 1)
    sizes, lows, highs = (
        sorted_bounds[name].to_numpy().reshape(shape)
        for name in ("size", "low", "high")
    )
    return layout.measured(
        sizes[:, 0], lows[:, :-1], highs[:, :-1], highs[:, -1]
    ).joined_up_to(CELL_ROWS)


def _sample_per_cell(candidates: DataFrame, size: int | str, level: int) -> DataFrame:
    """Return a bounded sample from each cell, where ``size`` is the cell's candidate count."""
    n_boxes = f"least(ceil({size} / {BOX_ROWS}), {BOXES_PER_LAYOUT})"
    return candidates.filter(
        f"{seeded_uniform(level, 'student_id')} <= {n_boxes} * {_SAMPLE_PER_BOX} / {size}"
    )


def _build_inner_layouts(oversized_cell_rows: DataFrame, level: int) -> DataFrame:
    """Build one ``layout`` per ``cell``. Each input row must include its cell's candidate ``count``."""

    def serialize_layout(rows: pa.Table, layout: KdTree) -> pa.Table:
        return pa.table(
            {"cell": rows["cell"][:1], "layout": [cloudpickle.dumps(layout)]}
        )

    def apply_bounds(bounds: pa.Table, layout_table: pa.Table) -> pa.Table:
        return serialize_layout(
            layout_table,
            _finalize_layout(
                cloudpickle.loads(layout_table["layout"][0].as_py()), bounds
            ),
        )

    samples = _sample_per_cell(oversized_cell_rows, "count", level).groupBy("cell")
    schema = "cell long, layout binary"
    initial_layouts = materialize(
        samples.applyInArrow(
            lambda sample: serialize_layout(sample, _build_layout(sample)), schema
        )
    )
    bounds = _compute_cell_bounds(
        oversized_cell_rows.select("cell", "point"), initial_layouts
    )
    return materialize(
        bounds.groupBy("cell")
        .cogroup(initial_layouts.groupBy("cell"))
        .applyInArrow(apply_bounds, schema)
    )


@dataclass(frozen=True)
class CellIndex:
    """The ``candidates`` with their assigned ``cell``, and the per-level layouts used for routing."""

    candidates: DataFrame
    levels: list[KdTree | DataFrame]

    @classmethod
    def build(cls, candidates: DataFrame, n_candidates: int) -> Self:
        """Fit each layout on a sample, then compute its bounds. Duplicates of a point must be far below ``CELL_ROWS``."""
        assigned = with_columns(candidates, cell="0L")
        initial_layout = _build_layout(
            collect_compressed(
                _sample_per_cell(assigned, n_candidates, level=0).select(
                    "student_id", "point"
                )
            )
        )
        levels = [
            _finalize_layout(
                initial_layout,
                _compute_cell_bounds(
                    assigned.select("cell", "point"), initial_layout
                ).toArrow(),
            )
        ]
        while True:
            assigned = materialize(_descend_one_level(assigned, levels[-1]))
            oversized_cells = (
                assigned.groupBy("cell").count().filter(f"count > {CELL_ROWS}")
            )
            if oversized_cells.isEmpty():
                return cls(assigned, levels)
            levels.append(
                _build_inner_layouts(
                    assigned.join(oversized_cells, "cell"), len(levels)
                )
            )

    @property
    def is_one_cell(self) -> bool:
        return len(self.levels) == 1 and self.levels[0].cell is not None

    def stays_home(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return an executor-side predicate that flags points guaranteed to have at most one cell within reach."""
        root_layout = self.levels[0]
        subdivided_cells = {
            leaf.cell for leaf in root_layout.leaves() if leaf.size > CELL_ROWS
        }

        def reaches_one_cell(points: np.ndarray, reach: np.ndarray) -> np.ndarray:
            n_cells = np.zeros(len(points), int)
            for cell, indices in root_layout.cells_within(points, reach):
                n_cells[indices] += 2 if cell in subdivided_cells else 1
            return n_cells <= 1

        return (
            (lambda points, _: np.ones(len(points), bool))
            if self.is_one_cell
            else reaches_one_cell
        )

    def route(
        self, queries: DataFrame, partitioner: CellPartitioner = place_points
    ) -> DataFrame:
        """Assign each query to its home ``cell`` or, if it has a ``reach``, replicate it to every cell in range."""
        routed = with_columns(queries, cell="0L")
        for layouts in self.levels:
            routed = _descend_one_level(routed, layouts, partitioner)
        return routed
