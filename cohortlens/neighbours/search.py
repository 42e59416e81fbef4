"""K-nearest-neighbour join.

Candidates have ``student_id``, ``point``, ``dropped_out`` and ``holdout`` columns. Queries have
``point`` and ``holdout``, and never match a candidate with the same ``holdout``, so a single
search covers all cross-validation folds. The broadcast and indexed searches both add ``neighbours``:
up to ``k`` structs of distance, id and label, sorted by distance with ties broken by lowest id.
They also add ``n_compared``, the number of candidates left after pruning.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortlens.neighbours.block import (
    NEIGHBOURS_TYPE,
    ZERO_DISTANCE_TOLERANCE,
    CandidateBlock,
    to_clipped_matrix,
)
from cohortlens.neighbours.cells import KdTree
from cohortlens.neighbours.index import CellIndex, place_points, serve_by_cell
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.latest import first_per_key
from cohortlens.runtime import materialize

# Fraction of the search radius used by approximate search; gives about 95% recall.
APPROXIMATE_REACH = 0.6

_CANDIDATE_COLUMNS = ("student_id", "point", "dropped_out", "holdout")

# Two hashes identify a query using a tenth of the bytes of its point.
_QUERY_KEY = {
    "_query": "xxhash64(point, holdout)",
    "_query_check": "xxhash64(holdout, point)",
}


def _limit_duplicate_points(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest student ids per point and holdout, since the others can never be neighbours."""
    # The hash is redundant in the key, but lets the sort avoid array comparisons.
    dedup_key = ["xxhash64(point)", "point", "holdout"]
    return first_per_key(
        candidates.select(*_CANDIDATE_COLUMNS), dedup_key, ["student_id"], k
    )


def broadcast_if_small(
    candidates: DataFrame, k: int, max_bytes: int
) -> Broadcast | None:
    """Broadcast the candidates as an Arrow table. Return ``None`` if there are none or they exceed ``max_bytes``."""
    (n_bytes,) = aggregate_by(
        candidates, n_bytes="sum(8 * size(point) + octet_length(student_id) + 16)"
    ).first()
    if not n_bytes or n_bytes > max_bytes:
        return None
    return candidates.sparkSession.sparkContext.broadcast(
        _limit_duplicate_points(candidates, k).toArrow()
    )


def search_broadcast(queries: DataFrame, candidates: Broadcast, k: int) -> DataFrame:
    """Run an exact search against broadcast candidates, without a shuffle."""

    @arrow_udf(f"neighbours {NEIGHBOURS_TYPE}, n_compared long")
    def find_nearest(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        block = CandidateBlock(candidates.value)
        for points, folds in batches:
            results = block.neighbours(
                to_clipped_matrix(points),
                folds.to_numpy(),
                np.full(len(points), np.inf),
                k,
            )
            yield pa.StructArray.from_arrays(results, ["neighbours", "n_compared"])

    return queries.withColumn("_found", find_nearest("point", "holdout")).select(
        *queries.columns, "_found.*"
    )


def _deduplicate_queries(chunks: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Drop duplicate queries within and across chunks, keeping only the keys of earlier chunks in memory."""
    seen_keys = np.zeros((0, len(_QUERY_KEY)), np.int64)
    for chunk in chunks:
        keys = np.column_stack([chunk[name].to_numpy() for name in _QUERY_KEY])
        matching_keys = seen_keys[np.isin(seen_keys[:, 0], keys[:, 0])]
        first_indices = np.unique(
            np.vstack([matching_keys, keys]), axis=0, return_index=True
        )[1] - len(matching_keys)
        new_indices = first_indices[first_indices >= 0]
        seen_keys = np.vstack([seen_keys, keys[new_indices]])
        if len(new_indices):
            yield chunk.take(new_indices)


def _assign_distinct_queries(queries: pa.Table, layout: KdTree) -> Iterator[pa.Table]:
    """Deduplicate a chunk to avoid hot keys, then assign home cells. Duplicates across chunks hash to the same lane."""
    for distinct_queries in _deduplicate_queries([queries]):
        yield from place_points(distinct_queries, layout)


def _visit(
    index: CellIndex,
    routed_queries: DataFrame,
    keep_columns: list[str],
    k: int,
    reach: float,
) -> DataFrame:
    """Find each query's neighbours within its ``radius`` in its ``cell``, passing ``keep_columns`` through."""

    def search_cell(
        chunks: Iterator[pa.Table], candidates: pa.Table
    ) -> Iterator[pa.Table]:
        block = CandidateBlock(candidates)
        for queries in _deduplicate_queries(chunks):
            folds = queries["holdout"].to_numpy()
            radius = queries["radius"].to_numpy()
            neighbours, n_compared = block.neighbours(
                to_clipped_matrix(queries["point"]), folds, radius, k, reach
            )
            yield queries.select(keep_columns).append_column(
                "neighbours", neighbours
            ).append_column("n_compared", [n_compared])

    result_exprs = (
        f"CAST(NULL AS {NEIGHBOURS_TYPE}) AS neighbours",
        "bigint(NULL) AS n_compared",
    )
    schema = routed_queries.selectExpr(*keep_columns, *result_exprs).schema
    return serve_by_cell(
        materialize(routed_queries), index.candidates, search_cell, schema
    )


def build_cell_index(candidates: DataFrame, k: int) -> CellIndex | None:
    """Build a reusable index for searches of up to ``k`` neighbours. Return ``None`` if there are no candidates."""
    eligible_candidates = materialize(_limit_duplicate_points(candidates, k))
    n_candidates = eligible_candidates.count()
    return CellIndex.build(eligible_candidates, n_candidates) if n_candidates else None


def search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Index the candidates and run :func:`search_index` once."""
    return search_index(queries, build_cell_index(candidates, k), k, reach)


def search_index(
    queries: DataFrame, index: CellIndex | None, k: int, reach: float = 1.0
) -> DataFrame:
    """Search an index of any size by shuffling each distinct query to the cells that may contain its neighbours.

    Each query searches its home cell first. The k-th distance found there is an upper bound on the
    true one, so searching every other cell within that radius, with no limit on their number,
    gives an exact result. A ``reach`` below 1 makes the search approximate: it skips cells that
    intersect only the outer part of the radius, where few neighbours lie.
    """
    if index is None:
        return with_columns(
            queries, neighbours=f"CAST(array() AS {NEIGHBOURS_TYPE})", n_compared="0L"
        )
    key_columns = list(_QUERY_KEY)
    keyed_queries = materialize(with_columns(queries, **_QUERY_KEY))
    query_points = keyed_queries.select(*key_columns, "point", "holdout")
    home_queries = with_columns(
        index.route(query_points, _assign_distinct_queries), radius="double('inf')"
    )
    results = _visit(index, home_queries, [*query_points.columns, "cell"], k, reach)

    if not index.is_one_cell:
        home_results = materialize(results)
        radius_expr = f"coalesce(get(neighbours, {k - 1}).distance, double('inf'))"
        bounded_queries = with_columns(
            home_results,
            home="cell",
            radius=radius_expr,
            reach=f"{radius_expr} * {reach} + {ZERO_DISTANCE_TOLERANCE}",
        )
        cross_cell_queries = (
            index.route(bounded_queries.drop("neighbours", "n_compared"))
            .filter("cell <> home")
            .drop("home", "reach")
        )
        results = home_results.select(
            *key_columns, "neighbours", "n_compared"
        ).unionByName(_visit(index, cross_cell_queries, key_columns, k, reach))
    top_k_expr = f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k})"
    nearest = aggregate_by(
        results, key_columns, neighbours=top_k_expr, n_compared="sum(n_compared)"
    )
    # Join on a key the data is not already partitioned by, so that AQE can split partitions skewed by a hot point.
    join_key = f"struct({', '.join(key_columns)})"
    joined = with_columns(keyed_queries, _key=join_key).join(
        with_columns(nearest, _key=join_key), "_key", "left"
    )
    return joined.selectExpr(*queries.columns, "neighbours", "n_compared")


def find_similar_students(
    students: DataFrame, k: int = 7, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Return each student's ``k`` approximate nearest neighbours by ``point``, one per row, excluding self-matches."""
    queries = students.selectExpr("student_id", "point", "-1 AS holdout")
    candidates = students.selectExpr(
        "student_id", "point", "dropped_out", "0 AS holdout"
    )
    results = search_cells(queries, candidates, k + 1, reach)
    neighbours_expr = (
        f"slice(filter(neighbours, other -> other.student_id <> student_id), 1, {k})"
    )
    return results.selectExpr(
        "student_id", f"posexplode({neighbours_expr}) AS (index, other)"
    ).selectExpr(
        "student_id",
        "index + 1 AS position",
        "other.student_id AS neighbor_id",
        "other.distance AS distance",
        "other.dropped_out AS neighbor_dropped_out",
    )
