"""Memory bounds of the neighbour search: a task holds one cell and one chunk of queries, regardless of query count."""

import pickle
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from cohortlens.arrays import rebatch, from_matrix
from cohortlens.neighbours import index, search
from cohortlens.neighbours.block import CandidateBlock
from cohortlens.neighbours.cells import KdTree
from tests.memory import measure_peak_memory


def _students(points):
    ids = [f"S{i:05d}" for i in range(len(points))]
    folds = np.arange(len(points)) % 3
    return pa.table(
        {
            "student_id": ids,
            "point": from_matrix(points),
            "dropped_out": points[:, 0] > 0,
            "holdout": folds,
        }
    )


def test_rebatch_yields_fixed_size_chunks():
    batch = pa.record_batch({"number": np.arange(23)})
    chunks = list(rebatch([batch[:0], batch[:3], batch[3:20], batch[20:]], 5))
    assert list(map(len, chunks)) == [5, 5, 5, 5, 3] and pa.concat_tables(
        chunks
    ) == pa.table(batch)


def test_large_query_group_is_processed_in_chunks_against_full_cell(spark, monkeypatch):
    def count_rows(query_chunks, candidates):
        for chunk in query_chunks:
            yield pa.table(
                {
                    "cell": chunk["cell"][:1],
                    "n_visitors": [len(chunk)],
                    "n_held": [len(candidates)],
                }
            )

    monkeypatch.setattr(index, "PIECE_ROWS", 400)
    queries_df = spark.range(3000).selectExpr(
        "id % 3 AS cell", "array(double(id)) AS point"
    )
    candidates_df = spark.range(36_000).selectExpr("id % 3 + 1 AS cell")
    counts = index.serve_by_cell(
        queries_df, candidates_df, count_rows, "cell long, n_visitors long, n_held long"
    ).collect()
    assert sorted(counts) == [
        (cell, size, 12_000 * (cell > 0))
        for cell in range(3)
        for size in (200, 400, 400)
    ]


def test_duplicate_points_across_chunks_do_not_duplicate_results(spark, monkeypatch):
    points = np.tile(np.random.default_rng(0).normal(size=(40, 4)), (5, 1))
    students = spark.createDataFrame(_students(points)).repartition(4)
    expected = search.search_broadcast(
        students, search.broadcast_if_small(students, 7, 2**20), 7
    )
    monkeypatch.setattr(index, "PIECE_ROWS", 9)
    assert sorted(search.search_cells(students, students, 7).collect()) == sorted(
        expected.collect()
    )


def test_unbounded_queries_are_replicated_one_cell_at_a_time():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KdTree.around(points, 20)
    replicas = index.place_points(
        pa.table({"point": from_matrix(points), "reach": np.full(500, np.inf)}), tree
    )
    assert list(map(len, replicas)) == [500] * len(tree.leaves())


def test_large_search_radius_uses_bounded_memory():
    rng = np.random.default_rng(0)
    candidates = rng.normal(size=(40_000, 8))
    queries = rng.normal(size=(300, 8))
    block = CandidateBlock(_students(candidates))
    tracemalloc.start()
    try:
        pairs = block.nearest_pairs(queries, -1, np.full(len(queries), 100.0), 60)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = [
        np.argsort(np.square(candidates - query).sum(axis=1))[:60] for query in queries
    ]
    assert (
        np.array_equal(pairs.candidate, np.concatenate(expected)) and peak < 60 * 2**20
    )


def test_kd_tree_unpickles_in_bounded_memory_and_preserves_routing():
    points = np.random.default_rng(0).normal(size=(4000, 24))
    tree = KdTree.around(points, 4).joined_up_to(200)
    loaded, peak = measure_peak_memory(
        pickle.loads, pickle.dumps(tree, pickle.HIGHEST_PROTOCOL)
    )

    def get_routes(kd_tree):
        return {
            cell: list(rows)
            for cell, rows in kd_tree.cells_within(points[:200], np.full(200, 3.0))
        }

    assert get_routes(loaded) == get_routes(tree) and np.array_equal(
        loaded.home_cells(points), tree.home_cells(points)
    )
    assert peak < 4000 * len(tree.leaves())


def test_routing_does_not_retain_reference_to_points():
    points = np.random.default_rng(0).normal(size=(500, 4))
    routes = list(
        KdTree.around(points, 20).joined_up_to(100).cells_within(points, np.ones(500))
    )
    points_ref = weakref.ref(points)
    del points
    assert routes and points_ref() is None


def test_large_k_peak_memory_is_proportional_to_result_size():
    rng = np.random.default_rng(0)
    candidates = rng.normal(size=(2000, 6))
    queries = rng.normal(size=(index.PIECE_ROWS, 6))
    block = CandidateBlock(_students(candidates))
    unbounded = np.full(len(queries), np.inf)
    pairs, peak = measure_peak_memory(block.nearest_pairs, queries, -1, unbounded, 80)
    expected = [
        np.argsort(np.square(candidates - query).sum(axis=1))[:80]
        for query in queries[::100]
    ]
    assert np.array_equal(pairs.candidate.reshape(-1, 80)[::100], expected)
    assert peak < 2.5 * sum(column.nbytes for column in pairs)


def test_building_candidate_block_copies_points_only_once():
    """Sparse binary features cause unbalanced splits, so the tree grows deep while its nodes are still large."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30_000, 24))
    points[:, :8] = 100 * (rng.random((30_000, 8)) < 0.03)
    block, peak = measure_peak_memory(CandidateBlock, _students(points))
    pairs = block.nearest_pairs(points[:50], -1, np.full(50, np.inf), 1)
    assert list(pairs.candidate) == list(range(50)) and peak < 1.5 * points.nbytes
