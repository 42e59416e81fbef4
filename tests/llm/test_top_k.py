import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortlens.llm import jobs, top_k
from cohortlens.llm.jobs_sql import NEAREST_VECTORS
from cohortlens.llm.top_k import TileConfig, quantise, search_top_k
from tests.checks import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns


def run_top_k_search(
    spark, rows, k, tile_config=TileConfig(), query_every=1
) -> list[tuple]:
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>"),
        "score",
        "rank",
        "slice",
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return sorted(map(tuple, search_top_k(queries, vectors, k, tile_config).collect()))


def brute_force_top_k(rows, k, query_every=1) -> list[tuple]:
    results = []
    for query_id, query in rows[::query_every]:
        neg_scores = sorted(
            (-sum(a * b for a, b in zip(query, v, strict=False)), i)
            for i, v in rows
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(neg_scores[:k], 1)
        ]
    return results


def test_nearest_vectors_matches_brute_force_sql(spark, medium_dir):
    assert_same_rows(
        jobs.nearest_vectors(spark, medium_dir), run_sql(medium_dir, NEAREST_VECTORS)
    )


@pytest.mark.parametrize("n_slices", [1, 3])
def test_handles_ties_negative_scores_and_skew_across_tiles(
    spark, many_partitions, n_slices
):
    matrix = np.random.default_rng(n_slices).integers(-2, 3, (600, 7))
    matrix[:, 0], matrix[1::3], matrix[35], matrix[70] = (
        1,
        matrix[1],
        0,
        [-9, 0, 0, 0, 0, 0, 1],
    )
    rows = list(enumerate(matrix.tolist()))
    tile_config = TileConfig(n_slices, shard_rows=90, block_rows=30)
    assert run_top_k_search(
        spark, rows, 4, tile_config, query_every=7
    ) == brute_force_top_k(rows, 4, query_every=7)


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    large_value = 2**29 + 1
    valid_rows = [
        (0, [large_value, large_value]),
        (1, [large_value, 2]),
        (2, [large_value, 3, 5]),
        (3, []),
        (4, [-1] * 3000),
    ]
    ignored_rows = [
        (None, [1]),
        (5, None),
        (6, [1, None]),
        (1, [large_value, 2]),
        (3, [7]),
    ]
    assert run_top_k_search(spark, valid_rows + ignored_rows, 9) == brute_force_top_k(
        valid_rows, 9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    assert run_top_k_search(spark, rows, 5) == []


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(quantise(col("vector"), 256)).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]


@pytest.mark.parametrize("n_slices", [1, 2])
def test_supports_large_norm_vectors_when_returned_scores_fit_int64(spark, n_slices):
    tile_config = TileConfig(n_slices)
    large_norm_rows = [(0, [128, 128]), (1, [1_280_000_000, 0]), (2, [25, 51])]
    assert run_top_k_search(
        spark, large_norm_rows, 5, tile_config
    ) == brute_force_top_k(large_norm_rows, 5)
    # Partial scores of 2**80 cancel out, and the only overflowing score (-2**81) is outside the top k.
    cancelling_rows = [
        (0, [2**40, 2**40]),
        (1, [2**40, 3 - 2**40]),
        (2, [-(2**40), -(2**40)]),
        (3, [1, -2]),
    ]
    assert run_top_k_search(
        spark, cancelling_rows, 2, tile_config
    ) == brute_force_top_k(cancelling_rows, 2)


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_returned_score_overflows_int64(spark, sign):
    with pytest.raises(Exception, match="does not fit 64 bits"):
        run_top_k_search(spark, [(0, [2**40]), (1, [sign * 2**40]), (2, [1])], 2)


@pytest.mark.parametrize("n_vectors", [5000, 20_000])
def test_tiles_emit_at_most_k_rows_per_query_and_shard(spark, monkeypatch, n_vectors):
    output_ratios = []
    original_ask = top_k._ShardedVectors.ask

    def spy_ask(shards, queries, select, k):
        candidates = original_ask(shards, queries, select, k)
        output_ratios.append(
            candidates.count() / (queries.count() * shards.n_shards * k)
        )
        return candidates

    monkeypatch.setattr(top_k._ShardedVectors, "ask", spy_ask)
    matrix = np.random.default_rng(0).normal(0, 32, (n_vectors, 64)).astype(int)
    results = run_top_k_search(
        spark, list(enumerate(matrix.tolist())), 5, query_every=50
    )
    scores = matrix[::50] @ matrix.T - 10**9 * (
        np.arange(0, n_vectors, 50)[:, None] == np.arange(n_vectors)
    )
    assert [row[2] for row in results] == np.argsort(-scores, kind="stable")[
        :, :5
    ].ravel().tolist()
    assert output_ratios[0] == 1 and output_ratios[1] < 0.5
