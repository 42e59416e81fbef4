"""Exact inner-product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

Vectors are partitioned into shards of rows and slices of dimensions, and queries into blocks. Each slice of a
shard produces one list of partial scores per query. A task processes one tile: the lists of one shard for one block.

1. Select the top entries of every list. Their exact scores, merged across shards, give each query a lower
   bound (``floor``) on its ``k``-th best score.
2. A vector that reaches the lower bound must score at least ``floor / n_slices`` in some slice. That threshold
   is sent to all lists, which report every entry that meets it.
3. Vectors reported by all slices tighten the lower bound. Any other vector is below the threshold in the slices
   that did not report it; those whose upper bound still reaches the lower bound are scored exactly.

Candidates are resolved locally within each shard, so only about ``k`` rows per query and shard are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from cohortlens.arrays import chunks
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.operators.frames import aggregate_by
from cohortlens.operators.latest import first_per_key

# Scores that overflow 64 bits are clamped to these bounds.
_TOO_LOW, _TOO_HIGH = -(2**63), 2**63 - 1

_MIN_SHARD_ROWS = 512

# Each list contributes this many times k candidates to the initial lower bound. Any value is safe; more tighten it.
_CANDIDATES_PER_RESULT = 8


@dataclass(frozen=True)
class TileConfig:
    """Partitioning settings. They bound the memory used per task and never affect the result."""

    n_slices: int = 2
    shard_rows: int = 32_768
    block_rows: int = 4096


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite one."""
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _clean_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id, vector or component, and deduplicate to one integer vector per id."""
    return (
        df.select(
            col(id_column).cast("long").alias(id_column),
            col("vector").cast("array<long>").alias("vector"),
        )
        .filter(col(id_column).isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy(id_column)
        .agg(F.min("vector").alias("vector"))
    )


def _split_by_magnitude(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield rows with their zero-padded vectors: doubles where no dot product can exceed 2**53, else Python ints."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    fits_double = np.square(matrix, dtype=float).sum(axis=1) < 2**52
    for mask, dtype in ((fits_double, float), (~fits_double, object)):
        if mask.any():
            yield table.drop_columns("vector").filter(mask), matrix[mask].astype(dtype)


def _to_integers(values: np.ndarray) -> np.ndarray:
    return values if values.dtype == object else values.astype(np.int64)


class _PartialScores(NamedTuple):
    """One matrix of partial ``scores`` per slice, with a row per query and a column per vector in id order."""

    scores: list[np.ndarray]
    queries: pa.Table
    vec_ids: np.ndarray
    is_other: np.ndarray


# Takes the partial scores and k, and returns a mask of the pairs to score exactly.
Selector = Callable[[_PartialScores, int], np.ndarray]


def _select_initial_candidates(lists: _PartialScores, k: int) -> np.ndarray:
    selected = np.zeros_like(lists.is_other)
    n_candidates = min(k * _CANDIDATES_PER_RESULT + 1, len(lists.vec_ids))
    for scores in lists.scores:
        np.put_along_axis(
            selected,
            np.argpartition(scores, -n_candidates, axis=1)[:, -n_candidates:],
            True,
            axis=1,
        )
    return selected


def _select_above_threshold(lists: _PartialScores, k: int) -> np.ndarray:
    """Select the pairs that can still reach the query's lower bound.

    A vector with an id greater than ``floor_id`` would lose a tie, so it gets a stricter threshold.
    """
    n_slices = len(lists.scores)
    is_unbounded = lists.queries["floor"].to_numpy()[:, None] == _TOO_LOW
    lower_bound = (
        lists.queries["floor"].to_numpy().astype(lists.scores[0].dtype)[:, None]
    )
    wins_ties = lists.vec_ids <= lists.queries["floor_id"].to_numpy()[:, None]
    threshold = lower_bound // n_slices + (~wins_ties | (lower_bound % n_slices > 0))
    reported = [(scores >= threshold) & lists.is_other for scores in lists.scores]

    upper_bound = sum(
        np.where(mask, scores, threshold - 1)
        for mask, scores in zip(reported, lists.scores, strict=True)
    )
    if len(lists.vec_ids) >= k:
        known_scores = np.where(
            np.logical_and.reduce(reported), upper_bound, lower_bound
        )
        lower_bound = np.partition(known_scores, -k, axis=1)[:, [-k]]
    return is_unbounded | (
        np.logical_or.reduce(reported) & (upper_bound >= lower_bound)
    )


def _score_tile(
    queries: pa.Table, shard: pa.Table, selector: Selector, k: int, n_slices: int
) -> pa.Table:
    """Compute exact scores for the selected pairs in one tile and return the top ``k`` per query."""
    results = [np.zeros((3, 0), np.int64)]
    for (query_rows, left), (vec_rows, right) in product(
        _split_by_magnitude(queries), _split_by_magnitude(shard.sort_by("vec_id"))
    ):
        query_ids = query_rows["query_id"].to_numpy()
        vec_ids = vec_rows["vec_id"].to_numpy()
        n_dims = min(left.shape[1], right.shape[1])
        left, right = left[:, :n_dims], right[:, :n_dims]
        if left.dtype != right.dtype:
            left, right = _to_integers(left), _to_integers(right)
        slices = [
            np.ascontiguousarray(right[:, i::n_slices].T) for i in range(n_slices)
        ]
        for batch in chunks(len(left), len(right)):
            slice_scores = [
                _to_integers(left[batch, i::n_slices].copy() @ matrix)
                for i, matrix in enumerate(slices)
            ]
            lists = _PartialScores(
                slice_scores,
                query_rows[batch],
                vec_ids,
                query_ids[batch, None] != vec_ids,
            )
            rows, columns = np.nonzero(selector(lists, k) & lists.is_other)
            pair_chunks = chunks(max(len(rows), 1), n_dims)
            scores = _to_integers(
                np.concatenate(
                    [
                        (left[batch][rows[idx]] * right[columns[idx]]).sum(axis=1)
                        for idx in pair_chunks
                    ]
                )
            )
            order = np.argsort(-scores, kind="stable")
            order = order[np.argsort(rows[order], kind="stable")]
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            clamped_scores = scores[top_k].clip(_TOO_LOW, _TOO_HIGH).astype(np.int64)
            matches = np.array(
                [query_ids[batch][rows[top_k]], vec_ids[columns[top_k]], clamped_scores]
            )
            results.append(
                matches[
                    :, clamped_scores >= lists.queries["floor"].to_numpy()[rows[top_k]]
                ]
            )
    return pa.table(
        dict(zip(("query_id", "vec_id", "score"), np.hstack(results), strict=True))
    )


def _hash_partition_id(id_column: str, n_partitions: int) -> Column:
    return pmod(xxhash64(id_column), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


class _ShardedVectors:
    """Vectors hash-partitioned into shards and replicated per query block, giving one tile per (shard, block)."""

    def __init__(self, vectors_df: DataFrame, n_queries: int, tile_config: TileConfig):
        n_vectors = vectors_df.count()
        self._n_slices = tile_config.n_slices
        parallelism = min(
            vectors_df.sparkSession.sparkContext.defaultParallelism,
            n_vectors // _MIN_SHARD_ROWS,
        )
        self.n_shards = max(
            math.ceil(n_vectors / tile_config.shard_rows), parallelism, 1
        )
        self._n_blocks = max(math.ceil(n_queries / tile_config.block_rows), 1)
        sharded_df = vectors_df.withColumn(
            "shard", _hash_partition_id("vec_id", self.n_shards)
        )
        self._vectors = sharded_df.withColumn(
            "block", _explode_partition_ids(self._n_blocks)
        )

    def ask(self, queries_df: DataFrame, selector: Selector, k: int) -> DataFrame:
        n_slices = self._n_slices
        tile_keys = ("shard", "block")
        blocks_df = queries_df.withColumn(
            "block", _hash_partition_id("query_id", self._n_blocks)
        )
        grouped_queries = blocks_df.withColumn(
            "shard", _explode_partition_ids(self.n_shards)
        ).groupBy(*tile_keys)
        return grouped_queries.cogroup(self._vectors.groupBy(*tile_keys)).applyInArrow(
            lambda block, shard: _score_tile(block, shard, selector, k, n_slices),
            "query_id long, vec_id long, score long",
        )


def _ranked(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark also applies the limit before the shuffle, which avoids skew."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scored_df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def search_top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    tile_config: TileConfig = TileConfig(),
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries_df`` needs a ``query_id`` and ``vectors_df`` a ``vec_id``, each with an integer ``vector``; other
    columns are ignored. A query excludes the vector with its own id. It returns all other vectors if there are
    fewer than ``k``, and no rows if there are none, as with empty input. Ties are broken by the smaller id.

    Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically smallest vector
    is used. Shorter vectors, including empty ones, are zero-padded. Components of any magnitude are multiplied
    exactly. An error is raised only if a score in the result overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    # Only the first k copies of a duplicate vector can be returned, plus one more if the query itself is among them.
    pruned_df = first_per_key(
        _clean_vectors(vectors_df, "vec_id"),
        ["xxhash64(vector)", "vector"],
        ["vec_id"],
        k + 1,
    )
    with staging_area(vectors_df.sparkSession) as stage:
        queries_df = stage(_clean_vectors(queries_df, "query_id"))
        shards = _ShardedVectors(stage(pruned_df), queries_df.count(), tile_config)
        candidates_df = _ranked(
            shards.ask(
                queries_df.withColumn("floor", lit(_TOO_LOW)),
                _select_initial_candidates,
                k,
            ),
            k,
        )
        bounds_df = stage(
            aggregate_by(
                candidates_df,
                ["query_id"],
                floor="min(score)",
                floor_id="max_by(vec_id, rank)",
            )
        )
        top_k_df = _ranked(
            shards.ask(
                queries_df.join(bounds_df, "query_id"), _select_above_threshold, k
            ),
            k,
        )

        overflow = raise_error(
            format_string(
                "The score of %s and %s does not fit 64 bits.", "query_id", "vec_id"
            )
        )
        score = when(col("score").isin(_TOO_LOW, _TOO_HIGH), overflow).otherwise(
            col("score")
        )
        return materialise(
            top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))
        )
