"""Model-agnostic Shapley values, estimated by antithetic permutation sampling.

The value of a feature coalition is the model's mean output over the background, using the student's
values for features in the coalition and the background sample's for the rest. Starting from each
background sample, features are switched to the student's values in a random order and in its reverse,
and each feature is credited with its marginal contribution (Mitchell et al., 2022).

Each permutation pair is drawn independently, so errors average out. For the same number of predictions,
this is several times more accurate than a regression on one shared sample of coalitions. A student's
Shapley values sum to their score minus the base value, and an unused feature gets exactly 0.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    element_at,
    lit,
    monotonically_increasing_id,
)

from cohortlens.arrays import chunks, to_matrix, from_matrix
from cohortlens.explain.background import Background
from cohortlens.models.classifier import Predictor
from cohortlens.models.knn import NearestNeighbours
from cohortlens.models.sampling import SEED
from cohortlens.neighbours.blends import (
    Blends,
    sum_weighted_votes,
    prepare_voting_index,
)
from cohortlens.operators.frames import aggregate_by
from cohortlens.runtime import materialize

# Permutation pairs are allocated to background samples in proportion to their weight, with at least one each.
WALK_PAIRS = 40

# Explaining a student takes a few thousand predictions, so partitions are sized by row count rather than bytes.
STUDENTS_PER_TASK = 20_000

# When scoring requires a shuffle, process this many perturbed samples per core at a time to bound the shuffle size.
PROBES_PER_CORE = 4_000_000

_PROBES_IN_CACHE = 11_000


@dataclass(frozen=True)
class _PermutationSampler:
    """Generates the perturbed samples (probes) for a student and converts their scores to Shapley values.

    The probes are the intermediate steps of each permutation, in order. ``known`` is the mask of
    features that take the student's value, and ``fill`` holds the background values for the rest.
    """

    start: np.ndarray
    weight: np.ndarray
    turn: np.ndarray
    known: np.ndarray
    fill: np.ndarray

    @classmethod
    def plan(cls, background: Background, pairs: int, seed: int) -> Self:
        n_features = background.typical.shape[1]
        pair_counts = np.maximum(1, np.rint(background.weights * pairs)).astype(int)
        background_idx = np.tile(np.repeat(np.arange(len(pair_counts)), pair_counts), 2)
        forward = np.random.default_rng(seed).permuted(
            np.tile(np.arange(n_features), (pair_counts.sum(), 1)), axis=1
        )
        ranks = np.vstack([forward, n_features - 1 - forward])
        mask = (ranks[:, None, :] < np.arange(1, n_features)[:, None]).reshape(
            -1, n_features
        )
        fill_values = np.repeat(
            background.typical[background_idx], n_features - 1, axis=0
        )
        return cls(
            background_idx,
            (background.weights / (2 * pair_counts))[background_idx],
            ranks,
            mask,
            fill_values,
        )

    def probes(self, students: np.ndarray) -> np.ndarray:
        return np.where(self.known, students[:, None, :], self.fill).reshape(
            -1, students.shape[1]
        )

    @cached_property
    def _switches(self) -> tuple[np.ndarray, np.ndarray]:
        """Each probe's last switched feature and its previous value, which is NaN at the start of a permutation."""
        switched = np.argsort(self.turn)[:, :-1].ravel()
        return switched, np.where(
            self.known.sum(axis=1) > 1,
            self.fill[np.arange(len(switched)), switched],
            np.nan,
        )

    def scores(
        self, students: np.ndarray, predict: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score each probe, reusing the previous prediction when the switched feature's value is unchanged."""
        switched, previous_values = self._switches
        is_changed = (students.take(switched, 1) != previous_values).ravel()
        return predict(self.probes(students).compress(is_changed, axis=0))[
            is_changed.cumsum() - 1
        ]

    def shapley_values(
        self,
        background_scores: np.ndarray,
        probe_scores: np.ndarray,
        student_scores: np.ndarray,
    ) -> np.ndarray:
        """Compute Shapley values as the weighted mean of each feature's marginal contributions."""
        n_permutations, n_features = self.turn.shape
        path_scores = np.empty((len(student_scores), n_permutations, n_features + 1))
        path_scores[:, :, 0] = background_scores[self.start]
        path_scores[:, :, 1:-1] = probe_scores.reshape(
            len(student_scores), n_permutations, -1
        )
        path_scores[:, :, -1] = student_scores[:, None]
        return (
            self.weight
            @ np.diff(path_scores)[:, np.arange(n_permutations)[:, None], self.turn]
        )

    def as_blends(
        self, background_samples: np.ndarray, background_weights: np.ndarray
    ) -> Blends:
        """Stack the background samples, the probes and the student, with the weights to apply to their scores.

        Shapley values are linear in the scores. The weight columns yield ``phi``, the score and the base value.
        """
        (n_permutations, n_features), n_background = self.turn.shape, len(
            background_samples
        )
        n_points = n_background + len(self.known) + 1
        probe_indices = n_background + np.arange(len(self.known)).reshape(
            n_permutations, -1
        )
        path_indices = np.column_stack(
            [self.start, probe_indices, np.full(n_permutations, n_points - 1)]
        )
        weights = np.zeros((n_points, n_features + 2))
        for offset, sign in ((1, 1), (0, -1)):
            point_indices = np.take_along_axis(path_indices, self.turn + offset, axis=1)
            np.add.at(
                weights,
                (point_indices, np.arange(n_features)),
                sign * self.weight[:, None],
            )
        weights[-1, n_features], weights[:n_background, n_features + 1] = (
            1,
            background_weights,
        )
        mask = np.vstack(
            [
                np.zeros_like(background_samples, bool),
                self.known,
                np.ones(n_features, bool),
            ]
        )
        return Blends(
            mask,
            np.vstack([background_samples, self.fill, background_samples[0]]),
            weights,
        )


def _explain_in_batches(
    df: DataFrame, n_probes: int, explain_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``explain_fn`` to batches of distinct ``features``, keyed by ``number``, and join the results to ``df``."""
    distinct_df = materialize(
        df.select("features")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        1, math.ceil(distinct_df.count() * n_probes / (PROBES_PER_CORE * n_cores))
    )
    batches = (
        distinct_df.filter(f"pmod(xxhash64(number), {n_batches}) = {batch_id}")
        for batch_id in range(n_batches)
    )
    explained_df = reduce(
        DataFrame.union,
        (
            materialize(explain_fn(batch.repartition(n_cores, "number")))
            for batch in batches
        ),
    )
    return df.join(distinct_df.join(explained_df, "number"), "features").select(
        *df.columns, *explained_df.columns[1:]
    )


def _repartition_by_student(df: DataFrame) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * max(1, math.ceil(df.count() / STUDENTS_PER_TASK / n_cores)),
        "student_id",
    )


def explain_local_model(
    df: DataFrame,
    model: Predictor,
    background: Background,
    pairs: int = WALK_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``probability``, ``phi`` and ``base_value`` for a model that runs inside a task, without shuffling probes."""
    sampler = _PermutationSampler.plan(background, pairs, seed)
    sampler = replace(
        sampler, fill=model.prepare(sampler.fill).astype(model.rough_type)
    )
    background_scores = model(background.typical)

    @arrow_udf("probability double, phi array<double>")
    def explain_udf(features: pa.Array) -> pa.Array:
        students, inverse = np.unique(to_matrix(features), axis=0, return_inverse=True)
        prepared = model.prepare(students).astype(model.rough_type)
        scores = model(students)
        phi = np.empty_like(students)
        for chunk in chunks(
            len(students), len(sampler.known), max(model.min_rows, _PROBES_IN_CACHE)
        ):
            phi[chunk] = sampler.shapley_values(
                background_scores,
                sampler.scores(prepared[chunk], model.from_prepared),
                scores[chunk],
            )
        return pa.StructArray.from_arrays(
            [pa.array(scores[inverse]), from_matrix(phi[inverse])],
            ["probability", "phi"],
        )

    explained_df = _repartition_by_student(df).withColumn(
        "explanation", explain_udf("features")
    )
    base_value = lit(float(background.weights @ background_scores)).alias("base_value")
    return explained_df.select(*df.columns, "explanation.*", base_value)


def explain_knn(
    df: DataFrame,
    model: NearestNeighbours,
    background: Background,
    pairs: int = WALK_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Add the same columns as :func:`explain_local_model` for a k-NN model with a training set of any size.

    Each student is sent to the cells of the model's index and the probes are built there, so probes are never shuffled.
    """
    standardize = model.scaler.model_input
    n_features = background.typical.shape[1]
    blends = _PermutationSampler.plan(background, pairs, seed).as_blends(
        background.typical, background.weights
    )
    blends, index = replace(
        blends, fill=standardize(blends.fill)
    ), prepare_voting_index(model.index)

    @arrow_udf("array<double>")
    def standardize_udf(features: pa.Array) -> pa.Array:
        return from_matrix(standardize(to_matrix(features)))

    def explain_batch(students: DataFrame) -> DataFrame:
        return sum_weighted_votes(
            index,
            students.withColumn("point", standardize_udf("features")),
            blends,
            model.k,
        ).selectExpr(
            "number",
            f"total[{n_features}] AS probability",
            f"slice(total, 1, {n_features}) AS phi",
            # Cells are summed in a non-deterministic order, so round off the floating-point noise.
            f"round(total[{n_features + 1}], 12) AS base_value",
        )

    return _explain_in_batches(df, len(blends.known), explain_batch)


def explain_distributed_model(
    df: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    background: Background,
    pairs: int = WALK_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Add the same columns as :func:`explain_local_model` for a model that can only ``score`` a DataFrame.

    The same probes are scored as rows of ``features`` and grouped by student. Duplicate students are explained once.
    """
    spark = df.sparkSession
    sampler = _PermutationSampler.plan(background, pairs, seed)
    background_table = pa.table(
        {
            "number": np.arange(len(background.sizes)),
            "features": from_matrix(background.typical),
        }
    )
    scored_df = score(spark.createDataFrame(background_table)).select(
        "number", "probability"
    )
    background_scores = scored_df.toArrow().sort_by("number")["probability"].to_numpy()

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, student in zip(
                batch["number"].to_pylist(), to_matrix(batch["features"]), strict=True
            ):
                probes = from_matrix(
                    np.vstack([sampler.probes(student[None]), student])
                )
                steps = np.arange(len(probes))
                yield pa.record_batch(
                    {
                        "number": np.full_like(steps, row_id),
                        "step": steps,
                        "features": probes,
                    }
                )

    @arrow_udf("array<double>")
    def shapley_udf(scores: pa.Array) -> pa.Array:
        matrices = (
            to_matrix(scores[chunk])
            for chunk in chunks(len(scores), len(sampler.known))
        )
        return from_matrix(
            np.vstack(
                [
                    sampler.shapley_values(background_scores, m[:, :-1], m[:, -1])
                    for m in matrices
                ]
            )
        )

    def explain_batch(students: DataFrame) -> DataFrame:
        probes_df = students.mapInArrow(
            generate_probes, "number long, step long, features array<double>"
        )
        ordered_scores_expr = (
            "sort_array(collect_list(struct(step, probability))).probability"
        )
        scores_df = aggregate_by(
            score(probes_df), ["number"], scores=ordered_scores_expr
        )
        probability = element_at("scores", -1).alias("probability")
        return scores_df.select(
            "number", probability, shapley_udf("scores").alias("phi")
        )

    explained_df = _explain_in_batches(df, len(sampler.known), explain_batch)
    return explained_df.withColumn(
        "base_value", lit(float(background.weights @ background_scores))
    )
