"""K-nearest neighbours classifier with inverse-distance weighting and a default of seven neighbours."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from cohortlens.models.classifier import Classifier, Predictor, with_prediction
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import FINAL, TrainingSet
from cohortlens.neighbours.block import CandidateBlock, compute_weighted_vote
from cohortlens.neighbours.index import CellIndex
from cohortlens.neighbours.search import (
    broadcast_if_small,
    build_cell_index,
    search_broadcast,
    search_index,
)
from cohortlens.operators.frames import with_columns
from cohortlens.schemas import DOUBLE, FLAG, INT, TEXT, build_schema
from cohortlens.sources.store import Store

N_NEIGHBOURS = 7

# Broadcast threshold for the training data, in bytes. Larger tables use a distributed search.
MAX_SCORING_BROADCAST = 10 * 2**20

_CANDIDATES = build_schema(
    student_id=TEXT, point=ArrayType(DOUBLE), dropped_out=FLAG, holdout=INT
)


def with_knn_probability(found: DataFrame) -> DataFrame:
    """Add ``probability``, the inverse-distance weighted vote of ``neighbours``.

    If any neighbours are at distance 0, only those vote, with equal weights.
    """
    weight_expr = (
        "IF(neighbours[0].distance = 0, IF(n.distance = 0, 1D, 0D), 1 / n.distance)"
    )
    dropout_weight_expr = f"aggregate(neighbours, 0D, (total, n) -> total + IF(n.dropped_out, {weight_expr}, 0D))"
    total_weight_expr = (
        f"aggregate(neighbours, 0D, (total, n) -> total + {weight_expr})"
    )
    return with_prediction(
        found.selectExpr(
            "*",
            f"try_divide({dropout_weight_expr}, {total_weight_expr}) AS probability",
        )
    )


class _BroadcastKnnScorer:
    """Compute the weighted vote for a matrix of points. Each task builds its block of broadcast candidates once."""

    def __init__(self, candidates: Broadcast, k: int):
        self._candidates = candidates
        self._k = k
        self._block = None

    def __getstate__(self) -> dict[str, Any]:
        return vars(self) | {"_block": None}

    def __call__(self, points: np.ndarray) -> np.ndarray:
        self._block = block = self._block or CandidateBlock(self._candidates.value)
        # Deduplicate consecutive points, since explainers often query the same point twice in a row.
        is_new = np.append(True, (points[1:] != points[:-1]).any(axis=1))[: len(points)]
        pairs = block.nearest_pairs(
            points[is_new], FINAL, np.full(is_new.sum(), np.inf), self._k
        )
        return compute_weighted_vote(pairs, block.labels[pairs.candidate])[
            is_new.cumsum() - 1
        ]


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """A ``k``-nearest neighbours model backed by its training table, which is broadcast only if it is small."""

    name = "KNN"
    is_smooth = False

    candidates: DataFrame
    k: int = N_NEIGHBOURS

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"At least one neighbour must vote, not {self.k}.")

    @classmethod
    def fit_rows(cls, df: DataFrame) -> Self:
        """Fit the scaler on all rows and keep them as candidates. Requires ``features`` and ``dropped_out``."""
        scaler = Scaler.fit(df)
        return cls(
            scaler,
            with_columns(scaler.with_point(df), holdout="0").select(*_CANDIDATES.names),
        )

    @classmethod
    def fit_many(cls, training: TrainingSet, fits: Sequence[int]) -> dict[int, Self]:
        candidates = training.scaler.with_point(training.rows).select(
            *_CANDIDATES.names
        )
        return {
            fold: cls(
                training.scaler, candidates.filter(f"holdout NOT IN ({FINAL}, {fold})")
            )
            for fold in fits
        }

    def refitted(self, df: DataFrame) -> Self:
        return replace(self.fit_rows(df), k=self.k)

    @cached_property
    def index(self) -> CellIndex | None:
        """The candidates' cell index, built once for all folds, batches and explanations; ``None`` if there are none."""
        return build_cell_index(self.candidates, self.k)

    def _score_outside_own_fold(self, df: DataFrame) -> DataFrame:
        queries_df = self.scaler.with_point(df)
        broadcast_candidates = broadcast_if_small(
            self.candidates, self.k, MAX_SCORING_BROADCAST
        )
        if broadcast_candidates is None:
            return with_knn_probability(
                search_index(queries_df, self.index, self.k).drop("point")
            )
        return with_knn_probability(
            search_broadcast(queries_df, broadcast_candidates, self.k).drop("point")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score rows, also adding ``neighbours`` and ``n_compared``. A training row can be its own neighbour."""
        queries_df = df.withColumnRenamed("holdout", "_holdout").selectExpr(
            "*", f"{FINAL} AS holdout"
        )
        return (
            self._score_outside_own_fold(queries_df)
            .drop("holdout")
            .withColumnRenamed("_holdout", "holdout")
        )

    @classmethod
    def score_held_out(cls, models: Mapping[int, Self], df: DataFrame) -> DataFrame:
        return models[FINAL]._score_outside_own_fold(df)

    def predictor(self) -> Predictor | None:
        broadcast_candidates = broadcast_if_small(
            self.candidates, self.k, MAX_SCORING_BROADCAST
        )
        if broadcast_candidates is None:
            return None
        return Predictor(
            _BroadcastKnnScorer(broadcast_candidates, self.k),
            self.scaler.model_input,
            min_rows=2**15,
        )

    def save_parameters(self, store: Store, name: str) -> dict[str, Any]:
        table_name = f"{name}_students"
        store.write_table(table_name, self.candidates)
        return {"students": store.relative(store.path(table_name)), "k": self.k}

    @classmethod
    def from_parameters(
        cls, scaler: Scaler, parameters: dict[str, Any], store: Store
    ) -> Self:
        candidates = store.spark.read.schema(_CANDIDATES).parquet(
            f"{store.root}/{parameters['students']}"
        )
        return cls(scaler, candidates, parameters.get("k", N_NEIGHBOURS))
