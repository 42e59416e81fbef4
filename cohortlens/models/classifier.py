"""Base class and shared scoring helpers for the five classifier types."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from cohortlens.arrays import chunks, to_matrix
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import FINAL, TrainingSet, training_set
from cohortlens.sources.store import Store

# A function over a matrix with one row per student. It captures only arrays, so it can be serialized to executors.
RowFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Predictor:
    """Two-stage prediction function over a matrix of unscaled features.

    ``prepare`` transforms each feature independently (e.g. scaling), so an explainer can apply it
    before mixing features from different students. ``predict`` then returns one value per row. It runs
    in batches of ``chunk_rows`` and is inefficient on fewer than ``min_rows``. ``rough_type`` is the
    lowest-precision dtype that is sufficient for approximate results.
    """

    predict: RowFunction
    prepare: RowFunction = np.asarray
    chunk_rows: int = 2**16
    rough_type: type = np.float64
    min_rows: int = 0

    def from_prepared(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self.predict(values[chunk])
                for chunk in chunks(len(values) or 1, 1, self.chunk_rows)
            ]
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.from_prepared(self.prepare(features))


def with_row_function(
    df: DataFrame, output_col: str, functions_by_fold: Mapping[int, RowFunction]
) -> DataFrame:
    """Add a column computed from ``features``. Given multiple functions, select one by each row's holdout fold."""

    @arrow_udf("double")
    def evaluate(features: pa.Array, fits: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        row_folds = fits.to_numpy()
        results = np.empty(len(matrix))
        for fold in np.unique(row_folds):
            mask = row_folds == fold
            results[mask] = functions_by_fold[fold](matrix[mask])
        return pa.array(results)

    fold_col = (
        col("holdout")
        if len(functions_by_fold) > 1
        else lit(next(iter(functions_by_fold)))
    )
    return df.withColumn(output_col, evaluate("features", fold_col))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted``, which is true when the dropout probability exceeds 0.5."""
    return scored_df.selectExpr("*", "probability > 0.5 AS predicted")


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted dropout model and the scaler fitted on its training data."""

    name: ClassVar[str]

    # Whether similar inputs produce similar scores. Discontinuous models need more samples to explain.
    is_smooth: ClassVar[bool] = True

    scaler: Scaler

    @classmethod
    @abstractmethod
    def fit_many(cls, training: TrainingSet, fits: Sequence[int]) -> dict[int, Self]:
        """Fit one model per holdout fold in ``fits``, sharing data scans across the models."""

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        """Fit on all training rows."""
        return cls.fit_many(training, [FINAL])[FINAL]

    @classmethod
    def fit_rows(cls, df: DataFrame) -> Self:
        """Fit the scaler and model on all rows. Requires a unique ``student_id``, ``features`` and ``dropped_out``."""
        with training_set(df, test_share=Fraction(0)) as training:
            return cls.fit(training)

    def refitted(self, df: DataFrame) -> Self:
        """Return a model of the same type and hyperparameters, fitted on ``df`` as in :meth:`fit_rows`."""
        return self.fit_rows(df)

    @abstractmethod
    def predictor(self) -> Predictor | None:
        """Return a dropout probability function for use on executors, or ``None`` if the model is too large."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unrounded dropout ``probability`` and ``predicted`` to a DataFrame with ``features``."""
        return self.score_held_out({FINAL: self}, df)

    @classmethod
    def score_held_out(cls, models: Mapping[int, Self], df: DataFrame) -> DataFrame:
        """Compute out-of-fold predictions in one pass, scoring each row with the model that held it out."""
        predictors = {fold: model.predictor() for fold, model in models.items()}
        return with_prediction(with_row_function(df, "probability", predictors))

    @abstractmethod
    def save_parameters(self, store: Store, name: str) -> dict[str, Any]:
        """Return the parameters as JSON-serializable values. Tabular parameters are written to ``store``."""

    @classmethod
    @abstractmethod
    def from_parameters(
        cls, scaler: Scaler, parameters: dict[str, Any], store: Store
    ) -> Self:
        """Restore a model from the output of :meth:`save_parameters`."""
