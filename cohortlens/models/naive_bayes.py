"""Gaussian naive Bayes. All folds are fitted in a single aggregation, and scoring is a plain SQL expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.arrays import sigmoid
from cohortlens.functions.numeric import logistic
from cohortlens.functions.sql import literal_list, literal
from cohortlens.models.classifier import Classifier, Predictor, with_prediction
from cohortlens.models.scaling import Moments, Scaler, compute_group_moments
from cohortlens.models.training_set import TrainingSet
from cohortlens.sources.store import Store

# Added to every variance, so that a feature that is constant within a class still has a density.
VARIANCE_FLOOR = 1e-9

# Prior log-odds for single-class training data, large enough to dominate any likelihood term.
_MAX_LOG_ODDS = 1e300


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    """Class counts and the per-class mean and variance of each z-score. Index 0 is the non-dropout class."""

    name = "Naive Bayes"

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_moments(cls, scaler: Scaler, negative: Moments, positive: Moments) -> Self:
        """Build a model from class moments. An empty class reuses the other's, so all likelihood ratios are 1."""
        class_moments = [
            current if current.count else other
            for current, other in ((negative, positive), (positive, negative))
        ]
        return cls(
            scaler,
            counts=np.array([negative.count, positive.count]),
            means=np.array(
                [
                    (moments.mean - scaler.mean) / scaler.scale
                    for moments in class_moments
                ]
            ),
            variances=np.array(
                [
                    moments.variance / scaler.scale**2 + VARIANCE_FLOOR
                    for moments in class_moments
                ]
            ),
        )

    @classmethod
    def fit_rows(cls, df: DataFrame) -> Self:
        """Fit the scaler and model on all rows. Requires ``features`` and ``dropped_out``."""
        moments = compute_group_moments(df, ["dropped_out"])
        class_moments = [
            Moments.pooled(m for key, m in moments.items() if key == (label,))
            for label in (False, True)
        ]
        return cls.from_moments(
            Scaler.of(Moments.pooled(class_moments)), *class_moments
        )

    @classmethod
    def fit_folds(
        cls, moments: Mapping[tuple[int, bool], Moments], fits: Sequence[int]
    ) -> dict[int, Self]:
        """Fit one model per holdout fold from moments keyed by fold and label. All models share one scaler."""
        scaler = Scaler.of(Moments.pooled(moments.values()))

        def pool_other_folds(holdout: int, label: bool) -> Moments:
            return Moments.pooled(
                m
                for (fold, group_label), m in moments.items()
                if fold != holdout and group_label == label
            )

        return {
            holdout: cls.from_moments(
                scaler,
                pool_other_folds(holdout, False),
                pool_other_folds(holdout, True),
            )
            for holdout in fits
        }

    @classmethod
    def fit_many(cls, training: TrainingSet, fits: Sequence[int]) -> dict[int, Self]:
        return cls.fit_folds(training.moments, fits)

    def _prior_log_odds(self) -> float:
        n_negative, n_positive = self.counts.tolist()
        return (
            math.log(n_positive / n_negative)
            if n_negative and n_positive
            else _MAX_LOG_ODDS * np.sign(n_positive - n_negative)
        )

    def _factors(self) -> np.ndarray:
        """Return (a, b, c, d) per feature, such that its log-likelihood ratio is (az + b)(cz + d) plus a constant.

        This is the difference of the two classes' squared deviations, factorised
        to avoid catastrophic cancellation with large z-scores and tiny variances.
        """
        slopes = 1 / np.sqrt(2 * self.variances)
        offsets = -self.means * slopes
        return np.column_stack(
            [
                slopes[0] - slopes[1],
                offsets[0] - offsets[1],
                slopes.sum(axis=0),
                offsets.sum(axis=0),
            ]
        )

    def _intercept(self) -> float:
        return (
            self._prior_log_odds()
            + np.log(self.variances[0] / self.variances[1]).sum() / 2
        )

    def _terms(self, factors: Sequence[str]) -> list[str]:
        a, b, c, d = (factors[start::4] for start in range(4))
        z_scores = self.scaler.z_scores(limited=True)
        return [
            f"({a[i]} * {z} + {b[i]}) * ({c[i]} * {z} + {d[i]})"
            for i, z in enumerate(z_scores)
        ]

    @classmethod
    def score_held_out(cls, models: Mapping[int, Self], df: DataFrame) -> DataFrame:
        params_by_fold = {
            fold: [*model._factors().ravel(), model._intercept()]
            for fold, model in models.items()
        }
        fold, model = next(iter(models.items()))
        if len(models) == 1:
            coefficients = [literal(param) for param in params_by_fold[fold]]
        else:
            cases = " ".join(
                f"WHEN {holdout} THEN array({literal_list(params)})"
                for holdout, params in params_by_fold.items()
            )
            df = df.selectExpr("*", f"CASE holdout {cases} END AS _coefficients")
            coefficients = [
                f"get(_coefficients, {index})"
                for index in range(len(params_by_fold[fold]))
            ]
        # A model with no training rows returns null, since a probability of 0.5 would map to the High risk tier.
        is_trained = any(fold_model.counts.any() for fold_model in models.values())
        log_odds = (
            " + ".join([*model._terms(coefficients[:-1]), coefficients[-1]])
            if is_trained
            else "double(NULL)"
        )
        return with_prediction(
            df.selectExpr("*", f"{logistic(log_odds)} AS probability").drop(
                "_coefficients"
            )
        )

    def contributions(self) -> str:
        """Return SQL for the array of exact Shapley values of the log-odds, with the training data as background.

        The log-odds is additive over features, so each Shapley value is the feature's term minus that term's mean.
        """
        a, b, c, d = self._factors().T
        class_means = (a * self.means + b) * (c * self.means + d) + a * c * (
            self.variances - VARIANCE_FLOOR
        )
        means = self.counts @ class_means / max(self.counts.sum(), 1)
        terms = self._terms([literal(factor) for factor in self._factors().ravel()])
        return f"array({', '.join(f'{term} - {literal(mean)}' for term, mean in zip(terms, means, strict=True))})"

    def predictor(self) -> Predictor:
        (a, b, c, d), scaler, intercept = (
            self._factors().T,
            self.scaler,
            self._intercept(),
        )

        def compute_terms(features: np.ndarray) -> np.ndarray:
            z_scores = scaler.model_input(features)
            return (a * z_scores + b) * (c * z_scores + d)

        return Predictor(
            lambda terms: sigmoid(terms @ np.ones(len(a)) + intercept),
            prepare=compute_terms,
        )

    def save_parameters(self, store: Store, name: str) -> dict[str, Any]:
        return {
            "counts": self.counts.tolist(),
            "means": self.means.tolist(),
            "variances": self.variances.tolist(),
        }

    @classmethod
    def from_parameters(
        cls, scaler: Scaler, parameters: dict[str, Any], store: Store
    ) -> Self:
        return cls(
            scaler, **{name: np.array(values) for name, values in parameters.items()}
        )
