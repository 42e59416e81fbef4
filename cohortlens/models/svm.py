"""A class-weighted support vector classifier with an RBF kernel and calibrated probabilities.

The kernel is approximated with a fixed number of landmark students (the Nystrom method), which
makes the problem linear. It is solved in the primal by Newton's method on a smoothed hinge
loss (Chapelle, 2007). Each iteration is one pass over the data that sums the gradient and the
Hessian, and a few iterations fit all folds together.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.arrays import chunks, sigmoid, squared_distances, to_matrix
from cohortlens.functions.numeric import logistic
from cohortlens.functions.sql import literal
from cohortlens.models.calibration import fit_platt
from cohortlens.models.classifier import Classifier, Predictor, with_row_function
from cohortlens.models.sampling import compute_class_weights
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import ALL_FITS, Batch, TrainingSet
from cohortlens.sources.store import Store

COST = 1.0

# More landmarks approximate the full kernel better, but the per-row cost of a pass is quadratic in their number.
N_LANDMARKS = 256

# Half-width of the hinge's smoothing region in each pass. Starting wide gives Newton's method a stable first step,
# and at the final width the per-row loss exceeds the true hinge loss by at most 0.025.
CORNER_WIDTHS = (2.0, 1.0, 0.5, 0.25, 0.1)
MAX_PASSES = 500

# A fit has converged when a full Newton step is predicted to lower its objective by less than this fraction.
TOLERANCE = 1e-3

# Held-out margins are binned on this grid for calibration.
_MARGIN_GRID = np.linspace(-20, 20, 4001)

# Maximum number of kernel matrix rows held in memory at a time, regardless of the Arrow batch size.
_ROWS_AT_ONCE = 2048


def _compute_rbf_kernel(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    kernel = squared_distances(points, landmarks.astype(points.dtype))
    kernel *= -gamma
    return np.exp(kernel, out=kernel)


def _slice_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
    for batch in batches:
        for chunk in chunks(len(batch.points), 1, _ROWS_AT_ONCE):
            yield Batch(*(column[chunk] for column in batch))


def _sample_landmarks(training: TrainingSet, count: int) -> np.ndarray:
    """Sample up to ``count`` distinct feature vectors, selected by a seeded hash of the features."""
    hashed_df = training.train.selectExpr(
        f"xxhash64({training.seed}, features) AS draw", "features"
    )
    (max_hash,) = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(count)
        .groupBy()
        .max()
        .first()
    )
    return to_matrix(
        hashed_df.filter(f"draw <= {max_hash}")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")["features"]
    )


@dataclass(frozen=True)
class _PrimalProblem:
    """The primal problems of all fits. Coefficients have one row per fit: a weight per landmark, then the bias."""

    landmarks: np.ndarray
    gamma: float
    class_costs: np.ndarray

    def design(self, batch: Batch) -> np.ndarray:
        return np.column_stack(
            [
                _compute_rbf_kernel(batch.points, self.landmarks, self.gamma),
                np.ones(len(batch.points)),
            ]
        )

    def loss_terms(
        self, batches: Iterator[Batch], coefficients: np.ndarray, width: float
    ) -> np.ndarray:
        """Return the losses, gradients and Hessian upper triangles of all fits, concatenated into a flat array."""
        losses = np.zeros(len(coefficients))
        gradients = np.zeros_like(coefficients)
        hessians = np.zeros((*coefficients.shape, coefficients.shape[1]))
        for batch in _slice_batches(batches):
            design_matrix = self.design(batch)
            signs = np.where(batch.dropped_out, 1.0, -1.0)
            train_mask = np.not_equal.outer(ALL_FITS, batch.holdout)
            costs = self.class_costs[:, batch.dropped_out.astype(np.intp)] * train_mask
            violations = 1 - signs * (coefficients @ design_matrix.T)
            slopes = ((violations + width) / (2 * width)).clip(0, 1)
            losses += (
                costs * (width * slopes**2 + np.maximum(violations - width, 0))
            ).sum(axis=1)
            gradients -= (costs * slopes * signs) @ design_matrix
            for hessian, curvature in zip(
                hessians,
                costs * (np.abs(violations) < width) / (2 * width),
                strict=True,
            ):
                weighted_design = design_matrix[curvature > 0] * np.sqrt(
                    curvature[curvature > 0, None]
                )
                hessian += weighted_design.T @ weighted_design
        rows, columns = np.triu_indices(coefficients.shape[1])
        return np.concatenate(
            [losses, gradients.ravel(), hessians[:, rows, columns].ravel()]
        )

    def held_out_margins(
        self, batches: Iterator[Batch], coefficients: np.ndarray
    ) -> np.ndarray:
        """Return histograms of out-of-fold margins on the margin grid: non-dropouts first, then dropouts."""
        counts = np.zeros((2, len(_MARGIN_GRID)))
        bin_edges = (_MARGIN_GRID[1:] + _MARGIN_GRID[:-1]) / 2
        for batch in _slice_batches(batches):
            fold_coefficients = coefficients[np.searchsorted(ALL_FITS, batch.holdout)]
            margins = np.einsum("ij,ij->i", self.design(batch), fold_coefficients)
            np.add.at(
                counts,
                (
                    batch.dropped_out.astype(np.intp),
                    np.searchsorted(bin_edges, margins),
                ),
                1,
            )
        return counts


def _unpack_symmetric_matrices(triangles: np.ndarray, size: int) -> np.ndarray:
    """Rebuild symmetric matrices from a flat array of their concatenated upper triangles."""
    rows, columns = np.triu_indices(size)
    packed_idx = np.empty((size, size), np.intp)
    packed_idx[rows, columns] = packed_idx[columns, rows] = np.arange(len(rows))
    return triangles.reshape(-1, len(rows))[:, packed_idx]


def _compute_newton_steps(
    terms: np.ndarray, problem: _PrimalProblem, trial: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fit's objective, Newton step and predicted decrease from the summed ``loss_terms`` at ``trial``."""
    size = len(problem.landmarks) + 1
    penalty = np.pad(
        _compute_rbf_kernel(problem.landmarks, problem.landmarks, problem.gamma), (0, 1)
    ) + ridge * np.eye(size)
    # The bias is not regularized, so without damping its step is unbounded when no row is in the smoothing region.
    damping = np.diag([0.0] * (size - 1) + [1.0])
    losses, gradients, hessians = np.split(terms, [len(trial), len(trial) + trial.size])
    gradients = gradients.reshape(trial.shape) + trial @ penalty
    objectives = losses + np.einsum("ij,ij->i", trial @ penalty, trial) / 2
    hessians = _unpack_symmetric_matrices(hessians, size) + penalty + damping
    newton_steps = -np.linalg.solve(hessians, gradients[..., None])[..., 0]
    return objectives, newton_steps, -np.einsum("ij,ij->i", gradients, newton_steps) / 2


def _solve_primal(training: TrainingSet, problem: _PrimalProblem) -> np.ndarray:
    """Solve all fits at once with damped Newton steps. A step that raises the objective is halved in the next pass."""
    # Scale the ridge term with the row count to keep the system solvable when landmarks nearly coincide.
    ridge = max(1e-6, 1e-12 * training.moments_of().count)
    coefficients, steps = np.zeros((2, len(ALL_FITS), len(problem.landmarks) + 1))
    objectives = np.full(len(ALL_FITS), np.inf)

    for iteration in range(MAX_PASSES):
        width = CORNER_WIDTHS[min(iteration, len(CORNER_WIDTHS) - 1)]
        trial = coefficients + steps
        trial_objectives, newton_steps, predicted_decrease = training.sum_over_blocks(
            partial(problem.loss_terms, coefficients=trial, width=width),
            partial(_compute_newton_steps, problem=problem, trial=trial, ridge=ridge),
        )
        improved = trial_objectives <= objectives * (1 + 1e-9)
        coefficients[improved], objectives[improved] = (
            trial[improved],
            trial_objectives[improved],
        )
        steps = np.where(improved[:, None], newton_steps, steps / 2)
        if width == CORNER_WIDTHS[-1] and np.all(
            improved & (predicted_decrease <= TOLERANCE * np.maximum(objectives, 1))
        ):
            return coefficients
    raise ArithmeticError(
        f"The support vector fit did not settle within {MAX_PASSES} passes."
    )


@dataclass(frozen=True)
class RbfSvm(Classifier):
    """An RBF SVM that classifies by the sign of the margin. ``slope`` and ``intercept`` are its Platt scaling."""

    name = "SVM"

    landmarks: np.ndarray
    weights: np.ndarray
    bias: float
    gamma: float
    slope: float
    intercept: float

    @classmethod
    def fit_many(
        cls, training: TrainingSet, fits: Sequence[int], n_landmarks: int = N_LANDMARKS
    ) -> dict[int, Self]:
        """Fit the requested models. All folds are always fitted, since calibration needs their held-out margins."""
        scaler = training.scaler
        landmarks = scaler.model_input(_sample_landmarks(training, n_landmarks))
        # Gamma is the inverse of the total z-score variance, to which each non-constant feature contributes 1.
        gamma = 1 / max(int(np.count_nonzero(training.moments_of().variance)), 1)
        class_weights = [
            compute_class_weights(training.class_sizes(fit)) for fit in ALL_FITS
        ]
        costs = COST * np.array(
            [
                [weights.get(label, 0.0) for label in (False, True)]
                for weights in class_weights
            ]
        )

        problem = _PrimalProblem(landmarks, gamma, costs)
        solution = _solve_primal(training, problem)
        counts = training.sum_over_blocks(
            partial(problem.held_out_margins, coefficients=solution)
        )
        negative_counts, positive_counts = counts.reshape(2, -1)
        platt_params = fit_platt(_MARGIN_GRID, positive_counts, negative_counts)
        coef_by_fit = dict(zip(ALL_FITS, solution, strict=True))
        return {
            fit: cls(
                scaler,
                landmarks,
                coef_by_fit[fit][:-1],
                float(coef_by_fit[fit][-1]),
                gamma,
                *platt_params,
            )
            for fit in fits
        }

    def _margin(self) -> Predictor:
        landmarks = self.landmarks
        gamma = self.gamma
        weights = self.weights
        bias = self.bias

        def compute_margin(points: np.ndarray) -> np.ndarray:
            return (
                _compute_rbf_kernel(points, landmarks, gamma)
                @ weights.astype(points.dtype)
                + bias
            )

        return Predictor(
            compute_margin,
            self.scaler.model_input,
            chunk_rows=512,
            rough_type=np.float32,
        )

    def predictor(self) -> Predictor:
        margin_predictor = self._margin()
        slope = self.slope
        intercept = self.intercept
        return replace(
            margin_predictor,
            predict=lambda points: sigmoid(
                slope * margin_predictor.predict(points) + intercept
            ),
        )

    @classmethod
    def score_held_out(cls, models: Mapping[int, Self], df: DataFrame) -> DataFrame:
        """Score held-out rows and also add ``margin``. Models that were fitted together share one calibration."""
        first_model = next(iter(models.values()))
        probability_expr = logistic(
            f"{literal(first_model.slope)} * margin + {literal(first_model.intercept)}"
        )
        margins_df = with_row_function(
            df, "margin", {fit: model._margin() for fit, model in models.items()}
        )
        return margins_df.selectExpr(
            "*", f"{probability_expr} AS probability", "margin > 0 AS predicted"
        )

    def save_parameters(self, store: Store, name: str) -> dict[str, Any]:
        scalars = {
            "bias": self.bias,
            "gamma": self.gamma,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        return {
            "landmarks": self.landmarks.tolist(),
            "weights": self.weights.tolist(),
            **scalars,
        }

    @classmethod
    def from_parameters(
        cls, scaler: Scaler, parameters: dict[str, Any], store: Store
    ) -> Self:
        arrays = {name: np.array(parameters[name]) for name in ("landmarks", "weights")}
        return cls(scaler, **(parameters | arrays))
