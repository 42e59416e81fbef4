"""A ReLU neural network with data-parallel training and early stopping.

MLlib's multilayer perceptron supports neither ReLU nor early stopping. Here each epoch
is one Spark job: every block runs Adam on its own rows, starting from the shared state, and
the states are averaged, weighted by row count (local SGD; Stich, 2019). The same job evaluates
the initial state on the validation rows, and it does both for every fold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any, Self

import numpy as np

from cohortlens.arrays import sigmoid
from cohortlens.models.classifier import Classifier, Predictor
from cohortlens.models.encoding import FEATURES
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import Batch, TrainingSet
from cohortlens.sources.store import Store

LAYER_SIZES = (len(FEATURES), 64, 32, 16, 1)

MAX_PASSES = 500

# Training stops after this many consecutive epochs that improve the validation loss by less than the tolerance.
EARLY_STOPPING_PATIENCE = 4
EARLY_STOPPING_TOLERANCE = 1e-3

LEARNING_RATE = 0.01
GRADIENT_DECAY, SQUARE_DECAY = 0.9, 0.999
MINI_BATCH_ROWS = 200
MIN_STEPS_PER_BATCH = 8

Layers = list[np.ndarray]


def _unflatten_weights(weights: np.ndarray) -> Layers:
    """Split a flat weight vector into one matrix view per layer, with the biases in the last row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(LAYER_SIZES)]
    parts = np.split(
        weights, np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _init_weights(seed: int) -> np.ndarray:
    """Return a flat vector of Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    layers = [
        np.pad(rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)), [(0, 1), (0, 0)])
        for shape in pairwise(LAYER_SIZES)
    ]
    return np.concatenate([layer.ravel() for layer in layers])


def _forward(
    layers: Layers, features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass and return each layer's input and the output logits."""
    inputs = [features]
    for layer in layers[:-1]:
        outputs = inputs[-1] @ layer[:-1]
        outputs += layer[-1]
        inputs.append(np.maximum(outputs, 0, out=outputs))
    return inputs, inputs[-1] @ layers[-1][:-1, 0] + layers[-1][-1, 0]


def _compute_gradient(
    layers: Layers, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy loss, in the same layout as the flat weight vector."""
    inputs, logits = _forward(layers, features)
    error = ((sigmoid(logits) - labels) / len(features))[:, None]
    gradients: list[np.ndarray] = []
    for layer, layer_input in zip(reversed(layers), reversed(inputs), strict=True):
        gradients[:0] = [(layer_input.T @ error).ravel(), error.sum(axis=0)]
        if layer_input is not features:
            error = (error @ layer[:-1].T) * (layer_input > 0)
    return np.concatenate(gradients)


class _AdamOptimizer:
    """Task-local Adam optimizer for one fit. The flat ``state`` holds the weights, both moments and the step count."""

    def __init__(self, state: np.ndarray):
        self.state = state.astype(np.float32)
        self.weights, self.momentum, self.squares = self.state[:-1].reshape(3, -1)
        self.layers = _unflatten_weights(self.weights)

    def step(self, features: np.ndarray, labels: np.ndarray) -> None:
        gradient = _compute_gradient(self.layers, features, labels)
        self.state[-1] += 1
        self.momentum += (1 - GRADIENT_DECAY) * (gradient - self.momentum)
        self.squares += (1 - SQUARE_DECAY) * (gradient * gradient - self.squares)
        n_steps = float(self.state[-1])
        step_size = (
            LEARNING_RATE
            * (1 - SQUARE_DECAY**n_steps) ** 0.5
            / (1 - GRADIENT_DECAY**n_steps)
        )
        self.weights -= step_size * self.momentum / (np.sqrt(self.squares) + 1e-8)


def _train_block(
    batches: Iterator[Batch], states: dict[int, np.ndarray], seed: Sequence[int]
) -> np.ndarray:
    """Train every fit for one epoch on a block and return one row per fit.

    Each row holds the initial state's summed validation loss, the validation row count,
    the training row count, and the updated state multiplied by the training row count.
    """
    optimizers = {fit: _AdamOptimizer(state) for fit, state in states.items()}
    initial_layers = {
        fit: _unflatten_weights(optimizer.weights.copy())
        for fit, optimizer in optimizers.items()
    }
    stats_by_fit = {fit: np.zeros(3) for fit in states}
    for batch in batches:
        features = batch.points.astype(np.float32)
        labels = batch.dropped_out.astype(np.float32)
        shuffled_idx = np.random.default_rng(seed).permutation(len(features))
        for fit, optimizer in optimizers.items():
            fit_idx = shuffled_idx[batch.holdout[shuffled_idx] != fit]
            val_idx = fit_idx[batch.is_validation[fit_idx]]
            train_idx = fit_idx[~batch.is_validation[fit_idx]]
            logits = _forward(initial_layers[fit], features[val_idx])[1]
            loss = np.sum(np.logaddexp(0, logits) - labels[val_idx] * logits)
            stats_by_fit[fit] += loss, len(val_idx), len(train_idx)
            n_steps = min(
                len(train_idx),
                max(MIN_STEPS_PER_BATCH, len(train_idx) // MINI_BATCH_ROWS),
            )
            for start in range(n_steps):
                optimizer.step(
                    features[train_idx[start::n_steps]],
                    labels[train_idx[start::n_steps]],
                )
    return np.array(
        [
            np.concatenate([stats, optimizers[fit].state * stats[2]])
            for fit, stats in stats_by_fit.items()
        ]
    )


def _average_block_states(
    totals: np.ndarray, n_fits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each fit's three statistics and weighted mean state from the summed :func:`_train_block` results."""
    return [
        (row[:3], (row[3:] / max(row[2], 1)).astype(np.float32))
        for row in totals.reshape(n_fits, -1)
    ]


@dataclass
class _EarlyStopping:
    """Early stopping state for one fit."""

    state: np.ndarray
    best_state: np.ndarray
    best_loss: float = np.inf
    n_passes: int = 0
    stalled_passes: int = 0
    finished: bool = False

    def record(self, stats: np.ndarray, next_state: np.ndarray) -> None:
        """Record the current state's validation loss, then advance to ``next_state`` or stop training."""
        loss_sum, n_validation, n_train = stats
        loss = loss_sum / max(n_validation, 1)
        self.stalled_passes = (
            0
            if loss < self.best_loss - EARLY_STOPPING_TOLERANCE
            else self.stalled_passes + 1
        )
        if loss <= self.best_loss:
            self.best_loss, self.best_state = loss, self.state
        self.finished = (
            self.stalled_passes >= EARLY_STOPPING_PATIENCE
            or self.n_passes >= MAX_PASSES
            or not n_train
        )
        if not self.finished:
            self.state, self.n_passes = next_state, self.n_passes + 1


@dataclass(frozen=True)
class NeuralNetwork(Classifier):
    """A trained network: the weights with the lowest validation loss and the total number of epochs run."""

    name = "Neural Network"

    weights: np.ndarray
    n_passes: int

    @classmethod
    def fit_many(cls, training: TrainingSet, fits: Sequence[int]) -> dict[int, Self]:
        weights = _init_weights(training.seed)
        initial_state = np.pad(weights, (0, 2 * len(weights) + 1)).astype(np.float32)
        trackers = {fit: _EarlyStopping(initial_state, initial_state) for fit in fits}
        for epoch in range(MAX_PASSES + 1):
            states = {
                fit: tracker.state
                for fit, tracker in trackers.items()
                if not tracker.finished
            }
            if not states:
                break
            train_fn = partial(_train_block, states=states, seed=(training.seed, epoch))
            results = training.sum_over_blocks(
                train_fn, partial(_average_block_states, n_fits=len(states))
            )
            for fit, result in zip(states, results, strict=True):
                trackers[fit].record(*result)
        return {
            fit: cls(
                training.scaler,
                tracker.best_state[: len(weights)].astype(np.float64),
                tracker.n_passes,
            )
            for fit, tracker in trackers.items()
        }

    def predictor(self) -> Predictor:
        layers = {
            np.dtype(dtype): _unflatten_weights(self.weights.astype(dtype))
            for dtype in (np.float32, np.float64)
        }

        def predict_proba(features: np.ndarray) -> np.ndarray:
            return sigmoid(_forward(layers[features.dtype], features)[1])

        return Predictor(
            predict_proba,
            self.scaler.model_input,
            chunk_rows=1024,
            rough_type=np.float32,
        )

    def save_parameters(self, store: Store, name: str) -> dict[str, Any]:
        return {"weights": self.weights.tolist(), "n_passes": self.n_passes}

    @classmethod
    def from_parameters(
        cls, scaler: Scaler, parameters: dict[str, Any], store: Store
    ) -> Self:
        return cls(scaler, np.array(parameters["weights"]), parameters["n_passes"])
