"""Weighted k-means over deduplicated rows with ``features``, a standardized ``point`` and a ``copies`` count.

MLlib's k-means ignores weights during initialization and initializes only once, which gives poor
clusterings for cohorts with many duplicates or a few outliers. This implementation picks the best of
several initializations on a small importance sample, so it converges in a few passes over the full data.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.arrays import squared_distances, to_matrix
from cohortlens.functions.numeric import seeded_uniform
from cohortlens.functions.sql import literal
from cohortlens.models.scaling import Scaler
from cohortlens.operators.frames import with_columns, aggregate_by

SAMPLE_PER_CLUSTER = 30
SEEDINGS = 4
CANDIDATES_PER_SEED = 8

# Convergence tolerance: the total change in cluster sizes in one iteration, as a fraction of all students.
SETTLED = 0.02
MAX_PASSES = 1000

# Empty clusters are reinitialized only during this many initial iterations, so that later ones converge.
RESEEDING_PASSES = 20


class Clusters(NamedTuple):
    """The sizes and unscaled feature means of the non-empty clusters."""

    sizes: np.ndarray
    means: np.ndarray


def _weighted_cluster_sums(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return one row per centre: the total weight of its assigned points, then their weighted sum of ``values``."""
    membership = (
        squared_distances(centers, points).argmin(axis=0)
        == np.arange(len(centers))[:, None]
    ) * weights
    return np.column_stack([membership.sum(axis=1), membership @ values])


def _init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii, 2007) and refine them on the same sample."""
    center_indices = []
    min_distances = np.full(len(points), 1 + 4 * np.square(points).sum(axis=1).max())
    for _ in range(min(k, len(points))):
        candidates = rng.choice(
            len(points),
            CANDIDATES_PER_SEED,
            p=weights * min_distances / (weights @ min_distances),
        )
        candidate_distances = np.minimum(
            min_distances, squared_distances(points[candidates], points).clip(1e-12)
        )
        best = (candidate_distances @ weights).argmin()
        center_indices.append(candidates[best])
        min_distances = candidate_distances[best]
        min_distances[center_indices] = 0
    centers = points[center_indices]
    for _ in range(10):
        sums = _weighted_cluster_sums(points, weights, centers, points)
        np.divide(sums[:, 1:], sums[:, :1], out=centers, where=sums[:, :1] > 0)
    return centers


def _sample_coreset(
    students: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one to three times ``size`` weighted points, favouring outliers and duplicates (Bachem et al., 2018)."""
    students = with_columns(
        students, spread="copies * aggregate(point, 0D, (total, z) -> total + z * z)"
    )
    n_points, n_rows, sum_squares = aggregate_by(
        students, n="count(*)", copies="sum(copies)", spread="sum(spread)"
    ).first()
    prob_expr = f"least(1D, {size} * greatest(1 / {n_points}, copies / {n_rows}, spread / {literal(sum_squares or 1.0)}))"
    sampled_df = with_columns(
        students, chance=prob_expr, draw=seeded_uniform(seed, "features")
    ).filter("draw <= chance")
    sample = (
        sampled_df.selectExpr("draw", "point", "copies / chance AS weight")
        .toArrow()
        .sort_by("draw")
    )
    return to_matrix(sample["point"]), sample["weight"].to_numpy()


def _run_lloyd_iteration(
    students: DataFrame, scaler: Scaler, centers: np.ndarray
) -> Clusters:
    """Assign each point to its nearest centre and recompute the means from per-batch partial sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            sums = _weighted_cluster_sums(
                scaler.model_input(features),
                batch["copies"].to_numpy(),
                centers,
                features,
            )
            yield pa.record_batch({"entry": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = students.select("features", "copies").mapInArrow(
        compute_partial_sums, "entry long, part double"
    )
    totals = (
        aggregate_by(partial_sums_df, ["entry"], total="sum(part)")
        .toArrow()
        .sort_by("entry")
    )
    sums = totals["total"].to_numpy().reshape(len(centers), -1)
    sums = sums[sums[:, 0] > 0]
    return Clusters(sums[:, 0].astype(np.int64), sums[:, 1:] / sums[:, :1])


def fit_kmeans(students: DataFrame, scaler: Scaler, k: int, seed: int) -> Clusters:
    """Fit ``k`` clusters, or one per row if there are fewer rows. ``scaler`` must be the one that produced ``point``."""
    points, weights = _sample_coreset(students, k * SAMPLE_PER_CLUSTER, seed)
    rng = np.random.default_rng(seed)
    initializations = [_init_centers(points, weights, k, rng) for _ in range(SEEDINGS)]
    centers = min(
        initializations,
        key=lambda init: weights @ squared_distances(points, init).min(axis=1),
    )

    previous_sizes = np.zeros(len(centers))
    for iteration in range(MAX_PASSES):
        clusters = _run_lloyd_iteration(students, scaler, centers)
        n_empty = len(centers) - len(clusters.sizes)
        centers = scaler.model_input(clusters.means)
        if n_empty and iteration < RESEEDING_PASSES:
            # Reinitialize empty clusters at the sampled points furthest from their nearest centre.
            furthest_indices = (
                squared_distances(points, centers).min(axis=1).argsort()[-n_empty:]
            )
            centers = np.vstack([centers, points[furthest_indices]])
        elif (
            not n_empty
            and np.abs(clusters.sizes - previous_sizes).sum()
            <= SETTLED * clusters.sizes.sum()
        ):
            return clusters
        else:
            previous_sizes = clusters.sizes
    raise ArithmeticError(f"The clusters did not settle within {MAX_PASSES} passes.")
