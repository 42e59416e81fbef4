"""Summarise a cohort as a small weighted background dataset, used as the baseline for Shapley values."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.arrays import to_matrix
from cohortlens.explain.clustering import fit_kmeans
from cohortlens.models.encoding import FEATURES
from cohortlens.models.sampling import SEED
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import get_block_count, repartition_into_blocks
from cohortlens.operators.frames import aggregate_by
from cohortlens.runtime import create_small_table
from cohortlens.schemas import DOUBLE, INT, LONG, TEXT, build_schema

N_CLUSTERS = 50

_BACKGROUND_SCHEMA = build_schema(
    cluster_id=INT,
    feature=TEXT,
    n_students=LONG,
    weight=DOUBLE,
    center=DOUBLE,
    snapped=DOUBLE,
)


@dataclass(frozen=True)
class Background:
    """The size, mean and background sample (``typical``) of each cluster. Means and samples are unscaled.

    A background sample is the cluster mean with each feature snapped to the nearest observed value,
    so the model is never evaluated on a fractional flag or category code.
    """

    scaler: Scaler
    sizes: np.ndarray
    means: np.ndarray
    typical: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return self.sizes / self.sizes.sum()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster and feature, with the mean and the snapped value as z-scores."""
        centers = self.scaler.model_input(self.means)
        snapped = self.scaler.model_input(self.typical)
        weights = self.weights
        rows = [
            (
                cluster_id,
                feature,
                int(size),
                weights[cluster_id],
                centers[cluster_id, i],
                snapped[cluster_id, i],
            )
            for cluster_id, size in enumerate(self.sizes)
            for i, feature in enumerate(FEATURES)
        ]
        return create_small_table(
            spark,
            [dict(zip(_BACKGROUND_SCHEMA.names, row, strict=True)) for row in rows],
            _BACKGROUND_SCHEMA,
        )


def _nearest_observed_values(points_df: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Snap each entry of ``targets`` to the nearest observed value of its feature, using per-batch candidates."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = np.empty_like(targets)
            for i, column in enumerate(to_matrix(batch["features"]).T):
                observed = np.unique(column)
                candidates[:, i] = observed[
                    np.searchsorted((observed[1:] + observed[:-1]) / 2, targets[:, i])
                ]
            distances = np.abs(candidates - targets)
            yield pa.record_batch(
                {
                    "entry": np.arange(targets.size),
                    "gap": distances.ravel(),
                    "value": candidates.ravel(),
                }
            )

    candidates_df = points_df.select("features").mapInArrow(
        find_candidates, "entry long, gap double, value double"
    )
    nearest_df = aggregate_by(
        candidates_df, ["entry"], value="min(struct(gap, value)).value"
    )
    return (
        nearest_df.toArrow().sort_by("entry")["value"].to_numpy().reshape(targets.shape)
    )


def summarize_cohort(
    df: DataFrame, scaler: Scaler, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> Background:
    """Build a background by running k-means on standardized ``features``, deduplicated and weighted by count."""
    n_rows = df.count()
    if not n_rows:
        return Background(scaler, np.zeros(0, int), *np.zeros((2, 0, len(FEATURES))))
    # Round the scaler to float32: its last digits depend on summation order and must not break ties between clusters.
    rounded_scaler = Scaler(
        *(
            stat.astype(np.float32).astype(np.float64)
            for stat in (scaler.mean, scaler.scale)
        )
    )
    distinct_df = aggregate_by(df, ["features"], copies="count(*)")
    points_df = repartition_into_blocks(
        rounded_scaler.with_point(distinct_df), "features", get_block_count(n_rows)
    )
    sizes, means = fit_kmeans(points_df, rounded_scaler, n_clusters, seed)
    return Background(scaler, sizes, means, _nearest_observed_values(points_df, means))
