"""Feature moments and z-score standardization."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal
from cohortlens.models.encoding import FEATURES
from cohortlens.operators.frames import aggregate_by

# Model inputs are clipped to this many standard deviations from the mean, so that squaring them cannot overflow.
MAX_Z_SCORE = 1e12


@dataclass(frozen=True)
class Moments:
    """Row count and per-feature mean, population variance, minimum and maximum for a group of students."""

    count: int
    mean: np.ndarray
    variance: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def pooled(cls, groups: Iterable[Self]) -> Self:
        """Merge the moments of several groups. A constant feature has a variance of exactly 0."""
        groups = [group for group in groups if group.count]
        if not groups:
            return cls(0, *np.zeros((4, len(FEATURES))))
        counts = [group.count for group in groups]
        minimum = np.min([group.least for group in groups], axis=0)
        maximum = np.max([group.greatest for group in groups], axis=0)
        mean = np.average(
            [group.mean for group in groups], axis=0, weights=counts
        ).clip(minimum, maximum)
        variance = np.average(
            [group.variance + (group.mean - mean) ** 2 for group in groups],
            axis=0,
            weights=counts,
        )
        return cls(
            sum(counts),
            mean,
            np.where(minimum < maximum, variance, 0.0),
            minimum,
            maximum,
        )


def compute_group_moments(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute the moments of ``features`` per group in one pass. Meant for low-cardinality keys like class and fold."""
    exploded_df = df.selectExpr(
        *group_cols, "posexplode_outer(features) AS (slot, value)"
    )
    stats_df = aggregate_by(
        exploded_df,
        [*group_cols, "slot"],
        n="count(*)",
        mean="avg(value)",
        variance="var_pop(value)",
        least="min(value)",
        greatest="max(value)",
    )
    groups: dict[tuple, list] = {}
    for row in sorted(stats_df.collect()):
        groups.setdefault(tuple(row[: len(group_cols)]), []).append(row)
    return {
        key: Moments(rows[0]["n"], *np.array([row[-4:] for row in rows]).T)
        for key, rows in groups.items()
    }


@dataclass(frozen=True)
class Scaler:
    """Standardizes features using the population standard deviation. Constant features have a scale of 1."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Self:
        return cls(
            moments.mean, np.where(moments.variance > 0, np.sqrt(moments.variance), 1.0)
        )

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        return cls.of(Moments.pooled(compute_group_moments(df).values()))

    def z_scores(self, limited: bool = False) -> list[str]:
        """Return a SQL z-score expression per element of ``features``, clipped to ``MAX_Z_SCORE`` if ``limited``."""
        exprs = [
            f"((get(features, {index}) - {literal(mean)}) * {literal(1 / scale)})"
            for index, (mean, scale) in enumerate(
                zip(self.mean, self.scale, strict=True)
            )
        ]
        bound = literal(MAX_Z_SCORE)
        return (
            [f"least(greatest({expr}, -{bound}), {bound})" for expr in exprs]
            if limited
            else exprs
        )

    def with_point(self, df: DataFrame) -> DataFrame:
        """Add ``point``, the array of z-scores used to compute distances."""
        return df.selectExpr("*", f"array({', '.join(self.z_scores())}) AS point")

    def model_input(self, features: np.ndarray) -> np.ndarray:
        """Return the clipped z-scores of a feature matrix."""
        scores = features - self.mean
        with np.errstate(over="ignore"):
            scores /= self.scale
        return scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE, out=scores)

    def to_document(self) -> dict[str, Any]:
        feature_stats = zip(
            FEATURES, self.mean.tolist(), self.scale.tolist(), strict=True
        )
        return {
            name: {"mean": mean, "scale": scale} for name, mean, scale in feature_stats
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        return cls(
            *(
                np.array([document[name][stat] for name in FEATURES])
                for stat in ("mean", "scale")
            )
        )
