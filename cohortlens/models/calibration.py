"""Platt scaling (Platt, 1999): logistic calibration of model margins against observed dropout rates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.arrays import sigmoid
from cohortlens.functions.numeric import clamp, logistic
from cohortlens.operators.frames import with_columns, aggregate_by

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-12


def fit_platt(
    margins: np.ndarray, leavers: np.ndarray, stayers: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept fitted to Platt's smoothed targets, given the class counts at each margin."""
    has_samples = leavers + stayers > 0
    if not has_samples.any():
        return 0.0, 0.0
    margins = margins[has_samples]
    leavers = leavers[has_samples]
    stayers = stayers[has_samples]
    counts = leavers + stayers
    targets = leavers * ((leavers.sum() + 1) / (leavers.sum() + 2)) + stayers / (
        stayers.sum() + 2
    )
    params = np.array([0.0, np.log(targets.sum() / (counts - targets).sum())])
    if margins.min() == margins.max():
        return 0.0, float(params[1])

    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return counts @ np.logaddexp(0, log_odds) - targets @ log_odds

    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ params)
        hessian = (design.T * (counts * probabilities * (1 - probabilities))) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - counts * probabilities))[
            0
        ]
        while loss(params + step) > loss(params) * (1 + _TOLERANCE):
            step /= 2
        params += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return float(params[0]), float(params[1])


def with_margin(predictions_df: DataFrame) -> DataFrame:
    """Add ``margin``, the log-odds of the published probability after clamping it to [0.0001, 0.9999]."""
    clamped = clamp("probability", "0.0001D", "0.9999D")
    return with_columns(predictions_df, margin=f"ln({clamped} / (1 - {clamped}))")


def fit_calibration_curves(margins_df: DataFrame) -> DataFrame:
    """Fit a calibration ``slope`` and ``intercept`` for each model.

    Published scores are rounded to four decimals, so aggregating by margin
    limits each model's group to 10,001 rows regardless of cohort size.
    """

    def fit_model(margin_counts: pa.Table) -> pa.Table:
        margin_counts = margin_counts.sort_by("margin")
        slope, intercept = fit_platt(
            *(
                margin_counts[name].to_numpy()
                for name in ("margin", "leavers", "stayers")
            )
        )
        return pa.table(
            {
                "model_name": margin_counts["model_name"][:1],
                "slope": [slope],
                "intercept": [intercept],
            }
        )

    counts_df = aggregate_by(
        margins_df,
        ["model_name", "margin"],
        leavers="count_if(dropped_out)",
        stayers="count_if(NOT dropped_out)",
    )
    return counts_df.groupBy("model_name").applyInArrow(
        fit_model, "model_name string, slope double, intercept double"
    )


def apply_calibration_curves(margins_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` using the calibration curve of each row's model."""
    joined_df = margins_df.join(curves_df, "model_name")
    return with_columns(
        joined_df, calibrated_probability=logistic("slope * margin + intercept")
    ).drop("slope", "intercept")
