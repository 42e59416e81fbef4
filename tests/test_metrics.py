import random

import numpy as np
import pytest

from cohortlens.models.calibration import fit_platt
from cohortlens.operators import metrics
from cohortlens.plans import backtests
from cohortlens.plans.backtests_sql import ISSUED_PREDICTIONS
from tests.checks import assert_same_rows, pairwise_auc, run_sql


def _make_predictions(spark, **models):
    rows = [
        (name, bool(label), p, p > 0.5)
        for name, pairs in models.items()
        for label, p in pairs
    ]
    return spark.createDataFrame(
        rows,
        "model_name string, dropped_out boolean, probability double, predicted boolean",
    )


def test_metrics_are_computed_for_positive_class(spark):
    predictions_df = _make_predictions(
        spark, SVM=[(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.2), (0, 0.1), (0, 0.6)]
    )
    row = metrics.leaderboard(predictions_df).first()
    assert (row.accuracy, row.precision, row.recall, row.f1_score) == (
        0.6667,
        0.5,
        0.5,
        0.5,
    )
    assert metrics.compute_rounded_roc_auc(predictions_df).first().roc_auc == 0.8125


def test_handles_undefined_metrics_and_ties_between_models(spark):
    predictions_df = _make_predictions(
        spark, Another=[(0, 0.1)], SVM=[(0, 0.2)], KNN=[(1, 0.3)]
    )
    leaderboard = metrics.leaderboard(predictions_df).collect()
    assert {(row.precision, row.recall, row.f1_score) for row in leaderboard} == {
        (0, 0, 0)
    }
    assert [row.model_name for row in leaderboard if row.is_best] == ["KNN"]
    assert {
        row.roc_auc for row in metrics.compute_rounded_roc_auc(predictions_df).collect()
    } == {None}


def test_distributed_roc_auc_matches_pairwise_reference(spark, many_partitions):
    rng = random.Random(3)
    labels = [rng.random() < 0.3 for _ in range(600)]
    models = {
        "smooth": [(label, rng.random() * 0.8 + 0.2 * label) for label in labels],
        "tied": [
            (label, rng.choice([0.1, 0.5, 0.5 + 0.4 * label])) for label in labels
        ],
    }
    auc_by_model = {
        row.model_name: row.roc_auc
        for row in metrics.compute_roc_auc(_make_predictions(spark, **models)).collect()
    }
    assert auc_by_model == {
        name: round(pairwise_auc(*zip(*pairs, strict=True)), 4)
        for name, pairs in models.items()
    }


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_calibration_minimises_cross_entropy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    calibrated_df = backtests.calibrate_scores(spark, data_dir)
    clipped_sql = f"SELECT *, least(greatest(probability, 0.0001), 0.9999) AS p FROM ({ISSUED_PREDICTIONS})"
    margins_sql = f"SELECT model_name, student_id, dropped_out, ln(p / (1 - p)) AS margin FROM ({clipped_sql})"
    assert_same_rows(
        calibrated_df.drop("calibrated_probability"), run_sql(data_dir, margins_sql)
    )

    for _, group in calibrated_df.toPandas().groupby("model_name"):
        n_positive = group["dropped_out"].sum()
        n_negative = (~group["dropped_out"]).sum()
        fitted = group["calibrated_probability"]
        residuals = fitted - np.where(
            group["dropped_out"],
            (n_positive + 1) / (n_positive + 2),
            1 / (n_negative + 2),
        )
        assert (
            residuals.mean(),
            (residuals * group["margin"]).mean(),
        ) == pytest.approx((0, 0), abs=1e-10)
        assert abs(
            np.corrcoef(np.log(fitted / (1 - fitted)), group["margin"])[0, 1]
        ) == pytest.approx(1)


def test_platt_scaling_predicts_mean_target_for_constant_margins():
    slope, intercept = fit_platt(
        np.array([2.0]), leavers=np.array([1]), stayers=np.array([2])
    )
    assert slope == 0
    assert 1 / (1 + np.exp(-intercept)) == pytest.approx((2 / 3 + 2 / 4) / 3)


def test_platt_coefficients_are_finite_for_separable_margins():
    slope, intercept = fit_platt(
        np.array([-9.0, 9.0]), leavers=np.array([0, 998]), stayers=np.array([998, 0])
    )
    assert (slope, intercept) == pytest.approx((np.log(999) / 9, 0), abs=1e-9)
