"""A single neighbour search yields held-out predictions for every k, and the selected k is saved with the model."""

from dataclasses import replace

import numpy as np
import pytest

from cohortlens.models import knn
from cohortlens.models.neighbour_tuning import select_best_k
from cohortlens.models.saving import load_model, get_model_output_name, save_model
from cohortlens.plans import inputs
from cohortlens.plans.classifiers import knn_held_out_scores, tune_neighbour_count
from tests.checks import to_pandas_by_student, load_encoded_students, f1, z_scores


def _reference_knn_votes(queries, points, labels, k):
    distances = np.sqrt(np.square(queries[:, None] - points).sum(axis=2))
    nearest_indices = np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]
    nearest_distances = np.take_along_axis(distances, nearest_indices, axis=1)
    weights = np.where(
        nearest_distances[:, :1] < 1e-6,
        nearest_distances < 1e-6,
        1 / np.maximum(nearest_distances, 1e-6),
    )
    return (weights * labels[nearest_indices]).sum(axis=1) / weights.sum(axis=1)


@pytest.mark.parametrize(
    ("tables", "broadcast_bytes"),
    [("small_dir", 0), ("awkward_dir", knn.MAX_SCORING_BROADCAST)],
)
def test_metrics_for_each_k_match_brute_force_search(
    spark, request, store, monkeypatch, tables, broadcast_bytes
):
    data_dir = request.getfixturevalue(tables)
    features, labels = load_encoded_students(data_dir)
    folds, labels = (
        to_pandas_by_student(knn_held_out_scores(spark, data_dir))["fold"]
        .fillna(-1)
        .to_numpy(),
        labels.to_numpy(),
    )
    points = z_scores(features, features[folds >= 0])

    def get_labels_and_predictions(fold, k):
        train_mask = (folds >= 0) & (folds != fold)
        return (
            labels[folds == fold],
            _reference_knn_votes(
                points[folds == fold], points[train_mask], labels[train_mask], k
            )
            > 0.5,
        )

    monkeypatch.setattr(knn, "MAX_SCORING_BROADCAST", broadcast_bytes)
    rows = sorted(tune_neighbour_count(spark, data_dir, store.root, max_k=40).collect())
    assert [row.k for row in rows] == list(range(1, 41))
    for row in rows:
        scores, (y_true, y_pred) = [
            f1(*get_labels_and_predictions(fold, row.k)) for fold in range(5)
        ], get_labels_and_predictions(-1, row.k)
        assert (row.cv_f1_mean, row.cv_f1_std) == pytest.approx(
            (np.mean(scores), np.std(scores)), abs=6e-5
        )
        assert (row.tp, row.fp, row.fn) == (
            sum(y_true & y_pred),
            sum(~y_true & y_pred),
            sum(y_true & ~y_pred),
        )
    best = max(rows, key=lambda row: row.cv_f1_mean)
    assert [row for row in rows if row.is_chosen] == [best] and load_model(
        store
    ).classifier.k == best.k


def test_saved_k_is_used_for_scoring_explanations_and_refitting(
    spark, small_dir, store
):
    train_df, (features, labels) = inputs.load_training_features(
        spark, small_dir
    ), load_encoded_students(small_dir)
    model = save_model(
        store, replace(knn.NearestNeighbours.fit_rows(train_df), k=3)
    ).classifier
    expected = _reference_knn_votes(
        z_scores(features + 0.25, features),
        z_scores(features, features),
        labels.to_numpy(),
        3,
    )
    queries_df = train_df.selectExpr(
        "student_id", "transform(features, x -> x + 0.25D) AS features"
    )
    assert to_pandas_by_student(model.score(queries_df))[
        "probability"
    ].to_numpy() == pytest.approx(expected)
    assert model.predictor()(features.to_numpy() + 0.25) == pytest.approx(expected)
    assert model.refitted(train_df.where("dropped_out")).k == 3


def test_tuning_does_not_replace_deployed_model_of_another_type(
    spark, small_dir, store
):
    deployed = inputs.save_baseline(store, small_dir)
    tune_neighbour_count(spark, small_dir, store.root, max_k=1)
    assert (
        load_model(store).model_id == deployed.model_id
        and load_model(store, get_model_output_name("KNN")).classifier.k == 1
    )
    with pytest.raises(ValueError, match="At least one neighbour"):
        tune_neighbour_count(spark, small_dir, max_k=0)


def test_ties_select_smaller_k_regardless_of_test_score(spark):
    rows = [(1, 0.5, 0.9), (3, 0.7, 0.8), (2, 0.7, 0.1)]
    assert (
        select_best_k(
            spark.createDataFrame(rows, "k int, cv_f1_mean double, f1_score double")
        )
        == 2
    )
