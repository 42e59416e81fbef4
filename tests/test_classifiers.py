import math

import numpy as np
import pytest

from cohortlens.models import svm
from cohortlens.models import training_set as layout
from cohortlens.models.encoding import with_features
from cohortlens.models.knn import NearestNeighbours
from cohortlens.models.naive_bayes import NaiveBayes
from cohortlens.models.network import MAX_PASSES, NeuralNetwork
from cohortlens.models.saving import CLASSIFIER_TYPES, save_model
from cohortlens.models.svm import RbfSvm
from cohortlens.models.training_set import ALL_FITS, training_set
from cohortlens.plans import classifiers
from cohortlens.plans.history_sql import CURRENT_RECORDS
from cohortlens.plans.inputs import load_training_features
from tests.builders import (
    past_student,
    profile,
    random_past_students,
    record,
    table,
    write_tables,
)
from tests.checks import (
    assert_same_rows,
    to_pandas_by_student,
    load_encoded_students,
    f1,
    fit_reference_naive_bayes,
    pairwise_auc,
    run_sql,
    z_scores,
)

PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "kind", CLASSIFIER_TYPES.values(), ids=CLASSIFIER_TYPES
)


def _encode_students(spark, students):
    return with_features(table(spark, "past_students", students)).select(
        "student_id", "dropped_out", "features"
    )


def _assert_beats_attendance_baseline(scored, features):
    test = scored[scored["split"] == "test"]
    baseline_auc = pairwise_auc(
        test["dropped_out"], -features.loc[test.index, "avg_attendance"]
    )
    assert (
        pairwise_auc(test["dropped_out"], test["dropout_probability"])
        > baseline_auc + 0.05
    )


@pytest.fixture(scope="module")
def students():
    return random_past_students(1100) + [
        past_student(f"filler {i}", i % 3 == 0) for i in range(100)
    ]


@pytest.fixture(scope="module")
def training(spark, students):
    with training_set(_encode_students(spark, students)) as prepared:
        yield prepared


@pytest.fixture(scope="module")
def fitted(training):
    return {
        kind: kind.fit_many(training, ALL_FITS) for kind in CLASSIFIER_TYPES.values()
    }


@PARAMETRIZE_CLASSIFIERS
def test_saved_model_and_local_predictor_match_fitted_model(
    training, fitted, store, kind
):
    model = fitted[kind][layout.FINAL]
    scored = to_pandas_by_student(model.score(training.rows))
    reloaded = to_pandas_by_student(
        save_model(store, model).classifier.score(training.rows)
    )
    assert reloaded[["probability", "predicted"]].equals(
        scored[["probability", "predicted"]]
    )
    np.testing.assert_allclose(
        model.predictor()(np.stack(scored["features"])),
        scored["probability"],
        atol=1e-9,
    )
    assert (
        scored.loc[scored.index.str.startswith("filler"), "probability"].nunique() == 1
    )


@PARAMETRIZE_CLASSIFIERS
def test_score_held_out_returns_out_of_fold_predictions(training, fitted, kind):
    held_out_scores = to_pandas_by_student(
        kind.score_held_out(fitted[kind], training.rows)
    )
    for fit_id in (layout.FINAL, 3):
        expected = to_pandas_by_student(
            fitted[kind][fit_id].score(training.rows.where(f"holdout = {fit_id}"))
        )
        np.testing.assert_allclose(
            held_out_scores.loc[expected.index, "probability"],
            expected["probability"],
            atol=1e-12,
        )


@PARAMETRIZE_CLASSIFIERS
def test_fit_is_independent_of_test_rows_and_row_order(
    spark, students, training, fitted, kind
):
    test_ids = {
        row.student_id for row in training.rows.where("split = 'test'").collect()
    }
    altered = [
        row | {"avg_attendance": -5.0} if row["student_id"] in test_ids else row
        for row in reversed(students)
    ]
    with training_set(
        _encode_students(spark, altered).repartition(3)
    ) as altered_training:
        refitted = kind.fit(altered_training)
    features = np.stack(to_pandas_by_student(training.rows)["features"])
    expected = fitted[kind][layout.FINAL].predictor()(features)
    np.testing.assert_allclose(refitted.predictor()(features), expected, atol=1e-9)


@PARAMETRIZE_CLASSIFIERS
def test_extreme_values_yield_valid_probabilities(spark, fitted, kind):
    extremes = [
        past_student("up", avg_attendance=1.7e308, avg_ia_score=-1.7e308),
        past_student("down", age=-(2**31)),
    ]
    scored = (
        fitted[kind][layout.FINAL].score(_encode_students(spark, extremes)).collect()
    )
    assert [0 <= row.probability <= 1 for row in scored] == [True, True]


@pytest.mark.parametrize("label", [False, True])
def test_fits_small_single_class_dataset_with_constant_features(spark, label):
    with training_set(
        _encode_students(spark, [past_student(f"S{i}", label) for i in range(12)])
    ) as training:
        for kind in CLASSIFIER_TYPES.values():
            assert {
                row.predicted
                for row in kind.fit(training).score(training.rows).collect()
            } == {label}, kind.name
        assert {
            row.probability
            for row in NaiveBayes.fit(training).score(training.rows).collect()
        } == {float(label)}


@pytest.mark.parametrize("kind", [RbfSvm, NeuralNetwork])
def test_nonlinear_models_learn_xor_pattern(spark, kind):
    points = np.random.default_rng(2).uniform(-1, 1, (600, 2)).tolist()
    xor_rows = [
        past_student(f"S{n}", x * y > 0, avg_attendance=x, avg_ia_score=y)
        for n, (x, y) in enumerate(points)
    ]
    with training_set(_encode_students(spark, xor_rows)) as training:
        test = to_pandas_by_student(
            kind.fit(training).score(training.rows.where("split = 'test'"))
        )
    assert (test["predicted"] == test["dropped_out"]).mean() > 0.9


def test_sum_over_blocks_with_multi_level_tree_aggregation(
    spark, students, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(layout, "FAN_IN", 3)
    with training_set(_encode_students(spark, students)) as training:
        totals = training.sum_over_blocks(
            lambda batches: np.array([sum(b.dropped_out.sum() for b in batches), 1])
        )
        assert list(totals) == [training.class_sizes()[True], 12]


def test_knn_uses_only_exact_matches_when_present(spark):
    train_rows = [past_student(f"twin {i}", i == 0) for i in range(4)]
    train_rows += [past_student(f"other {i}", True, age=19 + i) for i in range(6)]
    model = NearestNeighbours.fit_rows(_encode_students(spark, train_rows))
    assert (
        model.score(_encode_students(spark, [past_student("new")])).first().probability
        == 0.25
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_cross_validation_matches_five_separate_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features, labels = load_encoded_students(data_dir)
    scored = to_pandas_by_student(classifiers.cross_validate_scores(spark, data_dir))
    points = z_scores(features, features)
    labels = labels.to_numpy()
    fold_scores = []
    for fold in range(5):
        held_out = (scored["fold"] == fold).to_numpy()
        expected = fit_reference_naive_bayes(points[~held_out], labels[~held_out])(
            points[held_out]
        )
        fold_scores.append(f1(labels[held_out], expected > 0.5))
        np.testing.assert_allclose(
            scored.loc[held_out, "dropout_probability"], expected.round(4), atol=1e-9
        )
        np.testing.assert_allclose(scored.loc[held_out, "fold_f1"], fold_scores[-1])
    np.testing.assert_allclose(scored["cv_f1_mean"], np.mean(fold_scores))
    np.testing.assert_allclose(scored["cv_f1_std"], np.std(fold_scores))


def test_tree_rules_and_probabilities_match_leaf_rows(spark, medium_dir):
    features, _ = load_encoded_students(medium_dir)
    scored = to_pandas_by_student(classifiers.decision_tree_scores(spark, medium_dir))
    train = scored[scored["split"] == "train"]
    weights = len(train) / (
        2 * train["dropped_out"].map(train["dropped_out"].value_counts())
    )
    for rule, leaf in train.groupby("leaf_rule"):
        conditions = [condition.split(" ") for condition in rule.split(" AND ")]
        satisfied = np.all(
            [
                (features[name] <= float(threshold)) == (op == "<=")
                for name, op, threshold in conditions
            ],
            axis=0,
        )
        assert len(conditions) <= 8 and len(leaf) >= 10
        assert list(satisfied) == list(scored["leaf_rule"] == rule)
        dropout_rate = np.average(leaf["dropped_out"], weights=weights[leaf.index])
        np.testing.assert_allclose(
            leaf["dropout_probability"], dropout_rate, atol=1e-12
        )
    _assert_beats_attendance_baseline(scored, features)


def test_svm_probabilities_are_calibrated(spark, medium_dir):
    features, _ = load_encoded_students(medium_dir)
    scored = to_pandas_by_student(classifiers.rbf_svm_scores(spark, medium_dir))
    test = scored[scored["split"] == "test"]
    platt_probability = 1 / (
        1 + np.exp(-scored["slope"] * scored["margin"] - scored["intercept"])
    )
    np.testing.assert_allclose(scored["dropout_probability"], platt_probability)
    assert scored["predicted"].equals(scored["margin"] > 0)
    assert test["dropout_probability"].mean() == pytest.approx(
        test["dropped_out"].mean(), abs=0.05
    )
    _assert_beats_attendance_baseline(scored, features)


def test_neural_network_stops_early_using_validation_split(spark, medium_dir):
    features, labels = load_encoded_students(medium_dir)
    scored = to_pandas_by_student(classifiers.neural_network_scores(spark, medium_dir))
    validation = labels[scored["split"] == "validation"]
    assert len(validation) == math.ceil(0.15 * (scored["split"] != "test").sum())
    assert abs(validation.sum() - len(validation) * labels.mean()) < 1
    assert (
        scored["n_passes"].nunique() == 1
        and 1 < scored["n_passes"].iloc[0] < MAX_PASSES
    )
    _assert_beats_attendance_baseline(scored, features)


class TestEarlyWarning:
    COHORT = f"""
    SELECT student_id, dropped_out, split, avg(attendance_pct) AS early_attendance
    FROM ({CURRENT_RECORDS}) JOIN student_profiles USING (student_id) JOIN (
        SELECT student_id, max(semester) < 6 AS dropped_out,
               if(min(recorded_at) >= '2023-01-01', 'test', 'train') AS split
        FROM semester_records GROUP BY student_id
    ) USING (student_id)
    WHERE semester IN (1, 2) GROUP BY ALL HAVING max(semester) = 2
    """

    @pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
    def test_scores_all_students_who_reached_second_semester(
        self, spark, request, folder
    ):
        data_dir = request.getfixturevalue(folder)
        scored = classifiers.early_warning_model(spark, data_dir)
        assert_same_rows(
            scored.drop("dropout_probability"), run_sql(data_dir, self.COHORT)
        )
        assert to_pandas_by_student(scored)["dropout_probability"].between(0, 1).all()

    def test_beats_attendance_baseline_on_later_intakes(self, spark, medium_dir):
        test = (
            to_pandas_by_student(classifiers.early_warning_model(spark, medium_dir))
            .query("split == 'test'")
            .dropna()
        )
        baseline_auc = pairwise_auc(test["dropped_out"], -test["early_attendance"])
        assert (
            pairwise_auc(test["dropped_out"], test["dropout_probability"])
            > baseline_auc + 0.02
        )

    def test_later_semesters_and_exit_events_do_not_leak_into_features(
        self, spark, tmp_path
    ):
        records = [record(n, f"S{n}", 2, attendance_pct=40.0 + n) for n in range(40)]
        records += [record(100 + n, f"S{n}", 6) for n in range(20, 40)]
        records += [record(200, "A", 2, day=400), record(201, "A", 6, day=900)]
        records += [
            record(202, "B", 2, day=400, exit_event=True),
            record(203, "B", 3, day=500, attendance_pct=1.0),
        ]
        profiles = [
            profile(student_id) for student_id in {row["student_id"] for row in records}
        ]
        data_dir = write_tables(
            tmp_path, student_profiles=profiles, semester_records=records
        )
        probability = to_pandas_by_student(
            classifiers.early_warning_model(spark, data_dir)
        )["dropout_probability"]
        assert probability["A"] == probability["B"] < 0.5 < probability["S0"]

    def test_probability_defaults_to_half_without_training_data(self, spark, small_dir):
        scored = to_pandas_by_student(
            classifiers.early_warning_model(spark, small_dir, first_test_year=1990)
        )
        assert set(scored["dropout_probability"]) == {0.5}


def test_svm_hinge_objective_is_near_optimal_for_its_landmarks(spark, small_dir):
    with training_set(load_training_features(spark, small_dir)) as training:
        model = RbfSvm.fit(training)
        rows = to_pandas_by_student(training.rows.where("split = 'train'"))
    points = model.scaler.model_input(np.stack(rows["features"]))
    signs = np.where(rows["dropped_out"], 1, -1)
    costs = len(signs) / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))

    def rbf_kernel(x):
        return np.exp(
            -model.gamma * np.square(x[:, None] - model.landmarks).sum(axis=2)
        )

    hinge_loss = costs @ np.maximum(
        0, 1 - signs * (rbf_kernel(points) @ model.weights + model.bias)
    )
    primal_objective = (
        hinge_loss + model.weights @ rbf_kernel(model.landmarks) @ model.weights / 2
    )

    # By weak duality, any feasible dual point (found here with SMO) gives a lower bound on the optimal objective.
    gram = (
        rbf_kernel(points)
        @ np.linalg.pinv(rbf_kernel(model.landmarks))
        @ rbf_kernel(points).T
    )
    dual_coef = np.zeros(len(signs))
    lower = np.minimum(signs * costs, 0)
    upper = np.maximum(signs * costs, 0)
    for _ in range(3000):
        gradient = signs - gram @ dual_coef
        i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower, gradient, np.inf).argmin()
        step = (gradient[i] - gradient[j]) / max(
            gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12
        )
        dual_coef[[i, j]] += np.array([1, -1]) * min(
            step, upper[i] - dual_coef[i], dual_coef[j] - lower[j]
        )
    assert (
        1
        <= primal_objective / (signs @ dual_coef - dual_coef @ gram @ dual_coef / 2)
        < 1.02
    )


def test_svm_picks_distinct_landmarks_despite_duplicates_and_raises_if_not_converged(
    spark, tmp_path, monkeypatch
):
    duplicates = [past_student(f"copy {i}", i % 3 == 0) for i in range(3600)]
    data_dir = write_tables(
        tmp_path, past_students=random_past_students(400) + duplicates
    )
    with training_set(load_training_features(spark, data_dir)) as training:
        assert len(np.unique(RbfSvm.fit(training).landmarks, axis=0)) == svm.N_LANDMARKS
        monkeypatch.setattr(svm, "MAX_PASSES", 2)
        with pytest.raises(ArithmeticError, match="did not settle"):
            RbfSvm.fit(training)
