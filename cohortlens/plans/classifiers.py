"""Jobs that train a single classifier type on past students and generate scores."""

from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.sql import literal
from cohortlens.models import early_warning
from cohortlens.models.classifier import Classifier
from cohortlens.models.knn import N_NEIGHBOURS, NearestNeighbours
from cohortlens.models.lineage import Lineage
from cohortlens.models.neighbour_tuning import select_best_k, evaluate_by_k
from cohortlens.models.network import NeuralNetwork
from cohortlens.models.sampling import SEED
from cohortlens.models.saving import BEST_MODEL, SavedModel, promote_model, save_model
from cohortlens.models.scaling import Scaler
from cohortlens.models.selection import cross_validate_naive_bayes
from cohortlens.models.svm import N_LANDMARKS, RbfSvm
from cohortlens.models.training_set import FINAL, training_set
from cohortlens.models.tree import DecisionTree
from cohortlens.neighbours.search import APPROXIMATE_REACH, find_similar_students
from cohortlens.plans import inputs
from cohortlens.runtime import materialize
from cohortlens.serving import ROUNDED_PROBABILITY
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

Kind = TypeVar("Kind", bound=Classifier)

NEIGHBOUR_COUNTS_OUTPUT = "neighbour_counts"

_STUDENT = ("student_id", "dropped_out")
_PROBABILITY = "probability AS dropout_probability"


def _fit_and_save(
    kind: type[Kind],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    seed: int,
    **options: int,
) -> tuple[Kind, DataFrame]:
    """Fit a model on the training split and save it. Return the reloaded classifier and the rows of all splits."""
    with training_set(inputs.load_training_features(spark, data_dir), seed) as training:
        classifier = kind.fit_many(training, [FINAL], **options)[FINAL]
    store = Store(spark, output_dir)
    lineage = Lineage.begin(
        store, training.rows.filter("split = 'train'"), split_seed=seed
    )
    return (
        save_model(store, SavedModel(classifier, lineage=lineage)).classifier,
        training.rows,
    )


def naive_bayes_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Gaussian naive Bayes on all past students, save it, and score them with the saved model."""
    store = Store(spark, output_dir)
    model = save_model(store, inputs.fit_baseline(store, data_dir))
    scored = model.score(inputs.load_training_students(spark, data_dir))
    return scored.selectExpr(*_STUDENT, ROUNDED_PROBABILITY, "predicted")


def cross_validate_scores(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cross-validate naive Bayes over five folds, returning out-of-fold scores and the F1 mean and standard deviation."""
    return cross_validate_naive_bayes(
        inputs.load_training_features(spark, data_dir), seed
    ).selectExpr(
        *_STUDENT,
        "fold",
        ROUNDED_PROBABILITY,
        "predicted",
        "fold_f1",
        "cv_f1_mean",
        "cv_f1_std",
    )


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid short form by a distance-weighted vote of its seven nearest neighbours among past students."""
    model = NearestNeighbours.fit_rows(inputs.load_training_features(spark, data_dir))
    return model.score(inputs.load_encoded_forms(spark, data_dir)).selectExpr(
        "form_id",
        ROUNDED_PROBABILITY,
        "predicted",
        "get(neighbours, 0).student_id AS nearest_student_id",
        "size(filter(neighbours, n -> n.dropped_out)) AS n_dropped",
    )


def knn_held_out_scores(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Score each past student using only out-of-fold neighbours, and report the search cost.

    A single exact search covers all five folds and the test split. ``n_compared`` counts the training
    students not pruned by a distance bound, and ``radius`` is the distance to the furthest neighbour.
    """
    with training_set(inputs.load_training_features(spark, data_dir), seed) as training:
        scored = NearestNeighbours.score_held_out(
            NearestNeighbours.fit_many(training, [FINAL]), training.rows
        )
    return scored.selectExpr(
        *_STUDENT,
        "split",
        f"nullif(holdout, {FINAL}) AS fold",
        _PROBABILITY,
        "predicted",
        "array_max(neighbours.distance) AS radius",
        "n_compared",
        f"{training.moments_of().count}L AS n_train",
    )


def tune_neighbour_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_k: int = 25,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate KNN for every ``k`` up to ``max_k`` with a single neighbour search, and save the best model.

    Returns one row per ``k``. ``is_chosen`` is based on cross-validation only; the confusion counts and metrics come
    from the test split. The model is promoted only if ``output_dir`` has no serving model yet.
    """
    with training_set(inputs.load_training_features(spark, data_dir), seed) as training:
        max_k_model = replace(NearestNeighbours.fit(training), k=max_k)
    metrics_by_k = materialize(
        evaluate_by_k(
            NearestNeighbours.score_held_out({FINAL: max_k_model}, training.rows), max_k
        )
    )
    best_model = replace(max_k_model, k=select_best_k(metrics_by_k))
    with Store(spark, output_dir).together() as staging:
        lineage = Lineage.begin(
            staging, training.rows.filter("split = 'train'"), split_seed=seed
        )
        save_model(staging, SavedModel(best_model, lineage=lineage))
        if not staging.has(BEST_MODEL):
            promote_model(staging, best_model.name)
        return staging.write_table(
            NEIGHBOUR_COUNTS_OUTPUT,
            metrics_by_k.selectExpr("*", f"k = {best_model.k} AS is_chosen"),
        )


def approx_nearest_students(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBOURS,
    reach: float = APPROXIMATE_REACH,
) -> DataFrame:
    """Find each past student's approximate nearest neighbours. A ``reach`` of 1 makes the search exact."""
    students = inputs.load_training_features(spark, data_dir)
    return find_similar_students(Scaler.fit(students).with_point(students), k, reach)


def decision_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit and save a class-weighted decision tree, and return each student's score and human-readable leaf rule."""
    tree, split_df = _fit_and_save(DecisionTree, spark, data_dir, output_dir, seed)
    return tree.score_with_rules(split_df).selectExpr(
        *_STUDENT, "split", "leaf_rule", _PROBABILITY, "predicted"
    )


def rbf_svm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    n_landmarks: int = N_LANDMARKS,
) -> DataFrame:
    """Fit and save a class-weighted RBF support vector classifier, and return margins and calibrated probabilities.

    The model is fitted on the full training split; the kernel expansion uses ``n_landmarks`` distinct training rows.
    """
    svm, split_df = _fit_and_save(
        RbfSvm, spark, data_dir, output_dir, seed, n_landmarks=n_landmarks
    )
    calibration_exprs = (
        f"{literal(svm.slope)} AS slope",
        f"{literal(svm.intercept)} AS intercept",
    )
    return svm.score(split_df).selectExpr(
        *_STUDENT, "split", "margin", "predicted", *calibration_exprs, _PROBABILITY
    )


def neural_network_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save a neural network with three hidden layers and early stopping, and score every student."""
    network, split_df = _fit_and_save(NeuralNetwork, spark, data_dir, output_dir, seed)
    return network.score(split_df).selectExpr(
        *_STUDENT,
        "IF(is_validation, 'validation', split) AS split",
        _PROBABILITY,
        "predicted",
        f"{network.n_passes} AS n_passes",
    )


def early_warning_model(
    spark: SparkSession,
    data_dir: str,
    first_test_year: int = early_warning.FIRST_TEST_YEAR,
) -> DataFrame:
    """Predict dropout from the first two semesters, training on earlier intakes and testing on later ones."""
    profiles, records = (
        read_table(spark, data_dir, name)
        for name in ("student_profiles", "semester_records")
    )
    return early_warning.fit_and_score(
        early_warning.build_early_cohort(profiles, records, first_test_year)
    )
