import numpy as np
import pyarrow as pa
import pytest

from cohortlens.arrays import from_matrix
from cohortlens.explain import clustering, explainer, sampled_shapley
from cohortlens.explain.background import Background, summarize_cohort
from cohortlens.explain.importance import FeatureRanking
from cohortlens.explain.sampled_shapley import (
    explain_local_model,
    explain_knn,
    explain_distributed_model,
)
from cohortlens.explain.tree_shapley import explain_tree
from cohortlens.models import knn
from cohortlens.models.classifier import Predictor
from cohortlens.models.encoding import FEATURES
from cohortlens.models.saving import CLASSIFIER_TYPES
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import training_set
from cohortlens.models.tree import DecisionTree
from cohortlens.neighbours import blends, index
from cohortlens.plans import inputs
from tests.checks import to_pandas_by_student, exact_shapley, z_scores

IDENTITY_SCALER = Scaler(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))


def _students(spark, leading_features, labels=None):
    """Build a student DataFrame from the leading feature values, padding the remaining features with zeros."""
    features = np.pad(
        leading_features.astype(float),
        [(0, 0), (0, len(FEATURES) - leading_features.shape[1])],
    )
    columns = {
        "student_id": [f"S{n:04d}" for n in range(len(features))],
        "features": from_matrix(features),
    }
    return spark.createDataFrame(
        pa.table(columns | ({} if labels is None else {"dropped_out": labels}))
    )


def _pivot_wide(long_df, index, column):
    return long_df.pivot(index=index, columns="feature", values=column)[
        list(FEATURES)
    ].sort_index()


def test_tree_shap_matches_exact_shapley_values(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 9, (1500, 5))
    labels = (
        points[:, 0] * points[:, 1] + 9 * np.sin(points[:, 2]) + rng.normal(0, 6, 1500)
    ) > 20
    with training_set(_students(spark, points, labels)) as training:
        tree = DecisionTree.fit(training)
    assert max(len(steps) for _, steps in tree.paths()) == 8

    def expected_output(features, coalition, node):
        if node.feature is None:
            return node.probability
        left = tree.nodes[node.left]
        right = tree.nodes[node.right]
        if node.feature in coalition:
            return expected_output(
                features,
                coalition,
                left if features[node.feature] <= node.threshold else right,
            )
        return (
            sum(
                child.weight * expected_output(features, coalition, child)
                for child in (left, right)
            )
            / node.weight
        )

    for row in explain_tree(training.rows.limit(40), tree).collect():
        exact = exact_shapley(
            lambda coalition, row=row: expected_output(
                row.features, coalition, tree.nodes[-1]
            ),
            range(5),
        )
        np.testing.assert_allclose(row.phi, exact, atol=1e-12)
        assert row.base_value == pytest.approx(
            expected_output(row.features, (), tree.nodes[-1])
        )


class TestSampledValues:
    """Sampled Shapley values for a four-feature model with interactions, using five background samples."""

    @pytest.fixture
    def background(self):
        samples = np.random.default_rng(1).normal(size=(5, len(FEATURES)))
        return Background(
            IDENTITY_SCALER, np.array([50, 20, 20, 9, 1]), samples, samples
        )

    @pytest.fixture
    def model(self):
        return Predictor(
            lambda x: 1 / (1 + np.exp(-(x[:, 0] * x[:, 1] + x[:, 2] - np.abs(x[:, 3]))))
        )

    @pytest.fixture
    def students(self, spark):
        return _students(spark, np.random.default_rng(2).normal(size=(30, 6)))

    def test_approximates_exact_values_and_satisfies_additivity(
        self, students, model, background
    ):
        explained = to_pandas_by_student(
            explain_local_model(students, model, background)
        )

        def coalition_value(features, coalition):
            return background.weights @ model(
                np.where(
                    np.isin(range(24), list(coalition)), features, background.typical
                )
            )

        exact = np.array(
            [
                exact_shapley(
                    lambda coalition, x=x: coalition_value(x, coalition), range(4)
                )
                for x in explained["features"]
            ]
        )
        phi = np.stack(explained["phi"])
        assert np.abs(phi - exact).sum() < 0.05 * np.abs(exact).sum()
        assert not phi[:, 4:].any()
        np.testing.assert_allclose(
            explained["base_value"] + phi.sum(axis=1),
            explained["probability"],
            atol=1e-12,
        )

    def test_distributed_model_matches_local_model(
        self, students, model, background, monkeypatch
    ):
        def score(df):
            log_odds = "features[0] * features[1] + features[2] - abs(features[3])"
            return df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS probability")

        monkeypatch.setattr(
            sampled_shapley,
            "PROBES_PER_CORE",
            30_000 // students.rdd.context.defaultParallelism,
        )
        students = students.union(
            students.limit(3).selectExpr("'copy ' || student_id", "features")
        )
        distributed = to_pandas_by_student(
            explain_distributed_model(students, score, background)
        )
        local = to_pandas_by_student(explain_local_model(students, model, background))
        np.testing.assert_allclose(
            np.stack(distributed["phi"]), np.stack(local["phi"]), atol=1e-12
        )
        np.testing.assert_allclose(
            distributed[["probability", "base_value"]],
            local[["probability", "base_value"]],
        )


@pytest.mark.parametrize(
    ("name", "n_students"),
    [("KNN", 600), ("KNN", 5500), ("SVM", 1500), ("Neural Network", 1500)],
)
def test_fitted_model_shapley_values_approximate_monte_carlo_reference(
    spark, large_dir, monkeypatch, name, n_students
):
    students = (
        inputs.load_training_features(spark, large_dir)
        .orderBy("student_id")
        .limit(n_students)
        .checkpoint()
    )
    model = CLASSIFIER_TYPES[name].fit_rows(students)
    background = summarize_cohort(students, model.scaler)
    predict = model.predictor()
    monkeypatch.setattr(explainer, "summarize_cohort", lambda rows, scaler: background)
    explained = to_pandas_by_student(
        explainer.explain(students.orderBy("student_id").limit(6), model)
    )

    rng, reference_phi = np.random.default_rng(0), []
    for student in explained["features"]:
        baselines = background.typical[
            rng.choice(len(background.weights), 2000, p=background.weights)
        ]
        ranks = rng.random(baselines.shape).argsort()
        predictions = predict(
            np.where(ranks < np.arange(25)[:, None, None], student, baselines).reshape(
                -1, 24
            )
        )
        reference_phi.append(
            np.take_along_axis(
                np.diff(predictions.reshape(25, -1), axis=0), ranks.T, axis=0
            ).mean(axis=1)
        )
    assert (
        np.abs(np.stack(explained["phi"]) - reference_phi).sum()
        < 0.25 * np.abs(reference_phi).sum()
    )


def test_knn_shapley_values_match_between_broadcast_and_shuffle(
    spark, small_dir, monkeypatch
):
    students = inputs.load_training_features(spark, small_dir)
    model = knn.NearestNeighbours.fit_rows(students)
    sample_df = students.orderBy("student_id").limit(3)
    by_broadcast = to_pandas_by_student(explainer.explain(sample_df, model))
    monkeypatch.setattr(knn, "MAX_SCORING_BROADCAST", 0)
    by_shuffle = to_pandas_by_student(explainer.explain(sample_df, model))
    np.testing.assert_allclose(
        np.stack(by_shuffle["phi"]), np.stack(by_broadcast["phi"]), atol=1e-9
    )
    np.testing.assert_allclose(
        by_shuffle[["probability", "base_value"]],
        by_broadcast[["probability", "base_value"]],
    )


@pytest.mark.parametrize("boxes_per_layout", [4, 8192])
def test_explain_knn_shuffles_students_to_cells_instead_of_probes(
    spark, many_partitions, monkeypatch, boxes_per_layout
):
    """Small integer features produce many duplicates and distance ties, both within and across index cells."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (700, 7)) * [9, 9, 1, 1, 1, 1, 1]
    points[:200] = points[0]
    students = _students(spark, points, rng.random(700) < 0.4)
    candidates = students.selectExpr(
        "student_id", "features AS point", "dropped_out", "0 AS holdout"
    )
    model = knn.NearestNeighbours(IDENTITY_SCALER, candidates)
    sample_df = _students(spark, points[197:212])
    background = summarize_cohort(students, IDENTITY_SCALER, 6)
    local = to_pandas_by_student(
        explain_local_model(sample_df, model.predictor(), background)
    )

    request_dfs = []
    original_serve = blends.serve_by_cell
    monkeypatch.setattr(
        blends,
        "serve_by_cell",
        lambda df, *a, **k: request_dfs.append(df) or original_serve(df, *a, **k),
    )
    for name, value in {
        "CELL_ROWS": 70,
        "BOX_ROWS": 20,
        "BOXES_PER_LAYOUT": boxes_per_layout,
    }.items():
        monkeypatch.setattr(index, name, value)
    distributed = to_pandas_by_student(explain_knn(sample_df, model, background))
    np.testing.assert_allclose(
        np.stack(distributed["phi"]), np.stack(local["phi"]), atol=1e-12
    )
    np.testing.assert_allclose(
        distributed[["probability", "base_value"]], local[["probability", "base_value"]]
    )

    assert (len(model.index.levels) > 1) == (boxes_per_layout == 4) and len(
        request_dfs
    ) == 2
    for request_df in request_dfs:
        n_rows, n_probes = request_df.selectExpr("count(*)", "sum(size(blend))").first()
        assert (
            n_rows
            == request_df.drop("blend", "radius").distinct().count()
            < n_probes / 3
        )


def _nearest_center(points, centers):
    distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(centers).sum(axis=1)
        - 2 * points @ centers.T
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def _converged_cost(points, seed):
    rng = np.random.default_rng(seed)
    centers = points[seed : seed + 1]
    while len(centers) < 50:
        cost = _nearest_center(points, centers)[1].clip(0)
        centers = np.vstack(
            [centers, points[rng.choice(len(points), p=cost / cost.sum())]]
        )
    for _ in range(40):
        assignments, cost = _nearest_center(points, centers)
        centers = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return cost.sum()


@pytest.mark.parametrize(
    ("n_distinct", "n_clusters"), [(1, 1), (7, 7), (50, 50), (53, 50)]
)
def test_one_cluster_per_distinct_student_up_to_limit(spark, n_distinct, n_clusters):
    points = np.concatenate([np.zeros(100), 1.6 ** np.arange(n_distinct) - 1])[:, None]
    background = summarize_cohort(_students(spark, points), IDENTITY_SCALER)
    assert len(background.sizes) == n_clusters and background.sizes.sum() == len(points)


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        summarize_cohort(_students(spark, np.arange(80.0)[:, None]), IDENTITY_SCALER)


def test_ranking_round_trips_and_breaks_ties_by_feature_order(spark, store):
    phi = np.zeros((2, len(FEATURES)))
    phi[:, [5, 3, 20]] = [[0.20001, 0.2, 0.5], [-0.2, -0.2, -0.1]]
    FeatureRanking.of(spark.createDataFrame(pa.table({"phi": from_matrix(phi)}))).save(
        store
    )
    ranking = FeatureRanking.load(store)
    assert ranking.top() == [FEATURES[i] for i in (20, 3, 5, 0, 1)]
    assert list(ranking.importance.values())[:4] == [0.3, 0.2, 0.2, 0]
