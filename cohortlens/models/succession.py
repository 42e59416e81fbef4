"""Train a challenger model with newly completed cohorts, and evaluate it and the champion on the latest ones."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from cohortlens.explain.explainer import rank_features
from cohortlens.explain.importance import FeatureRanking
from cohortlens.functions.sql import literal
from cohortlens.models.encoding import filter_complete_rows, select_training_rows
from cohortlens.models.lineage import PAST, Lineage
from cohortlens.models.saving import SavedModel
from cohortlens.operators import metrics
from cohortlens.operators.frames import with_columns
from cohortlens.operators.timelines import get_intake_years
from cohortlens.runtime import materialize
from cohortlens.schemas import MODEL_RESULTS
from cohortlens.sources.store import Store


@dataclass(frozen=True)
class CompletedCohorts:
    """Enrolled students with no nulls, plus their ``intake_year``. Intakes from ``first_test_year`` on are held out."""

    students: DataFrame
    first_test_year: int

    @classmethod
    def of(
        cls, features_df: DataFrame, records_df: DataFrame, first_test_year: int
    ) -> Self:
        return cls(
            materialize(
                filter_complete_rows(features_df).join(
                    get_intake_years(records_df), "student_id"
                )
            ),
            first_test_year,
        )

    @property
    def test(self) -> DataFrame:
        return self.students.filter(f"intake_year >= {self.first_test_year}")

    def up_to(self, last_intake: int) -> DataFrame:
        return self.students.filter(
            f"intake_year <= {min(last_intake, self.first_test_year - 1)}"
        )


def get_lineage(model: SavedModel) -> Lineage:
    if model.lineage is None:
        raise ValueError(
            f"This {model.classifier.name} model was saved without its fitted rows; train it again."
        )
    return model.lineage


def _load_training_rows(store: Store, lineage: Lineage) -> DataFrame:
    """Load the lineage's rows with unique ids, which training requires even if an id occurs in both origins."""
    unique_id_expr = f"IF(origin = {literal(PAST)}, student_id, concat(student_id, ' (', origin, ')')) AS student_id"
    return lineage.rows(store.spark).selectExpr(
        unique_id_expr, "dropped_out", "features"
    )


def train_challenger(
    store: Store, champion: SavedModel, lineage: Lineage
) -> SavedModel:
    """Fit a scaler and model on the ``lineage`` rows with the champion's type, settings, encoding and thresholds."""
    classifier = champion.classifier.refitted(_load_training_rows(store, lineage))
    return SavedModel(classifier, champion.encoding, champion.cuts, lineage)


def refit_with_new_cohorts(
    store: Store, champion: SavedModel, cohorts: CompletedCohorts, last_intake: int
) -> SavedModel:
    """Train a challenger on the champion's stored rows plus the intakes up to ``last_intake``.

    The challenger keeps the champion's model type, encoding and thresholds, but has its own scaler.
    Its training rows are written to ``store``; the model itself is not saved yet.
    """
    new_rows_df = select_training_rows(cohorts.up_to(last_intake), champion.encoding)
    lineage = get_lineage(champion).extended(
        store, new_rows_df, cohorts.test, champion.model_id
    )
    return train_challenger(store, champion, lineage)


def rank_features_on_fitted_rows(store: Store, model: SavedModel) -> FeatureRanking:
    return rank_features(
        _load_training_rows(store, get_lineage(model)), model.classifier
    )


def evaluate_model(test_df: DataFrame, model: SavedModel) -> dict[str, Any]:
    """Evaluate a model on complete, labelled rows and return its results row. Cross-validation metrics are null."""
    name = model.classifier.name
    scored_df = with_columns(
        model.score(test_df), model_name=literal(name), predicted="predicted IS TRUE"
    )
    predictions_df = materialize(
        scored_df.select("model_name", "dropped_out", "probability", "predicted")
    )
    metrics_df = with_columns(
        metrics.with_metrics(metrics.compute_confusion_counts(predictions_df, [])),
        n_test="tp + fp + fn + tn",
    )
    auc_row = metrics.compute_roc_auc(predictions_df).first()
    results = {
        "model_name": name,
        "position": 1,
        "n_train": get_lineage(model).n_students,
        "is_best": True,
    }
    return (
        dict.fromkeys(MODEL_RESULTS.names)
        | results
        | metrics_df.first().asDict()
        | {"roc_auc": auc_row and auc_row.roc_auc}
    )
