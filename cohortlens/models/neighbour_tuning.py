"""Cross-validated tuning of ``k`` for the KNN classifier from a single neighbour search.

Neighbours are sorted by distance, so the list for a smaller ``k`` is a prefix of the list for a larger one. One exact
search at the maximum ``k``, shared by all folds and the test set, is therefore enough to evaluate every smaller value.
"""

from pyspark.sql import DataFrame

from cohortlens.functions.numeric import ratio_or_zero
from cohortlens.models.knn import with_knn_probability
from cohortlens.models.training_set import FINAL
from cohortlens.operators import metrics
from cohortlens.operators.frames import with_columns, aggregate_by


def predict_by_k(held_out_df: DataFrame, max_k: int) -> DataFrame:
    """Return one prediction per student and ``k`` up to ``max_k``, using the first ``k`` ``neighbours``."""
    neighbours_expr = (
        "arrays_zip(neighbours.distance, neighbours.dropped_out) AS neighbours"
    )
    students_df = held_out_df.selectExpr("holdout", "dropped_out", neighbours_expr)
    exploded_df = students_df.selectExpr("*", f"explode(sequence(1, {max_k})) AS k")
    return with_columns(
        with_knn_probability(
            with_columns(exploded_df, neighbours="slice(neighbours, 1, k)")
        ),
        predicted="predicted IS TRUE",
    )


def evaluate_by_k(held_out_df: DataFrame, max_k: int) -> DataFrame:
    """Compute, per ``k``, the mean and standard deviation of F1 across folds, plus test set counts and metrics.

    Predictions are aggregated map-side, so only the totals per ``k`` and fold are shuffled.
    """
    per_fold_df = metrics.compute_confusion_counts(
        predict_by_k(held_out_df, max_k), ["k", "holdout"]
    )
    fold_f1_expr = f"IF(holdout = {FINAL}, NULL, {ratio_or_zero(*metrics.CONFUSION_METRICS['f1_score'])})"
    per_k_df = aggregate_by(
        with_columns(per_fold_df, fold_f1=fold_f1_expr),
        ["k"],
        cv_f1_mean=f"bround(avg(fold_f1), {metrics.METRIC_DIGITS})",
        cv_f1_std=f"bround(stddev_pop(fold_f1), {metrics.METRIC_DIGITS})",
        **{
            name: f"sum(IF(holdout = {FINAL}, {name}, 0))"
            for name in ("tp", "fp", "fn", "tn")
        },
    )
    return metrics.with_metrics(per_k_df)


def select_best_k(metrics_df: DataFrame) -> int:
    """Return the ``k`` with the highest mean F1 across folds, breaking ties by smallest ``k``. The test set is not used."""
    return aggregate_by(metrics_df, k="min(struct(-cv_f1_mean, k)).k").first().k
