"""Backtesting that compares a model's point-in-time performance with its performance in hindsight.

The standard metrics score students on their full history, which is not available until they drop out or graduate.
This module replays the record log instead, scoring each student when each of their semesters is first recorded.
"""

from pyspark.sql import DataFrame

from cohortlens.operators import metrics
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.history import PROGRAMME_SEMESTERS, SEMESTER_KEY
from cohortlens.operators.point_in_time import with_point_in_time_features
from cohortlens.runtime import materialize


def build_point_in_time_features(
    profiles_df: DataFrame, records_df: DataFrame, horizon: int = PROGRAMME_SEMESTERS
) -> DataFrame:
    """Return each student's profile, final outcome and features as of the time each ``semester`` was first recorded.

    The last semester is excluded because it determines the label. Corrections and duplicates do not add rows.
    """
    pre_horizon_df = records_df.filter(f"semester BETWEEN 1 AND {horizon - 1}")
    arrivals_df = materialize(
        aggregate_by(pre_horizon_df, SEMESTER_KEY, arrived_at="min(recorded_at)")
    )
    return with_point_in_time_features(
        arrivals_df, records_df, "arrived_at", horizon
    ).join(profiles_df, "student_id")


def evaluate_by_semester(
    point_in_time_df: DataFrame, hindsight_df: DataFrame
) -> DataFrame:
    """Compute confusion counts, metrics and ROC AUC per ``semester`` and ``knowledge``, on the same students for both.

    ``point_in_time_df`` has one scored row per student and semester, and ``hindsight_df`` has one per student. ROC AUC
    uses the published, rounded probabilities and is null unless both classes are present.
    """
    base_cols = [*SEMESTER_KEY, "dropped_out"]
    score_exprs = [
        "dropout_probability AS probability",
        "predicted IS TRUE AS predicted",
    ]
    arrival_scores_df = materialize(
        point_in_time_df.selectExpr(*base_cols, *score_exprs)
    )
    hindsight_scores_df = arrival_scores_df.select(*base_cols).join(
        hindsight_df.selectExpr("student_id", *score_exprs), "student_id"
    )
    combined_df = materialize(
        with_columns(arrival_scores_df, knowledge="'on_arrival'").unionByName(
            with_columns(hindsight_scores_df, knowledge="'hindsight'")
        )
    )

    group_cols = ["semester", "knowledge"]
    auc_df = metrics.compute_rounded_roc_auc(combined_df, group_cols).select(
        *group_cols, "roc_auc"
    )
    return metrics.with_metrics(
        metrics.compute_confusion_counts(combined_df, group_cols)
    ).join(auc_df, group_cols)
