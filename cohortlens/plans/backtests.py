"""Jobs that backtest historical or replayed scores against actual student outcomes."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.models import calibration, hindsight
from cohortlens.models.saving import load_model
from cohortlens.operators import metrics
from cohortlens.operators.timelines import compute_lead_times
from cohortlens.plans import inputs
from cohortlens.runtime import materialize
from cohortlens.serving import with_risk
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's confusion counts and metrics in wide and long format, flagging the best model by F1."""
    store = Store(spark, output_dir)
    leaderboard = store.write_table(
        "leaderboard",
        metrics.leaderboard(inputs.load_latest_predictions(spark, data_dir)),
    )
    store.write_table("leaderboard_metrics", metrics.unpivot_metrics(leaderboard))
    return leaderboard


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, rounded for reporting."""
    return metrics.compute_rounded_roc_auc(
        inputs.load_latest_predictions(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at every candidate threshold, for tuning the tiers."""
    return metrics.sweep_thresholds(inputs.load_latest_predictions(spark, data_dir))


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error rates for orphans and first-generation learners with those for other students."""
    profiles = read_table(spark, data_dir, "student_profiles")
    return metrics.errors_by_segment(
        inputs.load_latest_predictions(spark, data_dir), profiles
    )


def tier_backtest(
    spark: SparkSession, data_dir: str, cuts: TierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate the risk tiers by computing the observed dropout rate per model and tier."""
    return metrics.outcomes_by_tier(
        inputs.load_latest_predictions(spark, data_dir), cuts
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a Platt scaling curve per model, then use it to recalibrate that model's historical scores."""
    predictions = calibration.with_margin(
        inputs.load_latest_predictions(spark, data_dir)
    )
    margins = materialize(
        predictions.select("model_name", "student_id", "dropped_out", "margin")
    )
    # Writing the curves first gives Spark the size statistics it needs to choose a broadcast join.
    curves = Store(spark, output_dir).write_table(
        "calibration_curves", calibration.fit_calibration_curves(margins)
    )
    return calibration.apply_calibration_curves(margins, curves)


def warning_lead_time(
    spark: SparkSession, data_dir: str, cuts: TierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report whether each student's first High or Critical score preceded their exit, and by how many days."""
    scores, records = (
        read_table(spark, data_dir, name)
        for name in ("risk_scores", "semester_records")
    )
    return compute_lead_times(scores, records, cuts)


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate a model as of the arrival of each semester's results, and measure the effect of look-ahead bias.

    Each semester has two rows covering the same students: ``on_arrival`` uses point-in-time features, and
    ``hindsight`` uses all their records. Enrolled students in the model's training data are excluded.
    """
    store = Store(spark, output_dir)
    model = load_model(inputs.resolve_model_store(store, data_dir, model_dir))
    profiles, records = (
        read_table(spark, data_dir, name)
        for name in ("student_profiles", "semester_records")
    )
    unseen_profiles = model.lineage.unseen(profiles) if model.lineage else profiles
    point_in_time_scores = with_risk(
        inputs.fill_missing_inputs(
            hindsight.build_point_in_time_features(unseen_profiles, records)
        ),
        model,
    )
    hindsight_scores = with_risk(
        inputs.load_enrolled_students(spark, data_dir).join(
            unseen_profiles, "student_id", "left_semi"
        ),
        model,
    )
    return store.write_table(
        "point_in_time_backtest",
        hindsight.evaluate_by_semester(point_in_time_scores, hindsight_scores),
    )
