"""Jobs that score risk with the rule-based scorecard instead of a trained model."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.risk import DEFAULT_THRESHOLDS, WARNING_SIGNS, TierThresholds
from cohortlens.operators import scorecard
from cohortlens.operators.history import build_semester_history
from cohortlens.plans import inputs
from cohortlens.sources.tables import read_table


def base_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's risk at admission from profile data only."""
    scored = scorecard.with_base_risk(read_table(spark, data_dir, "student_profiles"))
    return scored.select("student_id", "raw_points", "base_risk")


def period_risk(
    spark: SparkSession, data_dir: str, cuts: TierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each student's per-semester risk from the base score and four warning flags."""
    history = build_semester_history(inputs.semesters(spark, data_dir))
    periods = scorecard.with_period_risk(
        history, read_table(spark, data_dir, "student_profiles"), cuts
    )
    warning_columns = (name for name, _, _ in WARNING_SIGNS)
    return periods.select(
        "student_id",
        "semester",
        "base_risk",
        *warning_columns,
        "period_risk",
        "risk_tier"
    )


def scorecard_watchlist(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    cuts: TierThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the top ``size`` students by latest-semester risk, with their counseling tracks."""
    profiles = read_table(spark, data_dir, "student_profiles")
    return scorecard.build_watchlist(
        inputs.semesters(spark, data_dir), profiles, size, cuts
    )
