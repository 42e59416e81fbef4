"""Rule-based risk scoring for cohorts that have no trained model yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cohortlens.functions import risk
from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.functions.routing import track_by_feature_values
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.ranking import get_top_rows


def with_base_risk(profiles: DataFrame) -> DataFrame:
    """Add the scorecard's ``raw_points``, the clamped ``base_points`` and the ``base_risk`` probability."""
    scored = with_columns(profiles, raw_points=risk.profile_points())
    clamped_points = risk.base_points("raw_points")
    return with_columns(
        scored, base_points=clamped_points, base_risk=f"{clamped_points} / 100"
    )


def with_period_risk(
    history: DataFrame,
    profiles: DataFrame,
    thresholds: TierThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Inner-join history to profiles and add the four warning flags, ``period_risk`` and ``risk_tier``."""
    warning_flags = {
        name: f"coalesce({condition}, false)"
        for name, condition, _ in risk.WARNING_SIGNS
    }
    periods = with_columns(
        history.join(with_base_risk(profiles), "student_id"),
        **warning_flags,
        period_risk=f"{risk.period_points('base_points')} / 100",
    )
    return with_columns(periods, risk_tier=risk.risk_tier("period_risk", thresholds))


def build_watchlist(
    semesters: DataFrame,
    profiles: DataFrame,
    size: int = 10,
    thresholds: TierThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the top ``size`` students by latest-semester risk, with tracks assigned from their feature values."""
    latest = aggregate_by(
        semesters,
        ["student_id"],
        semester="max(semester)",
        attendance_pct="max_by(attendance_pct, semester)",
        avg_ia_score="max_by(avg_ia_score, semester)",
        fee_defaulted="max_by(fee_defaulted, semester)",
        cumulative_backlog="sum(subjects_failed)",
        fee_defaults_count="count_if(fee_defaulted)",
    )
    routed = with_period_risk(latest, profiles, thresholds).selectExpr(
        "student_id",
        "semester",
        "period_risk AS risk",
        "risk_tier",
        f"{track_by_feature_values()} AS counseling_track",
    )
    return get_top_rows(routed, [desc("risk"), "student_id"], size)
