"""Rules for routing students to counseling tracks and the roles responsible for them.

The rules read ``risk_tier`` and the profile columns. Conditions that evaluate to null are treated as false.
"""

from collections.abc import Collection

from cohortlens.functions.risk import ALERT_TIERS
from cohortlens.functions.sql import literal_list, literal, lookup

TRACKS = ("Monitoring", "Academic", "Career Guidance", "Welfare")

# The role that is responsible for each track.
RECIPIENTS = {
    "Monitoring": "standard_review",
    "Academic": "subject_mentors",
    "Career Guidance": "career_advisor",
    "Welfare": "welfare_officer",
}

# Model features that indicate financial hardship and disengagement, respectively.
FEE_FACTORS = ("fee_defaults_count", "max_fee_delay")
ENGAGEMENT_FACTORS = ("extracurricular_rate", "avg_library_visits")

# Top factors used for issued scores when the caller does not pass model-specific ones.
DEFAULT_TOP_FACTORS = ("max_fee_delay", "avg_library_visits")


def _track_expr(money_trouble: str, disengaged: str) -> str:
    needs_welfare = f"is_orphan OR NOT has_guardian OR (income_category = 'BPL' AND {money_trouble})"
    return f"""CASE WHEN risk_tier = 'Low' THEN 'Monitoring'
                    WHEN risk_tier IN ({literal_list(ALERT_TIERS)}) AND ({needs_welfare}) THEN 'Welfare'
                    WHEN risk_tier IS NULL THEN NULL
                    WHEN age >= 20 AND {disengaged} THEN 'Career Guidance'
                    ELSE 'Academic' END"""


def track_by_importance(top_factors: Collection[str] = DEFAULT_TOP_FACTORS) -> str:
    """Assign a track using cohort-level feature importance.

    The BPL income rule for Welfare applies only if ``top_factors`` includes a fee feature. The age
    rule for Career Guidance applies only if it includes an engagement feature.
    """
    return _track_expr(
        money_trouble=literal(not set(FEE_FACTORS).isdisjoint(top_factors)),
        disengaged=literal(not set(ENGAGEMENT_FACTORS).isdisjoint(top_factors)),
    )


def track_by_student_factors(factors: str) -> str:
    """Assign a track like :func:`track_by_importance`, using an array column of per-student top factors."""
    return _track_expr(
        money_trouble=f"arrays_overlap({factors}, array({literal_list(FEE_FACTORS)}))",
        disengaged=f"arrays_overlap({factors}, array({literal_list(ENGAGEMENT_FACTORS)}))",
    )


def track_by_feature_values() -> str:
    """Assign a track without a model. The BPL income rule for Welfare requires at least one fee default."""
    return _track_expr(money_trouble="fee_defaults_count > 0", disengaged="true")


def recipient(track: str = "counseling_track") -> str:
    return lookup(track, RECIPIENTS)


def vulnerability_segment() -> str:
    """Classify a student into one of four mutually exclusive vulnerability segments."""
    return """CASE WHEN is_orphan AND is_first_gen THEN 'Orphan + First-Gen'
                   WHEN is_orphan THEN 'Orphan'
                   WHEN is_first_gen THEN 'First-Gen'
                   ELSE 'Standard' END"""
