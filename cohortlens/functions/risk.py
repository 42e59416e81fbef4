"""Risk tiers and an additive, rule-based risk scorecard."""

from dataclasses import dataclass

from cohortlens.functions.numeric import clamp
from cohortlens.functions.sql import literal, lookup

TIERS = ("Low", "Medium", "High", "Critical")
ALERT_TIERS = ("High", "Critical")


@dataclass(frozen=True)
class TierThresholds:
    """Inclusive lower probability bounds for the tiers above Low."""

    medium: float = 0.25
    high: float = 0.50
    critical: float = 0.75

    def __post_init__(self) -> None:
        if not 0 <= self.medium <= self.high <= self.critical <= 1:
            raise ValueError(f"Tier cuts must rise from 0 to 1, got {self}.")


DEFAULT_THRESHOLDS = TierThresholds()

# Scorecard weights (1 point = 0.01). A score is the base plus the points for each matching condition.
BASE_POINTS = 8
PROFILE_POINTS = {
    "is_orphan": 25,
    "NOT has_guardian": 15,
    "is_first_gen": 10,
    "income_category = 'BPL'": 12,
    "income_category = 'LIG'": 6,
    "on_scholarship": -5,
    "prev_academic_score < 50": 15,
    "prev_academic_score >= 50 AND prev_academic_score < 60": 8,
    "age >= 21": 7,
}
PROFILE_POINT_RANGE = (2, 85)

# Per-semester warning signs as (name, condition, points added to the profile score).
WARNING_SIGNS = (
    ("low_attendance", "attendance_pct < 50", 20),
    ("low_marks", "avg_ia_score < 15", 15),
    ("fee_default", "fee_defaulted", 15),
    ("high_backlog", "cumulative_backlog >= 4", 10),
)
PERIOD_POINT_RANGE = (0, 95)


def risk_tier(probability: str, thresholds: TierThresholds = DEFAULT_THRESHOLDS) -> str:
    """Map a probability to a risk tier. A value on a threshold gets the higher tier; null and NaN return null."""
    return f"""CASE WHEN {probability} < {literal(thresholds.medium)} THEN 'Low'
                    WHEN {probability} < {literal(thresholds.high)} THEN 'Medium'
                    WHEN {probability} < {literal(thresholds.critical)} THEN 'High'
                    WHEN nanvl({probability}, NULL) IS NOT NULL THEN 'Critical' END"""


def tier_level(tier: str = "risk_tier") -> str:
    """Map a tier to its ordinal, from 0 (Low) to 3 (Critical)."""
    return lookup(tier, {name: level for level, name in enumerate(TIERS)})


def profile_points() -> str:
    """Compute the unclamped score for a profile row. Conditions that evaluate to null add no points."""
    points_sum = " + ".join(
        f"IF({condition}, {points}, 0)" for condition, points in PROFILE_POINTS.items()
    )
    return f"({BASE_POINTS} + {points_sum})"


def base_points(raw_points: str) -> str:
    """Clamp a profile score to ``PROFILE_POINT_RANGE``."""
    return clamp(raw_points, *PROFILE_POINT_RANGE)


def period_points(base: str) -> str:
    """Add a history row's warning sign points to ``base`` and clamp the total to ``PERIOD_POINT_RANGE``."""
    points_sum = " + ".join(
        f"IF({condition}, {points}, 0)" for _, condition, points in WARNING_SIGNS
    )
    return clamp(f"{base} + {points_sum}", *PERIOD_POINT_RANGE)
