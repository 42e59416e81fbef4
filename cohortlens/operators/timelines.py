"""Retention curves and alert lead times. Superseded records are included because they were current at the time."""

from pyspark.sql import DataFrame

from cohortlens.functions.numeric import clamp
from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.functions.routing import vulnerability_segment
from cohortlens.functions.sql import literal
from cohortlens.operators.assessment import SCORE_RECENCY
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.history import PROGRAMME_SEMESTERS, SEMESTER_KEY
from cohortlens.operators.latest import first_per_key


def get_intake_years(records: DataFrame) -> DataFrame:
    """Return each student's ``intake_year`` (the year of their earliest record) and ``last_semester``."""
    return aggregate_by(
        records,
        ["student_id"],
        intake_year="year(min(recorded_at))",
        last_semester="max(semester)",
    )


def compute_retention_curves(
    profiles: DataFrame, records: DataFrame, horizon: int = PROGRAMME_SEMESTERS
) -> DataFrame:
    """Count students who reached each semester and who dropped out after it, by intake year and vulnerability segment."""
    students = with_columns(
        get_intake_years(records).join(profiles, "student_id"),
        segment=vulnerability_segment(),
        last_semester=clamp("last_semester", 1, horizon),
    )
    semester_structs = ", ".join(
        f"""named_struct('semester', {semester}, 'n_reached', count_if(last_semester >= {semester}),
                         'n_left', count_if(last_semester = {semester} AND {semester} < {horizon}))"""
        for semester in range(1, horizon + 1)
    )
    cohort_counts = aggregate_by(
        students,
        ["intake_year", "segment"],
        n_students="count(*)",
        steps=f"array({semester_structs})",
    )
    return cohort_counts.selectExpr("*", "inline_outer(steps)").selectExpr(
        "intake_year",
        "segment",
        "semester",
        "n_students",
        "n_reached",
        "n_left",
        "try_divide(n_left, n_reached) AS leave_rate",
        "(n_reached - n_left) / n_students AS retention_rate",
    )


def compute_lead_times(
    scores: DataFrame,
    records: DataFrame,
    thresholds: TierThresholds = DEFAULT_THRESHOLDS,
    horizon: int = PROGRAMME_SEMESTERS,
) -> DataFrame:
    """Compute the lead time from each student's first High or Critical score to their last semester's first record."""
    first_alerts = first_per_key(
        scores.filter(f"probability >= {literal(thresholds.high)}"),
        ["student_id"],
        SCORE_RECENCY,
    )
    semesters = aggregate_by(records, SEMESTER_KEY, recorded_at="min(recorded_at)")
    students = aggregate_by(
        semesters.join(first_alerts, "student_id", "left"),
        ["student_id", *SCORE_RECENCY],
        last_semester="max(semester)",
        dropped_out=f"max(semester) < {horizon}",
        ended_at="max_by(recorded_at, semester)",
        alert_semester="max(semester) FILTER (WHERE recorded_at <= scored_at)",
    )
    return students.selectExpr(
        "student_id",
        "last_semester",
        "dropped_out",
        "score_id",
        "alert_semester",
        "datediff(date(ended_at), date(scored_at)) AS lead_days",
        """CASE WHEN NOT dropped_out THEN IF(score_id IS NULL, 'quiet', 'false_alarm')
                WHEN score_id IS NULL THEN 'missed'
                WHEN scored_at < ended_at THEN 'early' ELSE 'late' END AS verdict""",
    )
