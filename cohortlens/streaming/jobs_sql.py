"""DuckDB reference queries for the final output tables of the streaming jobs."""

from cohortlens.plans.history_sql import STUDENT_AGGREGATES
from cohortlens.plans.inputs_sql import (
    ASSESSED_SCORES,
    ASSESSED_STUDENTS,
    RECIPIENT,
    TIER,
)

STREAM_STUDENT_FEATURES = f"""
SELECT student_id, n_semesters, avg_attendance, min_attendance, latest_attendance,
       total_subjects_failed, fee_defaults_count, semesters_completed
FROM ({STUDENT_AGGREGATES})
JOIN (SELECT student_id, count(DISTINCT semester) AS n_semesters FROM semester_records GROUP BY ALL) USING (student_id)
"""

STREAM_CURRENT_RISK = f"""
SELECT student_id, dropout_probability, risk_tier, counseling_track, score_id, model_name FROM ({ASSESSED_STUDENTS})
"""

STREAM_ALERTS = f"""
SELECT score_id, student_id, dropout_probability, risk_tier, counseling_track, {RECIPIENT} AS recipient
FROM ({ASSESSED_SCORES}) WHERE probability >= 0.5
"""

STREAM_DAILY_TIER_COUNTS = f"""
SELECT scored_at::DATE AS score_date, {TIER} AS risk_tier, count(*) AS n_scores, avg(probability) AS mean_probability
FROM (SELECT DISTINCT * FROM risk_scores WHERE probability IS NOT NULL) GROUP BY ALL
"""
