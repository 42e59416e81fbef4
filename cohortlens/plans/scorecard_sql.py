"""DuckDB reference queries for the scorecard jobs."""

from cohortlens.plans.history_sql import BUILD_SEMESTER_HISTORY
from cohortlens.plans.inputs_sql import TIER, TRACK

BASE_RISK = """
SELECT student_id,
       8 + if(is_orphan, 25, 0) + if(NOT has_guardian, 15, 0) + if(is_first_gen, 10, 0)
         + CASE income_category WHEN 'BPL' THEN 12 WHEN 'LIG' THEN 6 ELSE 0 END - if(on_scholarship, 5, 0)
         + CASE WHEN prev_academic_score < 50 THEN 15 WHEN prev_academic_score < 60 THEN 8 ELSE 0 END
         + if(age >= 21, 7, 0) AS raw_points,
       least(85, greatest(2, raw_points)) / 100 AS base_risk
FROM student_profiles
"""

PERIOD_RISK = f"""
WITH periods AS (
    SELECT student_id, semester, base_risk,
           (attendance_pct < 50) IS TRUE AS low_attendance, (avg_ia_score < 15) IS TRUE AS low_marks,
           fee_defaulted IS TRUE AS fee_default, cumulative_backlog >= 4 AS high_backlog,
           least(95, round(base_risk * 100) + 20 * low_attendance::INT + 15 * low_marks::INT
                     + 15 * fee_default::INT + 10 * high_backlog::INT) / 100 AS probability
    FROM ({BUILD_SEMESTER_HISTORY}) JOIN ({BASE_RISK}) USING (student_id)
)
SELECT * EXCLUDE (probability), probability AS period_risk, {TIER} AS risk_tier FROM periods
"""

SCORECARD_WATCHLIST = f"""
WITH latest AS (
    SELECT *, period_risk AS probability, true AS engagement_matters,
           bool_or(fee_default) OVER (PARTITION BY student_id) AS fees_matter
    FROM ({PERIOD_RISK}) JOIN student_profiles USING (student_id)
    QUALIFY semester = max(semester) OVER (PARTITION BY student_id)
)
SELECT (row_number() OVER (ORDER BY period_risk DESC, student_id))::INT AS position,
       student_id, semester, period_risk AS risk, risk_tier, {TRACK} AS counseling_track
FROM latest QUALIFY position <= 10
"""
