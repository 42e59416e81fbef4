"""DuckDB reference queries for the counseling jobs."""

from cohortlens.plans.history_sql import BUILD_SEMESTER_HISTORY
from cohortlens.plans.inputs_sql import (
    ASSESSED_STUDENTS,
    BRIEF_ACTIONS,
    DETAILED_ACTIONS,
    RECIPIENT,
    TRACK,
)

RISK_WITH_FAILURES = f"""
SELECT student_id, dropout_probability, risk_tier, counseling_track,
       age, branch, is_orphan, has_guardian, is_first_gen, income_category,
       avg_attendance, avg_ia_score, coalesce(defaults, 0) AS fee_defaults_count, semesters_completed,
       total_subjects_failed
FROM ({ASSESSED_STUDENTS}) LEFT JOIN (
    SELECT student_id,
           round_even(avg(round(attendance_pct * 10)), 0) / 10 AS avg_attendance,
           round_even(avg(round(avg_ia_score * 10)), 0) / 10 AS avg_ia_score,
           count(*) FILTER (fee_defaulted) AS defaults,
           max(semester) AS semesters_completed,
           sum(subjects_failed) AS total_subjects_failed
    FROM ({BUILD_SEMESTER_HISTORY}) GROUP BY student_id
) USING (student_id)
"""

PUBLISH_RISK_TABLE = (
    f"SELECT * EXCLUDE (total_subjects_failed) FROM ({RISK_WITH_FAILURES})"
)

RISK_WITH_ACTIONS = f"""
SELECT * EXCLUDE (total_subjects_failed), {DETAILED_ACTIONS} AS actions
FROM (SELECT *, 0 AS total_subjects_failed FROM ({PUBLISH_RISK_TABLE}))
"""

RESCORING_QUEUE = """
SELECT student_id,
       CASE WHEN count(probability) > 0 THEN 'newer_records'
            WHEN count(score_id) > 0 THEN 'scoring_failed' ELSE 'never_scored' END AS reason,
       max(recorded_at) AS last_recorded_at, max(scored_at) FILTER (probability IS NOT NULL) AS last_scored_at
FROM student_profiles JOIN semester_records USING (student_id) LEFT JOIN risk_scores USING (student_id)
GROUP BY student_id HAVING (last_scored_at >= last_recorded_at) IS NOT TRUE
"""

ROUTE_BY_IMPORTANCE = f"""
SELECT student_id, ranking, risk_tier, {TRACK} AS counseling_track
FROM (SELECT * REPLACE (ranking = 1 AS fees_matter, ranking = 2 AS engagement_matters)
      FROM (SELECT *, unnest([1, 2]) AS ranking FROM ({ASSESSED_STUDENTS})))
"""

ROUTE_BY_ROW = f"""
SELECT student_id, risk_tier, fee_defaults_count, {TRACK} AS counseling_track
FROM (SELECT *, dropout_probability AS probability, fee_defaults_count > 0 AS fees_matter, true AS engagement_matters
      FROM ({PUBLISH_RISK_TABLE}))
"""

ROUTING_POLICY_COMPARISON = f"""
SELECT a.risk_tier, a.counseling_track AS track_by_importance, b.counseling_track AS track_by_row,
       count(*) AS n_students, a.counseling_track = b.counseling_track AS agree
FROM ({ASSESSED_STUDENTS}) a JOIN ({ROUTE_BY_ROW}) b USING (student_id) GROUP BY ALL
"""

ACTIONS_DETAILED = f"""
SELECT student_id, generate_subscripts(codes, 1)::INT AS position, counseling_track, unnest(codes) AS action
FROM (SELECT *, string_split({DETAILED_ACTIONS}, ',') AS codes FROM ({RISK_WITH_FAILURES}))
"""

ACTIONS_BRIEF = f"""
SELECT student_id, generate_subscripts(codes, 1)::INT AS position, counseling_track, unnest(codes) AS action
FROM (SELECT *, string_split({BRIEF_ACTIONS}, ',') AS codes FROM ({ASSESSED_STUDENTS}))
"""

ALERT_FEED = f"""
SELECT * EXCLUDE (actions), if(risk_tier = 'High', 2, 3) AS tier_level,
       row_number() OVER (ORDER BY dropout_probability DESC, student_id) AS alert_rank,
       count(*) OVER () AS total_alerts, actions
FROM ({RISK_WITH_ACTIONS}) WHERE dropout_probability >= 0.5
"""

RECIPIENT_WORKLISTS = f"""
SELECT student_id, dropout_probability, risk_tier, counseling_track, {RECIPIENT} AS recipient,
       row_number() OVER (PARTITION BY counseling_track ORDER BY dropout_probability DESC, student_id)
           AS queue_position,
       count(*) OVER (PARTITION BY counseling_track) AS queue_length
FROM ({ASSESSED_STUDENTS})
"""
