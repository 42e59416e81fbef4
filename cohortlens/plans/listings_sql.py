"""DuckDB reference queries for the listing jobs."""

from cohortlens.plans.counseling_sql import PUBLISH_RISK_TABLE, RISK_WITH_ACTIONS
from cohortlens.plans.history_sql import BUILD_SEMESTER_HISTORY
from cohortlens.plans.inputs_sql import (
    ASSESSED_STUDENTS,
    DETAILED_ACTIONS,
    IN_MAIN_BRANCHES,
)
from cohortlens.plans.scoring_sql import SCORE_COHORT

LIST_STUDENTS = f"""
WITH risk AS (SELECT student_id, dropout_probability, risk_tier, counseling_track FROM ({ASSESSED_STUDENTS})),
matches AS (
    SELECT *, row_number() OVER (PARTITION BY listing ORDER BY student_id) AS position FROM (
        SELECT 1 AS listing, * FROM risk
        UNION ALL SELECT 2, * FROM risk WHERE risk_tier = 'High' AND counseling_track = 'Academic'
                                          AND regexp_matches(student_id, 'stu.*[1-5]$', 'i')
        UNION ALL SELECT 3, * FROM risk WHERE risk_tier = 'Critical')
),
pages(listing, skipped, size) AS (VALUES (1, 0, 50), (2, 5, 500), (3, 1000000000, 50))
SELECT pages.listing, coalesce(position, 0) AS position,
       (SELECT count(*) FROM matches counted WHERE counted.listing = pages.listing) AS total,
       student_id, dropout_probability, risk_tier, counseling_track
FROM pages LEFT JOIN matches ON matches.listing = pages.listing AND position - skipped BETWEEN 1 AND size
"""

STUDENT_DETAIL = f"""
SELECT * EXCLUDE (actions), actions IS NOT NULL AS found, actions
FROM (SELECT DISTINCT student_id FROM scoring_requests WHERE student_id IS NOT NULL)
LEFT JOIN ({RISK_WITH_ACTIONS}) USING (student_id)
"""

STUDENT_EXPLORER = f"""
SELECT student_id, risk_tier, counseling_track, dropout_probability, branch, age, is_orphan, is_first_gen,
       avg_attendance, avg_ia_score, fee_defaults_count,
       row_number() OVER (ORDER BY dropout_probability DESC, student_id) AS position, count(*) OVER () AS n_matches
FROM ({PUBLISH_RISK_TABLE}) WHERE counseling_track <> 'Career Guidance' AND {IN_MAIN_BRANCHES}
"""

STUDENT_DRILLDOWN = f"""
SELECT student_id, (count(semester) OVER (PARTITION BY student_id ORDER BY semester))::INT AS point_no,
       dropout_probability, risk_tier, age, branch, income_category,
       ['No', 'Yes'][is_orphan::INT + 1] AS orphan,
       ['No', 'Yes'][has_guardian::INT + 1] AS guardian,
       ['No', 'Yes'][is_first_gen::INT + 1] AS first_gen,
       semester, attendance_pct, avg_ia_score
FROM ({ASSESSED_STUDENTS}) LEFT JOIN ({BUILD_SEMESTER_HISTORY}) USING (student_id)
"""

PRIORITY_ALERTS = f"""
SELECT (row_number() OVER (ORDER BY dropout_probability DESC, student_id))::INT AS position,
       student_id, dropout_probability, risk_tier, counseling_track, branch,
       concat_ws(' | ', if(is_orphan, 'Orphan', NULL), if(is_first_gen, 'First-Gen', NULL),
                 if(NOT has_guardian, 'No Guardian', NULL)) AS tags,
       replace(lower(counseling_track), ' ', '-') AS track_slug,
       round(probability::DECIMAL(9, 4) * 100, 1) || '%' AS probability_text
FROM ({ASSESSED_STUDENTS}) WHERE probability >= 0.5 AND {IN_MAIN_BRANCHES} QUALIFY position <= 10
"""

SERVE_SCORED_COHORT = f"""
WITH risk AS (
    SELECT * EXCLUDE (total_subjects_failed), {DETAILED_ACTIONS} AS actions
    FROM (SELECT *, 0 AS total_subjects_failed FROM ({SCORE_COHORT}))
), asked AS (
    SELECT 'listing' AS answer, student_id, row_number() OVER (ORDER BY student_id) AS position,
           count(*) OVER () AS total
    FROM risk WHERE risk_tier = 'Critical' AND counseling_track = 'Welfare' QUALIFY position <= 50
    UNION ALL
    SELECT 'alerts', student_id, row_number() OVER (ORDER BY dropout_probability DESC, student_id), count(*) OVER ()
    FROM risk WHERE risk_tier IN ('High', 'Critical')
    UNION ALL
    SELECT 'detail', student_id, NULL, NULL FROM past_students
)
SELECT asked.*, risk.student_id IS NOT NULL AS found, risk.* EXCLUDE (student_id, actions),
       if(answer = 'listing', NULL, actions) AS actions
FROM asked LEFT JOIN risk ON risk.student_id = asked.student_id
"""

PREPARE_DRILLDOWN = STUDENT_DRILLDOWN
