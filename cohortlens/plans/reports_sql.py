"""DuckDB reference queries for the report jobs."""

from cohortlens.plans.counseling_sql import ACTIONS_DETAILED, PUBLISH_RISK_TABLE
from cohortlens.plans.inputs_sql import (
    ASSESSED_STUDENTS,
    IN_MAIN_BRANCHES,
    SEGMENT,
    TIER,
)

RISK_SUMMARY = f"""
SELECT count(*) AS total_students,
       round_even(avg(round(probability * 10000)), 0) / 10000 AS avg_dropout_prob,
       count(*) FILTER (risk_tier = 'Low') AS low_count,
       count(*) FILTER (risk_tier = 'Medium') AS medium_count,
       count(*) FILTER (risk_tier = 'High') AS high_count,
       count(*) FILTER (risk_tier = 'Critical') AS critical_count,
       count(*) FILTER (counseling_track = 'Monitoring') AS monitoring_count,
       count(*) FILTER (counseling_track = 'Academic') AS academic_count,
       count(*) FILTER (counseling_track = 'Career Guidance') AS career_count,
       count(*) FILTER (counseling_track = 'Welfare') AS welfare_count
FROM ({ASSESSED_STUDENTS})
"""

TIER_DISTRIBUTION = f"""
SELECT risk_tier, position, count(student_id) AS n_students
FROM (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4)) tiers(risk_tier, position)
LEFT JOIN (FROM ({ASSESSED_STUDENTS}) WHERE counseling_track <> 'Monitoring' AND {IN_MAIN_BRANCHES}) USING (risk_tier)
GROUP BY ALL
"""

TRACK_DISTRIBUTION = f"""
SELECT counseling_track, count(*) AS n_students, count(*) / sum(count(*)) OVER () AS share
FROM ({ASSESSED_STUDENTS}) WHERE {IN_MAIN_BRANCHES} GROUP BY counseling_track
"""

VULNERABILITY_MATRIX = f"""
SELECT {SEGMENT} AS segment,
       count(*) FILTER (risk_tier = 'Critical') AS critical_count, count(*) FILTER (risk_tier = 'High') AS high_count,
       count(*) FILTER (risk_tier = 'Medium') AS medium_count, count(*) FILTER (risk_tier = 'Low') AS low_count
FROM ({ASSESSED_STUDENTS}) GROUP BY ALL
"""

ATTENDANCE_RISK_POINTS = f"""
SELECT student_id, avg_attendance, dropout_probability, risk_tier, branch
FROM ({PUBLISH_RISK_TABLE}) WHERE avg_attendance IS NOT NULL
"""

BRANCH_CHOICES = f"""
SELECT branch, (row_number() OVER (ORDER BY branch) - 1)::INT AS position, count(*) AS n_students
FROM ({ASSESSED_STUDENTS}) WHERE branch IS NOT NULL GROUP BY branch
"""

ACTION_WORKLOAD = f"""
SELECT branch, counseling_track, action, count(*) AS n_students,
       count(*) FILTER (risk_tier = 'Critical') AS n_critical, sum(probability) AS expected_dropouts
FROM ({ACTIONS_DETAILED}) JOIN ({ASSESSED_STUDENTS}) USING (student_id, counseling_track) GROUP BY ALL
"""

TIER_TRANSITIONS = f"""
WITH scorings AS (
    SELECT student_id, scored_at, arg_max(probability, score_id) AS probability
    FROM risk_scores WHERE probability IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT student_id, lag({TIER}) OVER (PARTITION BY student_id ORDER BY scored_at) AS from_tier, {TIER} AS to_tier
    FROM scorings
)
SELECT from_tier, to_tier, count(*) AS n_moves, count(DISTINCT student_id) AS n_students,
       count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS share
FROM moves WHERE from_tier IS NOT NULL GROUP BY from_tier, to_tier
"""
