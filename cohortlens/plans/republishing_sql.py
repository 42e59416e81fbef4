"""DuckDB reference queries for yearly retraining of the naive Bayes baseline."""

from cohortlens.plans.classifiers_sql import POSTERIORS
from cohortlens.plans.history_sql import BUILD_FEATURE_TABLE, ENROLLED_STUDENTS
from cohortlens.plans.inputs_sql import TIER, TRACK
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS
from cohortlens.plans.upkeep_sql import CANDIDATE_METRICS, TOP_FIVE_FEATURES

FINISHED_STUDENTS = f"""
SELECT * FROM (
    SELECT * FROM ({BUILD_FEATURE_TABLE})
    JOIN (SELECT student_id, year(min(recorded_at)) AS intake FROM semester_records GROUP BY ALL) USING (student_id)
) WHERE COLUMNS(*) IS NOT NULL
"""

ENROLLED_RISK = f"""
WITH students AS (
    SELECT *, list_has_any(top, ['fee_defaults_count', 'max_fee_delay']) AS fees_matter,
           list_has_any(top, ['extracurricular_rate', 'avg_library_visits']) AS engagement_matters
    FROM (SELECT *, ({TOP_FIVE_FEATURES}) AS top FROM ({ENROLLED_STUDENTS}))
)
SELECT student_id, dropout_probability, {TIER} AS risk_tier, {TRACK} AS counseling_track FROM ({POSTERIORS})
"""

# Requires ``finished`` and ``past_students`` in scope. Each run binds ``past_students`` to its model's training set.
PUBLISHED_RESULTS = f"""
SELECT risk.*, n_train, f1_score, top_factors,
       count(*) FILTER (risk_tier = 'High') OVER () AS high_count,
       count(*) FILTER (risk_tier = 'Critical') OVER () AS critical_count
FROM ({ENROLLED_RISK}) AS risk,
     (WITH students AS (SELECT *, student_id AS id FROM finished WHERE intake >= 2023) {CANDIDATE_METRICS})
"""

RETRAIN_AND_REPUBLISH = f"""
WITH finished AS ({FINISHED_STUDENTS}),
up_to_2021 AS (FROM past_students UNION ALL SELECT * EXCLUDE (intake) FROM finished WHERE intake <= 2021),
up_to_2022 AS (FROM past_students UNION ALL SELECT * EXCLUDE (intake) FROM finished WHERE intake <= 2022)
SELECT 1 AS run_no, * FROM ({PUBLISHED_RESULTS})
UNION ALL
SELECT unnest([2, 3]), * FROM (WITH past_students AS (FROM up_to_2021) {PUBLISHED_RESULTS})
UNION ALL
SELECT 4, * FROM (WITH past_students AS (FROM up_to_2022) {PUBLISHED_RESULTS})
"""

MODEL_LINEAGE = f"""
SELECT *, 3 AS model_generation, count(*) OVER () AS n_train FROM (
    SELECT 'past' AS origin, student_id, 1 AS generation, dropped_out FROM ({COMPLETE_STUDENTS})
    UNION ALL
    SELECT 'enrolled', student_id, if(intake = 2022, 3, 2), dropped_out FROM ({FINISHED_STUDENTS}) WHERE intake <= 2022
)
"""
