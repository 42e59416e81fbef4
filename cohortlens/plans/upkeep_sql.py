"""DuckDB reference queries for the model maintenance jobs, using the naive Bayes baseline."""

from cohortlens.plans.classifiers_sql import POSTERIORS
from cohortlens.plans.explanations_sql import GLOBAL_IMPORTANCE
from cohortlens.plans.history_sql import BUILD_FEATURE_TABLE, ENROLLED_STUDENTS
from cohortlens.plans.inputs_sql import TIER, TRACK
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS

TOP_FIVE_FEATURES = f"SELECT list(feature ORDER BY importance_rank) FROM ({GLOBAL_IMPORTANCE}) WHERE in_top_five"

RETUNE_TIER_CUTS = f"""
WITH cuts AS (
    WITH students AS (SELECT *, student_id AS id FROM ({COMPLETE_STUDENTS}) WHERE dropped_out)
    SELECT max(cut) FILTER (10 * n_caught >= 8 * n) AS medium_cut, max(cut) FILTER (10 * n_caught >= 6 * n) AS high_cut,
           max(cut) FILTER (10 * n_caught >= 4 * n) AS critical_cut
    FROM (SELECT step / 10000 AS cut, count(*) FILTER (probability >= step / 10000) AS n_caught, count(*) AS n
          FROM ({POSTERIORS}), range(10000) AS steps(step) GROUP BY step)
),
students AS (
    SELECT *, list_has_any(top, ['fee_defaults_count', 'max_fee_delay']) AS fees_matter,
           list_has_any(top, ['extracurricular_rate', 'avg_library_visits']) AS engagement_matters
    FROM (SELECT *, ({TOP_FIVE_FEATURES}) AS top FROM ({ENROLLED_STUDENTS}))
)
SELECT student_id, dropout_probability, medium_cut, high_cut, critical_cut,
       CASE WHEN probability >= critical_cut THEN 'Critical' WHEN probability >= high_cut THEN 'High'
            WHEN probability >= medium_cut THEN 'Medium' ELSE 'Low' END AS risk_tier,
       {TRACK.replace("0.25", "medium_cut").replace("0.5", "high_cut")} AS counseling_track,
       {TIER} AS default_tier, {TRACK} AS default_track
FROM ({POSTERIORS}), cuts
"""

RECENT_STUDENTS = f"""
SELECT * FROM ({BUILD_FEATURE_TABLE})
JOIN (SELECT student_id, min(recorded_at) >= '2023-01-01' AS is_test FROM semester_records GROUP BY ALL)
USING (student_id)
"""

# Reads ``past_students``, which each candidate model defines as its training set.
CANDIDATE_METRICS = f"""
SELECT (SELECT count(*) FROM ({COMPLETE_STUDENTS})) AS n_train, count(*) AS n_test,
       count(*) FILTER (probability > 0.5 AND dropped_out) AS tp,
       count(*) FILTER (probability > 0.5 AND NOT dropped_out) AS fp,
       count(*) FILTER (probability <= 0.5 AND dropped_out) AS fn,
       count(*) FILTER (probability <= 0.5 AND NOT dropped_out) AS tn,
       round_even(10000 * tp / greatest(tp + fp, 1), 0) / 10000 AS "precision",
       round_even(10000 * tp / greatest(tp + fn, 1), 0) / 10000 AS recall,
       round_even(20000 * tp / greatest(2 * tp + fp + fn, 1), 0) / 10000 AS f1_score,
       array_to_string(({TOP_FIVE_FEATURES}), ',') AS top_factors
FROM ({POSTERIORS})
"""

RETRAIN_AND_PROMOTE = f"""
WITH recent AS (SELECT * FROM ({RECENT_STUDENTS}) WHERE COLUMNS(*) IS NOT NULL),
students AS (SELECT *, student_id AS id FROM recent WHERE is_test),
enlarged AS (FROM past_students UNION ALL SELECT * EXCLUDE (is_test) FROM recent WHERE NOT is_test),
candidates AS (
    SELECT 'incumbent' AS candidate, * FROM ({CANDIDATE_METRICS})
    UNION ALL
    SELECT 'challenger', * FROM (WITH past_students AS (FROM enlarged) {CANDIDATE_METRICS})
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, candidate DESC) = 1 AS in_service FROM candidates
"""
