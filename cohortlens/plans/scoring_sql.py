"""DuckDB reference queries for the scoring jobs on typed input, using the naive Bayes baseline."""

from cohortlens.models.encoding import FEATURES
from cohortlens.plans.classifiers_sql import POSTERIORS
from cohortlens.plans.explanations_sql import GLOBAL_IMPORTANCE
from cohortlens.plans.history_sql import ENROLLED_STUDENTS
from cohortlens.plans.inputs_sql import BRIEF_ACTIONS, TIER, TRACK
from cohortlens.plans.intake_sql import EXPANDED_FORMS
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS, FEATURE_VECTOR

SCORE_COHORT = f"""
WITH ranking AS (SELECT list(feature ORDER BY importance_rank) FROM ({GLOBAL_IMPORTANCE}) WHERE in_top_five),
students AS (
    SELECT *, student_id AS id, map({list(FEATURES)}, {FEATURE_VECTOR}) AS own,
           list_has_any(top, ['fee_defaults_count', 'max_fee_delay']) AS fees_matter,
           list_has_any(top, ['extracurricular_rate', 'avg_library_visits']) AS engagement_matters
    FROM (SELECT *, (FROM ranking) AS top FROM ({COMPLETE_STUDENTS}))
)
SELECT student_id, dropout_probability, {TIER} AS risk_tier, {TRACK} AS counseling_track,
       age, branch, is_orphan, has_guardian, is_first_gen, income_category,
       round_even(avg_attendance * 10, 0) / 10 AS avg_attendance, round_even(avg_ia_score * 10, 0) / 10 AS avg_ia_score,
       fee_defaults_count, semesters_completed,
       top[1] AS factor_1, own[top[1]] AS value_1, top[2] AS factor_2, own[top[2]] AS value_2,
       top[3] AS factor_3, own[top[3]] AS value_3
FROM ({POSTERIORS})
"""

SCORE_NEW_COHORT = f"""
WITH students AS ({ENROLLED_STUDENTS})
SELECT student_id, n_defaulted, dropout_probability, {TIER} AS risk_tier FROM ({POSTERIORS})
"""

SCORE_FORMS = f"""
WITH students AS (
    SELECT *, form_id AS id, fee_defaults_count > 0 AS fees_matter, true AS engagement_matters FROM ({EXPANDED_FORMS})
)
SELECT form_id, dropout_probability, {TIER} AS risk_tier, {TRACK} AS counseling_track, {BRIEF_ACTIONS} AS actions
FROM ({POSTERIORS})
"""
