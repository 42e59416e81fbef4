"""DuckDB reference queries for comparing the naive Bayes baseline with its successor and rolling back to the baseline."""

from cohortlens.plans.backtests_sql import CONFUSION_COUNTS, CONFUSION_METRICS
from cohortlens.plans.classifiers_sql import POSTERIORS
from cohortlens.plans.inputs_sql import RECIPIENT
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS
from cohortlens.plans.republishing_sql import ENROLLED_RISK, FINISHED_STUDENTS

COHORTS = f"""
finished AS ({FINISHED_STUDENTS}),
enlarged AS (FROM past_students UNION ALL SELECT * EXCLUDE (intake) FROM finished WHERE intake <= 2022)
"""

# Requires ``students`` and ``past_students`` in scope. Each deployment binds ``past_students`` to its training set.
TERM_METRICS = f"""
SELECT (SELECT count(*) FROM ({COMPLETE_STUDENTS})) AS n_train, {CONFUSION_COUNTS},
       count(*) FILTER (probability >= 0.5) AS n_alerted,
       count(*) FILTER (probability >= 0.5 AND dropped_out) AS n_leavers_alerted, {CONFUSION_METRICS}
FROM ({POSTERIORS})
"""

MODEL_HISTORY = f"""
WITH {COHORTS}, students AS (SELECT *, student_id AS id FROM finished WHERE intake >= 2023)
SELECT 1 AS term, 'Naive Bayes' AS model_name, 1 AS generation, *, false AS in_service FROM ({TERM_METRICS})
UNION ALL
SELECT 2, 'Naive Bayes', 2, *, true FROM (WITH past_students AS (FROM enlarged) {TERM_METRICS})
"""

ROLL_BACK_MODEL = f"""
WITH {COHORTS},
withdrawn(student_id, previous_probability, previous_tier, previous_track) AS (
    WITH past_students AS (FROM enlarged) FROM ({ENROLLED_RISK})
)
SELECT *,
       CASE sign(list_position(['Low', 'Medium', 'High', 'Critical'], risk_tier)
                 - list_position(['Low', 'Medium', 'High', 'Critical'], previous_tier))
            WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'same' END AS change,
       if(change = 'raised' AND risk_tier IN ('High', 'Critical'), {RECIPIENT}, NULL) AS alert_to,
       (SELECT count(*) FROM ({COMPLETE_STUDENTS})) AS n_train
FROM ({ENROLLED_RISK}) JOIN withdrawn USING (student_id)
"""
