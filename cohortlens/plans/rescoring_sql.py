"""DuckDB reference query for rescoring with the naive Bayes baseline. Scores all students before and after the batch."""

from cohortlens.plans.inputs_sql import RECIPIENT
from cohortlens.plans.republishing_sql import ENROLLED_RISK

RESCORE_ON_NEW_RECORDS = f"""
WITH earlier AS (FROM semester_records WHERE recorded_at < '2023-01-01'),
previous(student_id, previous_probability, previous_tier, previous_track) AS (
    WITH semester_records AS (FROM earlier) FROM ({ENROLLED_RISK})
),
compared AS (
    SELECT *, list_position(['Low', 'Medium', 'High', 'Critical'], risk_tier)
              - list_position(['Low', 'Medium', 'High', 'Critical'], previous_tier) AS rise
    FROM ({ENROLLED_RISK}) LEFT JOIN previous USING (student_id)
)
SELECT * EXCLUDE (rise),
       CASE WHEN rise IS NULL THEN 'new' WHEN rise > 0 THEN 'raised' WHEN rise < 0 THEN 'lowered'
            WHEN student_id IN (SELECT student_id FROM semester_records WHERE recorded_at >= '2023-01-01')
            THEN 'rescored' ELSE 'untouched' END AS change,
       if(coalesce(rise, 1) > 0 AND risk_tier IN ('High', 'Critical'), {RECIPIENT}, NULL) AS alert_to
FROM compared
"""
