"""DuckDB reference queries for auditing an earlier naive Bayes model's training rows and refitting it."""

from cohortlens.models.encoding import FEATURES
from cohortlens.plans.corrections import FITTED_ON, LAST_INTAKE
from cohortlens.plans.inputs_sql import RECIPIENT
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS, FEATURE_VECTOR
from cohortlens.plans.republishing_sql import ENROLLED_RISK, FINISHED_STUDENTS

# The log is append-only here, so a student who was complete at training time but is now missing
# from FINISHED_STUDENTS must have gained a null value.
SNAPSHOT_CTES = f"""
known AS (FROM semester_records WHERE recorded_at < '{FITTED_ON}'),
learned AS (WITH semester_records AS (FROM known) FROM ({FINISHED_STUDENTS}) WHERE intake <= {LAST_INTAKE}),
mended AS (FROM ({FINISHED_STUDENTS}) SEMI JOIN learned USING (student_id)),
findings AS (
    SELECT student_id, dropped_out,
           coalesce(array_to_string([{list(FEATURES)}[slot] FOR slot IN range(1, 25)
                                     IF abs(earlier[slot] - later[slot]) > 1e-7], ','), '') AS changed_features,
           CASE WHEN later IS NULL THEN 'incomplete' WHEN outcome <> dropped_out THEN 'relabelled'
                WHEN changed_features <> '' THEN 'corrected' ELSE 'unchanged' END AS status
    FROM (SELECT student_id, dropped_out, {FEATURE_VECTOR} AS earlier FROM learned)
    LEFT JOIN (SELECT student_id, dropped_out AS outcome, {FEATURE_VECTOR} AS later FROM mended) USING (student_id)
)
"""

AUDIT_FITTED_ROWS = f"""
WITH {SNAPSHOT_CTES}
SELECT 'enrolled' AS origin, student_id, 2 AS generation, dropped_out, status, changed_features FROM findings
UNION ALL
SELECT 'past', student_id, 1, dropped_out, 'unchanged', '' FROM ({COMPLETE_STUDENTS})
"""

REFIT_ON_CORRECTIONS = f"""
WITH {SNAPSHOT_CTES},
rows_then AS (FROM past_students UNION ALL SELECT * EXCLUDE (intake) FROM learned),
rows_now AS (FROM past_students UNION ALL SELECT * EXCLUDE (intake) FROM mended),
previous(student_id, previous_probability, previous_tier, previous_track) AS (
    WITH past_students AS (FROM rows_then) FROM ({ENROLLED_RISK})
)
SELECT *,
       CASE sign(list_position(['Low', 'Medium', 'High', 'Critical'], risk_tier)
                 - list_position(['Low', 'Medium', 'High', 'Critical'], previous_tier))
            WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'same' END AS change,
       if(change = 'raised' AND risk_tier IN ('High', 'Critical'), {RECIPIENT}, NULL) AS alert_to,
       (SELECT count(*) FROM rows_now WHERE COLUMNS(*) IS NOT NULL) AS n_train,
       (SELECT count(*) FROM findings WHERE status <> 'unchanged') AS n_stale
FROM (WITH past_students AS (FROM rows_now) FROM ({ENROLLED_RISK})) JOIN previous USING (student_id)
"""
