"""DuckDB reference queries for the intake form jobs."""

from cohortlens.plans.preparation_sql import FEATURE_COLUMNS, FEATURE_VECTOR

VALIDATE_FORMS = """
SELECT form_id, errors = '' AS is_valid, errors FROM (
    SELECT DISTINCT form_id, concat_ws(',',
        if(age BETWEEN 15 AND 25, NULL, 'age'),
        if(avg_attendance BETWEEN 0 AND 100, NULL, 'avg_attendance'),
        if(avg_ia_score BETWEEN 0 AND 40, NULL, 'avg_ia_score'),
        if(branch IN ('Chemical', 'Civil', 'Computer Science', 'Electrical', 'Electronics', 'Mechanical'),
           NULL, 'branch'),
        if(fee_defaults_count BETWEEN 0 AND 10, NULL, 'fee_defaults_count'),
        if(gender IN ('M', 'F'), NULL, 'gender'),
        if(has_guardian IS NULL, 'has_guardian', NULL),
        if(income_category IN ('BPL', 'LIG', 'MIG', 'HIG'), NULL, 'income_category'),
        if(is_first_gen IS NULL, 'is_first_gen', NULL),
        if(is_hosteler IS NULL, 'is_hosteler', NULL),
        if(is_orphan IS NULL, 'is_orphan', NULL),
        if(max_cumulative_backlog BETWEEN 0 AND 20, NULL, 'max_cumulative_backlog'),
        if(on_scholarship IS NULL, 'on_scholarship', NULL),
        if(semesters_completed BETWEEN 1 AND 6, NULL, 'semesters_completed'),
        if(total_subjects_failed BETWEEN 0 AND 20, NULL, 'total_subjects_failed')) AS errors
    FROM form_submissions
)
"""

EXPANDED_FORMS = f"""
SELECT DISTINCT form_submissions.*, 50 AS distance_from_home_km, 65 AS prev_academic_score,
       avg_attendance * 0.7::DOUBLE AS min_attendance, avg_attendance * 0.9::DOUBLE AS latest_attendance,
       avg_ia_score * 0.6::DOUBLE AS min_ia_score_overall,
       fee_defaults_count * 15 AS avg_fee_delay, fee_defaults_count * 30 AS max_fee_delay,
       5 AS avg_library_visits, 0.5 AS extracurricular_rate, 0 AS total_counselor_visits
FROM form_submissions JOIN ({VALIDATE_FORMS}) USING (form_id) WHERE is_valid
"""

ENCODED_FORMS = f"SELECT form_id, {FEATURE_VECTOR} AS features FROM ({EXPANDED_FORMS})"

FORM_FEATURES = f"SELECT form_id, {FEATURE_COLUMNS} FROM ({ENCODED_FORMS})"

ASSIGN_STUDENT_IDS = """
SELECT *, printf('STU%05d', student_no) AS student_id FROM (
    SELECT form_id,
           row_number() OVER (ORDER BY submitted_at, form_id) + (
               SELECT coalesce(max(try_cast(student_id[4:] AS BIGINT)), 0) FROM student_profiles
               WHERE regexp_full_match(student_id, 'STU[0-9]{1,18}')) AS student_no
    FROM (SELECT DISTINCT form_id, submitted_at FROM form_submissions)
)
"""
