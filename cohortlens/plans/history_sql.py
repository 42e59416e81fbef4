"""DuckDB reference queries for the history jobs."""

CURRENT_RECORDS = """
SELECT * FROM semester_records
QUALIFY row_number() OVER (PARTITION BY student_id, semester ORDER BY recorded_at DESC, record_id DESC) = 1
"""

OUTCOMES = "SELECT student_id, max(semester) < 6 AS dropped_out FROM semester_records GROUP BY student_id"

PROFILES_CSV_EXCHANGE = "SELECT * FROM student_profiles"

BUILD_SEMESTER_HISTORY = f"""
WITH marked AS (
    SELECT *, coalesce([mark FOR mark IN subject_scores IF mark IS NOT NULL], []) AS marks,
           len([mark FOR mark IN marks IF mark < 14])::INT AS subjects_failed
    FROM ({CURRENT_RECORDS})
)
SELECT student_id, semester, attendance_pct,
       len(marks)::INT AS num_subjects,
       round_even(list_sum([round(mark * 10) FOR mark IN marks]) / len(marks), 0) / 10 AS avg_ia_score,
       list_min(marks) AS min_ia_score,
       subjects_failed,
       (sum(subjects_failed) OVER (PARTITION BY student_id ORDER BY semester))::BIGINT AS cumulative_backlog,
       fee_delay_days = 0 AS fee_paid_on_time, fee_delay_days, fee_delay_days > 60 AS fee_defaulted,
       library_visits_monthly, extracurricular_active, counselor_visits, dropped_out
FROM marked JOIN ({OUTCOMES}) USING (student_id)
"""

STUDENT_AGGREGATES = f"""
SELECT student_id,
       avg(attendance_pct) AS avg_attendance,
       min(attendance_pct) AS min_attendance,
       last(attendance_pct ORDER BY semester) FILTER (attendance_pct IS NOT NULL) AS latest_attendance,
       avg(avg_ia_score) AS avg_ia_score,
       min(min_ia_score) AS min_ia_score_overall,
       sum(subjects_failed)::BIGINT AS total_subjects_failed,
       max(cumulative_backlog) AS max_cumulative_backlog,
       count(*) FILTER (fee_defaulted) AS fee_defaults_count,
       avg(fee_delay_days) AS avg_fee_delay,
       max(fee_delay_days) AS max_fee_delay,
       avg(library_visits_monthly) AS avg_library_visits,
       avg(extracurricular_active::INT) AS extracurricular_rate,
       coalesce(sum(counselor_visits), 0)::BIGINT AS total_counselor_visits,
       max(semester) AS semesters_completed,
       bool_and(dropped_out) AS dropped_out
FROM ({BUILD_SEMESTER_HISTORY}) GROUP BY student_id
"""

BUILD_FEATURE_TABLE = (
    f"SELECT * FROM student_profiles JOIN ({STUDENT_AGGREGATES}) USING (student_id)"
)

IMPUTED_INPUTS = """
coalesce(age, 18) AS age, coalesce(gender, 'M') AS gender, branch, income_category,
is_orphan IS TRUE AS is_orphan, has_guardian IS NOT FALSE AS has_guardian,
is_first_gen IS TRUE AS is_first_gen, is_hosteler IS TRUE AS is_hosteler,
on_scholarship IS TRUE AS on_scholarship,
coalesce(distance_from_home_km, 20) AS distance_from_home_km,
coalesce(prev_academic_score, 65) AS prev_academic_score,
coalesce(avg_attendance, 75) AS avg_attendance, coalesce(min_attendance, 60) AS min_attendance,
coalesce(latest_attendance, 70) AS latest_attendance, coalesce(avg_ia_score, 25) AS avg_ia_score,
coalesce(min_ia_score_overall, 15) AS min_ia_score_overall,
coalesce(avg_fee_delay, 0) AS avg_fee_delay, coalesce(max_fee_delay, 0) AS max_fee_delay,
coalesce(avg_library_visits, 5) AS avg_library_visits,
coalesce(extracurricular_rate, 0.5) AS extracurricular_rate,
total_subjects_failed, max_cumulative_backlog, fee_defaults_count, total_counselor_visits
"""

ENROLLED_STUDENTS = f"""
SELECT student_id, student_id AS id, (27 - list_count(list_value(UNPACK(COLUMNS(*)::TEXT))))::INT AS n_defaulted,
       {IMPUTED_INPUTS}
FROM ({BUILD_FEATURE_TABLE})
"""

DATASET_SUMMARY = f"""
SELECT count(*) AS total_students,
       round_even(avg(dropped_out::INT * 1000), 0) / 1000 AS overall_dropout_rate,
       round_even(avg(dropped_out::INT * 1000) FILTER (is_orphan), 0) / 1000 AS orphan_dropout_rate,
       round_even(avg(dropped_out::INT * 1000) FILTER (is_first_gen), 0) / 1000 AS first_gen_dropout_rate,
       (SELECT count(*) FROM ({CURRENT_RECORDS})) AS total_semester_records,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE past_students)) AS features
FROM student_profiles JOIN ({OUTCOMES}) USING (student_id)
"""

REFRESH_FEATURE_TABLE = f"""
SELECT * FROM ({BUILD_FEATURE_TABLE}) JOIN (
    SELECT student_id,
           CASE WHEN min(recorded_at) >= '2023-01-01' THEN 'inserted'
                WHEN max(recorded_at) >= '2023-01-01' THEN 'updated' ELSE 'untouched' END AS change
    FROM semester_records GROUP BY student_id
) USING (student_id)
"""

TRUNCATE_AT_EXIT = f"""
WITH records AS ({CURRENT_RECORDS}),
judged AS (
    SELECT *, EXISTS (FROM records earlier WHERE earlier.student_id = own.student_id
                      AND earlier.semester < own.semester AND earlier.exit_event) AS is_cut
    FROM records own
)
SELECT student_id, semester, record_id, attendance_pct, exit_event,
       count(*) FILTER (is_cut) OVER (PARTITION BY student_id) AS semesters_cut
FROM judged QUALIFY NOT is_cut
"""

COHORT_HISTORY = f"""
SELECT student_id, semester, record_id, attendance_pct, fee_delay_days,
       library_visits_monthly, extracurricular_active, counselor_visits
FROM ({CURRENT_RECORDS}) JOIN student_profiles USING (student_id)
WHERE is_first_gen AND NOT has_guardian
"""

# Brute-force point-in-time join: each score is joined to every record for the same student.
POINT_IN_TIME_FEATURES = f"""
WITH scores AS (SELECT DISTINCT * FROM risk_scores SEMI JOIN student_profiles USING (student_id)),
paired AS (
    SELECT *, bool_or(recorded_at > scored_at) OVER (PARTITION BY score_id, semester) AS is_revised
    FROM scores JOIN semester_records USING (student_id)
),
seen AS (
    SELECT * EXCLUDE (student_id, probability), [mark FOR mark IN subject_scores IF mark IS NOT NULL] AS marks,
           round_even(list_sum([round(mark * 10) FOR mark IN marks]) / len(marks), 0) / 10 AS mean_mark
    FROM paired WHERE recorded_at <= scored_at
    QUALIFY row_number() OVER (PARTITION BY score_id, semester ORDER BY recorded_at DESC, record_id DESC) = 1
)
SELECT score_id, student_id, probability,
       count(semester) AS n_semesters, count(*) FILTER (is_revised) AS n_revised,
       avg(attendance_pct) AS avg_attendance, min(attendance_pct) AS min_attendance,
       arg_max(attendance_pct, semester) AS latest_attendance,
       avg(mean_mark) AS avg_ia_score, min(list_min(marks)) AS min_ia_score_overall,
       coalesce(sum(len([mark FOR mark IN marks IF mark < 14])), 0)::BIGINT AS total_subjects_failed,
       total_subjects_failed AS max_cumulative_backlog,
       count(*) FILTER (fee_delay_days > 60) AS fee_defaults_count,
       avg(fee_delay_days) AS avg_fee_delay, max(fee_delay_days) AS max_fee_delay,
       avg(library_visits_monthly) AS avg_library_visits, avg(extracurricular_active::INT) AS extracurricular_rate,
       coalesce(sum(counselor_visits), 0)::BIGINT AS total_counselor_visits,
       max(semester) AS semesters_completed, dropped_out
FROM scores LEFT JOIN seen USING (score_id) LEFT JOIN ({OUTCOMES}) USING (student_id)
GROUP BY score_id, student_id, probability, dropped_out
"""

AUDIT_STUDENT_DATA = f"""
WITH findings AS (
    SELECT 'profiles' AS source, student_id AS row_id, student_id, false AS is_superseded, concat_ws(',',
        if(age < 15 OR age > 25, 'age', NULL),
        if(branch NOT IN ('Chemical', 'Civil', 'Computer Science', 'Electrical', 'Electronics', 'Mechanical'),
           'branch', NULL),
        if(distance_from_home_km < 0, 'distance_from_home_km', NULL),
        if(gender NOT IN ('M', 'F'), 'gender', NULL),
        if(income_category NOT IN ('BPL', 'LIG', 'MIG', 'HIG'), 'income_category', NULL),
        if(prev_academic_score < 0 OR prev_academic_score > 100, 'prev_academic_score', NULL)) AS errors
    FROM student_profiles
    UNION ALL
    SELECT 'records', record_id::TEXT, student_id, record_id NOT IN (SELECT record_id FROM ({CURRENT_RECORDS})),
        concat_ws(',',
            if(attendance_pct < 0 OR attendance_pct > 100, 'attendance_pct', NULL),
            if(counselor_visits < 0, 'counselor_visits', NULL),
            if(fee_delay_days < 0, 'fee_delay_days', NULL),
            if(library_visits_monthly < 0, 'library_visits_monthly', NULL),
            if(semester < 1 OR semester > 6, 'semester', NULL),
            if(student_id NOT IN (SELECT student_id FROM student_profiles), 'student_id', NULL),
            if(len([mark FOR mark IN subject_scores IF mark < 0 OR mark > 40]) > 0, 'subject_scores', NULL))
    FROM semester_records
)
SELECT source, row_id, student_id, count(*) AS n_copies, errors,
       CASE WHEN is_superseded THEN 'superseded' WHEN errors <> '' THEN 'faulty' ELSE 'clean' END AS status
FROM findings GROUP BY ALL
"""
