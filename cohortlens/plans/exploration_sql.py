"""DuckDB reference queries for the exploration jobs."""

from cohortlens.plans.history_sql import BUILD_FEATURE_TABLE, BUILD_SEMESTER_HISTORY
from cohortlens.plans.inputs_sql import SEGMENT

LABELLED_STUDENTS = "SELECT * FROM past_students WHERE dropped_out IS NOT NULL"

DROPOUT_RATE_BY_BRANCH = f"""
SELECT branch, count(*) AS n_students, count(*) FILTER (dropped_out) AS n_dropped,
       n_dropped / n_students AS dropout_rate,
       (row_number() OVER (ORDER BY dropout_rate DESC, branch))::INT AS position
FROM ({LABELLED_STUDENTS}) WHERE branch IS NOT NULL GROUP BY branch
"""

DROPOUT_RATE_BY_INCOME = f"""
SELECT income_category, position, count(student_id) AS n_students, avg(dropped_out::INT) AS dropout_rate,
       (row_number() OVER (ORDER BY dropout_rate DESC NULLS LAST, position))::INT AS rate_rank
FROM (VALUES ('BPL', 1), ('LIG', 2), ('MIG', 3), ('HIG', 4)) bands(income_category, position)
LEFT JOIN ({LABELLED_STUDENTS}) USING (income_category) GROUP BY income_category, position
"""

DROPOUT_RATE_BY_FLAG = f"""
SELECT flag, flag_value, count(*) AS n_students, count(*) FILTER (dropped_out) AS n_dropped,
       avg(dropped_out::INT) AS dropout_rate, avg((NOT dropped_out)::INT) AS retained_rate
FROM ({LABELLED_STUDENTS}) UNPIVOT (flag_value FOR flag IN (is_orphan, is_first_gen, has_guardian)) GROUP BY ALL
"""

ATTENDANCE_TREND = f"""
SELECT dropped_out, semester, count(*) AS n_students, count(attendance_pct) AS n_values,
       avg(attendance_pct) AS mean_attendance
FROM ({BUILD_SEMESTER_HISTORY}) JOIN student_profiles USING (student_id) GROUP BY ALL
"""

NUMERIC_VALUES = """
SELECT * FROM (
    SELECT COLUMNS(* EXCLUDE (student_id, gender, branch, is_orphan, has_guardian, is_first_gen,
                              income_category, is_hosteler, on_scholarship, dropped_out))::DOUBLE
    FROM past_students
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

DESCRIBE_FEATURES = f"""
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({NUMERIC_VALUES}) GROUP BY column_name
"""

HISTOGRAM_BY_OUTCOME = f"""
WITH measured AS (FROM ({LABELLED_STUDENTS}) UNPIVOT (x FOR measure IN (avg_attendance, avg_ia_score))),
ranges AS (
    SELECT measure, dropped_out, if(min(x) = max(x), min(x) - 0.5, min(x)) AS lo,
           if(min(x) = max(x), max(x) + 0.5, max(x)) AS hi
    FROM measured GROUP BY ALL
)
SELECT measure, dropped_out, bin::INT AS bin,
       lo + (bin - 1) / 30 * (hi - lo) AS bin_low, lo + bin / 30 * (hi - lo) AS bin_high,
       count(*) FILTER (least(floor((x - lo) / (hi - lo) * 30) + 1, 30) = bin) AS n_students
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges) JOIN measured USING (measure, dropped_out) GROUP BY ALL
"""

CORRELATION_MATRIX = """
WITH cells AS (
    FROM (SELECT student_id,
                 COLUMNS(['avg_attendance', 'avg_ia_score', 'total_subjects_failed', 'fee_defaults_count',
                          'avg_fee_delay', 'prev_academic_score', 'avg_library_visits', 'dropped_out'])::DOUBLE
          FROM past_students)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (student_id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (student_id) GROUP BY ALL
"""

ATTENDANCE_MARKS_GRID = f"""
SELECT floor(avg_attendance)::BIGINT AS attendance_cell, floor(avg_ia_score)::BIGINT AS marks_cell,
       count(*) FILTER (dropped_out) AS n_dropped, count(*) FILTER (NOT dropped_out) AS n_retained,
       avg(dropped_out::INT) AS dropout_rate
FROM ({LABELLED_STUDENTS}) WHERE avg_attendance + avg_ia_score IS NOT NULL GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
SELECT 'profiles' AS table_name, count(*) AS n_rows, 12 AS n_columns, count(*) AS n_students,
       NULL::DOUBLE AS dropout_rate
FROM student_profiles
UNION ALL
SELECT 'history', count(*), 15, count(DISTINCT student_id),
       count(DISTINCT student_id) FILTER (dropped_out) / nullif(count(DISTINCT student_id), 0)
FROM ({BUILD_SEMESTER_HISTORY})
UNION ALL
SELECT 'features', count(*), 27, count(*), avg(dropped_out::INT) FROM ({BUILD_FEATURE_TABLE})
"""

RETENTION_BY_SEMESTER = f"""
WITH students AS (
    SELECT year(min(recorded_at))::INT AS intake_year, any_value({SEGMENT}) AS segment,
           least(greatest(max(semester), 1), 6) AS last_semester
    FROM student_profiles JOIN semester_records USING (student_id) GROUP BY student_id
)
SELECT intake_year, segment, step::INT AS semester, count(*) AS n_students,
       count(*) FILTER (last_semester >= step) AS n_reached,
       count(*) FILTER (last_semester = step AND step < 6) AS n_left,
       n_left / nullif(n_reached, 0) AS leave_rate, (n_reached - n_left) / n_students AS retention_rate
FROM students, range(1, 7) AS steps(step) GROUP BY intake_year, segment, step
"""
