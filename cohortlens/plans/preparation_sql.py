"""DuckDB reference queries for the feature preparation jobs."""

from cohortlens.models.encoding import FEATURES

COMPLETE_STUDENTS = "SELECT * FROM past_students WHERE COLUMNS(*) IS NOT NULL"

FEATURE_VECTOR = """
[age::DOUBLE, is_orphan::INT, has_guardian::INT, is_first_gen::INT, is_hosteler::INT, on_scholarship::INT,
 distance_from_home_km, prev_academic_score, avg_attendance, min_attendance, latest_attendance, avg_ia_score,
 min_ia_score_overall, total_subjects_failed, max_cumulative_backlog, fee_defaults_count, avg_fee_delay,
 max_fee_delay, avg_library_visits, extracurricular_rate, total_counselor_visits,
 if(gender = 'F', 0, 1),
 coalesce(list_position(['BPL', 'HIG', 'LIG'], income_category) - 1, 3),
 coalesce(list_position(['Chemical', 'Civil', 'Computer Science', 'Electrical', 'Electronics', 'Mechanical'],
                        branch) - 1, 2)]
"""

FEATURE_COLUMNS = ", ".join(
    f"features[{index}] AS {name}" for index, name in enumerate(FEATURES, start=1)
)

ENCODED_STUDENTS = f"SELECT student_id, dropped_out, {FEATURE_VECTOR} AS features FROM ({COMPLETE_STUDENTS})"

ENCODE_FEATURES = f"SELECT student_id, {FEATURE_COLUMNS}, dropped_out::INT AS label FROM ({ENCODED_STUDENTS})"

Z_SCORES = f"""
SELECT *, avg(x) OVER feature AS center,
       if(min(x) OVER feature = max(x) OVER feature, 1, stddev_pop(x) OVER feature) AS scale,
       (x - center) / scale AS z
FROM (SELECT student_id, dropped_out, generate_subscripts(features, 1) AS slot, unnest(features) AS x
      FROM ({ENCODED_STUDENTS}))
WINDOW feature AS (PARTITION BY slot)
"""

STANDARDIZE_FEATURES = f"""
SELECT student_id, {FEATURE_COLUMNS}
FROM (SELECT student_id, list(z ORDER BY slot) AS features FROM ({Z_SCORES}) GROUP BY student_id)
"""

LEARN_CATEGORY_CODES = """
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       count(*) AS n_students
FROM past_students UNPIVOT (category FOR column_name IN (gender, income_category, branch))
GROUP BY column_name, category
"""

CLASS_WEIGHTS = f"""
SELECT student_id, dropped_out, count(*) OVER (PARTITION BY dropped_out) AS class_size,
       count(*) OVER () / (class_size * count(DISTINCT dropped_out) OVER ()) AS weight
FROM ({COMPLETE_STUDENTS})
"""
