"""DuckDB reference queries for the classifiers that have a closed-form solution."""

from cohortlens.plans.intake_sql import ENCODED_FORMS
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS, FEATURE_VECTOR, Z_SCORES

CLASS_DENSITIES = f"""
SELECT slot, any_value(center) AS center, any_value(scale) AS scale,
       avg(z) FILTER (dropped_out) AS leaver_mean, var_pop(z) FILTER (dropped_out) + 1e-9 AS leaver_variance,
       avg(z) FILTER (NOT dropped_out) AS stayer_mean, var_pop(z) FILTER (NOT dropped_out) + 1e-9 AS stayer_variance,
       ln(count(*) FILTER (dropped_out) / count(*) FILTER (NOT dropped_out)) AS prior
FROM ({Z_SCORES}) GROUP BY slot
"""

# The next two queries require a ``students`` relation with no null features and a unique ``id`` per row.
LOG_DENSITY_RATIOS = f"""
SELECT id, slot, x, prior,
       (ln(stayer_variance / leaver_variance)
        + pow((x - center) / scale - stayer_mean, 2) / stayer_variance
        - pow((x - center) / scale - leaver_mean, 2) / leaver_variance) / 2 AS term
FROM (SELECT id, unnest(range(1, 25)) AS slot, unnest({FEATURE_VECTOR}) AS x FROM students)
JOIN ({CLASS_DENSITIES}) USING (slot)
"""

POSTERIORS = f"""
SELECT *, round(probability, 4) AS dropout_probability FROM students JOIN (
    SELECT id, (1 + tanh((any_value(prior) + sum(term)) / 2)) / 2 AS probability
    FROM ({LOG_DENSITY_RATIOS}) GROUP BY id
) USING (id)
"""

NAIVE_BAYES_SCORES = f"""
WITH students AS (SELECT *, student_id AS id FROM ({COMPLETE_STUDENTS}))
SELECT student_id, dropped_out, dropout_probability, probability > 0.5 AS predicted FROM ({POSTERIORS})
"""

# Brute-force KNN: compute the distance for every form-student pair, feature by feature.
KNN_SCORES = f"""
WITH distances AS (
    SELECT form_id, student_id, dropped_out, sqrt(sum(pow((asked - x) / scale, 2) ORDER BY slot)) AS measured,
           if(measured < 1e-6, 0, measured) AS distance
    FROM (SELECT form_id, unnest(range(1, 25)) AS slot, unnest(features) AS asked FROM ({ENCODED_FORMS}))
    JOIN ({Z_SCORES}) USING (slot) GROUP BY form_id, student_id, dropped_out
),
votes AS (
    SELECT *, row_number() OVER nearest AS place,
           if(min(distance) OVER nearest = 0, (distance = 0)::INT, 1 / distance) AS weight
    FROM distances WINDOW nearest AS (PARTITION BY form_id ORDER BY distance, student_id) QUALIFY place <= 7
)
SELECT form_id, round(sum(weight * dropped_out::INT) / sum(weight), 4) AS dropout_probability,
       sum(weight * dropped_out::INT) / sum(weight) > 0.5 AS predicted,
       arg_min(student_id, place) AS nearest_student_id, (count(*) FILTER (dropped_out))::INT AS n_dropped
FROM votes GROUP BY form_id
"""
