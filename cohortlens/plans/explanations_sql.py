"""DuckDB reference queries for the explanation jobs that have a closed-form solution."""

from cohortlens.models.encoding import FEATURES
from cohortlens.plans.classifiers_sql import LOG_DENSITY_RATIOS, POSTERIORS
from cohortlens.plans.history_sql import ENROLLED_STUDENTS
from cohortlens.plans.inputs_sql import TIER, TRACK
from cohortlens.plans.preparation_sql import COMPLETE_STUDENTS

ATTRIBUTIONS = f"""
WITH students AS (SELECT *, student_id AS id FROM ({COMPLETE_STUDENTS}))
SELECT id AS student_id, slot, {list(FEATURES)}[slot] AS feature, x, term - avg(term) OVER (PARTITION BY slot) AS phi
FROM ({LOG_DENSITY_RATIOS})
"""

GLOBAL_IMPORTANCE = f"""
SELECT feature, round(avg(abs(phi)), 4) AS importance,
       (row_number() OVER (ORDER BY importance DESC, slot))::INT AS importance_rank,
       importance_rank <= 5 AS in_top_five
FROM ({ATTRIBUTIONS}) GROUP BY feature, slot
"""

STUDENT_TOP_FACTORS = f"""
SELECT student_id, (row_number() OVER (PARTITION BY student_id ORDER BY round(phi, 4) DESC, slot))::INT AS position,
       feature, x AS feature_value, round(phi, 4) AS phi
FROM ({ATTRIBUTIONS}) QUALIFY position <= 3
"""

ROUTE_BY_OWN_FACTORS = f"""
WITH usual AS (
    WITH students AS (SELECT *, student_id AS id FROM ({COMPLETE_STUDENTS}))
    SELECT slot, avg(term) AS usual_term FROM ({LOG_DENSITY_RATIOS}) GROUP BY slot
),
students AS ({ENROLLED_STUDENTS}),
factors AS (
    SELECT id, coalesce(list({list(FEATURES)}[slot] ORDER BY phi DESC, slot) FILTER (phi > 0), [])[:5] AS top,
           list_has_any(top, ['fee_defaults_count', 'max_fee_delay']) AS fees_matter,
           list_has_any(top, ['extracurricular_rate', 'avg_library_visits']) AS engagement_matters
    FROM (SELECT *, round(term - usual_term, 4) AS phi FROM ({LOG_DENSITY_RATIOS}) JOIN usual USING (slot)) GROUP BY id
)
SELECT student_id, dropout_probability, {TIER} AS risk_tier, {TRACK} AS counseling_track,
       coalesce(array_to_string(top, ','), '') AS own_factors
FROM ({POSTERIORS}) JOIN factors USING (id)
"""
