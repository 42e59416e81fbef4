"""DuckDB reference queries for the backtest jobs."""

from cohortlens.plans.classifiers_sql import POSTERIORS
from cohortlens.plans.history_sql import (
    IMPUTED_INPUTS,
    ENROLLED_STUDENTS,
    OUTCOMES,
    POINT_IN_TIME_FEATURES,
)
from cohortlens.plans.inputs_sql import SEGMENT, TIER

ISSUED_PREDICTIONS = f"""
SELECT model_name, student_id, dropped_out, last(probability ORDER BY scored_at, score_id) AS probability
FROM risk_scores JOIN ({OUTCOMES}) USING (student_id) WHERE probability IS NOT NULL GROUP BY ALL
"""

CONFUSION_COUNTS = """
count(*) FILTER (probability > 0.5 AND dropped_out) AS tp,
count(*) FILTER (probability > 0.5 AND NOT dropped_out) AS fp,
count(*) FILTER (probability <= 0.5 AND dropped_out) AS fn,
count(*) FILTER (probability <= 0.5 AND NOT dropped_out) AS tn
"""

CONFUSION_METRICS = """
round_even(10000 * (tp + tn) / (tp + fp + fn + tn), 0) / 10000 AS accuracy,
round_even(10000 * tp / greatest(tp + fp, 1), 0) / 10000 AS precision,
round_even(10000 * tp / greatest(tp + fn, 1), 0) / 10000 AS recall,
round_even(20000 * tp / greatest(2 * tp + fp + fn, 1), 0) / 10000 AS f1_score
"""

MODEL_LEADERBOARD = f"""
WITH counts AS (SELECT model_name, {CONFUSION_COUNTS} FROM ({ISSUED_PREDICTIONS}) GROUP BY model_name)
SELECT *, {CONFUSION_METRICS},
       row_number() OVER (
           ORDER BY f1_score DESC,
                    list_position(['KNN', 'Naive Bayes', 'Decision Tree', 'SVM', 'Neural Network'], model_name),
                    model_name) = 1 AS is_best
FROM counts
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM ({ISSUED_PREDICTIONS})
)
SELECT model_name, count(*) FILTER (dropped_out) AS n_dropped, count(*) FILTER (NOT dropped_out) AS n_retained,
       round_even(10000 * (sum(mid_rank) FILTER (dropped_out) - n_dropped * (n_dropped + 1) / 2)
                  / nullif(n_dropped * n_retained, 0), 0) / 10000 AS roc_auc
FROM ranked GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
SELECT DISTINCT model_name, probability AS threshold,
       count(*) OVER flagged AS n_flagged, count(*) FILTER (dropped_out) OVER flagged AS tp,
       tp / n_flagged AS precision,
       tp / greatest(count(*) FILTER (dropped_out) OVER everyone, 1) AS recall,
       (n_flagged - tp) / greatest(count(*) FILTER (NOT dropped_out) OVER everyone, 1) AS false_positive_rate
FROM ({ISSUED_PREDICTIONS})
WINDOW everyone AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY probability DESC)
"""

SEGMENT_BACKTEST = f"""
SELECT model_name, {SEGMENT} AS segment, count(*) AS n_students,
       avg(dropped_out::INT) AS dropout_rate, avg(probability) AS mean_probability,
       coalesce(avg((probability > 0.5)::INT) FILTER (dropped_out), 0) AS recall,
       coalesce(avg((probability > 0.5)::INT) FILTER (NOT dropped_out), 0) AS false_positive_rate
FROM ({ISSUED_PREDICTIONS}) JOIN student_profiles USING (student_id) GROUP BY ALL
"""

TIER_BACKTEST = f"""
SELECT *, n_dropped / greatest(sum(n_dropped) OVER (PARTITION BY model_name), 1) AS share_of_leavers FROM (
    SELECT model_name, {TIER} AS risk_tier, count(*) AS n_students, count(*) FILTER (dropped_out) AS n_dropped,
           avg(probability) AS mean_probability, avg(dropped_out::INT) AS dropout_rate
    FROM ({ISSUED_PREDICTIONS}) GROUP BY ALL
)
"""

WARNING_LEAD_TIME = """
WITH ends AS (
    SELECT DISTINCT ON (student_id) student_id, semester AS last_semester, recorded_at AS ended_at
    FROM semester_records ORDER BY student_id, semester DESC, recorded_at
), alerts AS (
    SELECT DISTINCT ON (student_id) student_id, score_id, scored_at
    FROM risk_scores WHERE probability >= 0.5 ORDER BY student_id, scored_at, score_id
)
SELECT student_id, last_semester, last_semester < 6 AS dropped_out, score_id,
       (SELECT max(semester) FROM semester_records own
        WHERE own.student_id = ends.student_id AND recorded_at <= scored_at) AS alert_semester,
       (ended_at::DATE - scored_at::DATE)::INT AS lead_days,
       CASE WHEN dropped_out AND scored_at < ended_at THEN 'early'
            WHEN dropped_out AND scored_at >= ended_at THEN 'late'
            WHEN dropped_out THEN 'missed' WHEN scored_at IS NULL THEN 'quiet' ELSE 'false_alarm' END AS verdict
FROM ends LEFT JOIN alerts USING (student_id)
"""

# Treat the earliest record for each student and semester as a scoring event.
POINT_IN_TIME_BACKTEST = f"""
WITH arrivals AS (
    SELECT min(record_id) AS score_id, student_id, semester, min(recorded_at) AS scored_at
    FROM semester_records WHERE semester BETWEEN 1 AND 5 GROUP BY ALL
), known AS (
    WITH risk_scores AS (SELECT * EXCLUDE (semester), NULL AS probability FROM arrivals) FROM ({POINT_IN_TIME_FEATURES})
), early AS (
    WITH students AS (SELECT score_id AS id, {IMPUTED_INPUTS} FROM known JOIN student_profiles USING (student_id))
    SELECT id AS score_id, probability, dropout_probability, 'on_arrival' AS knowledge FROM ({POSTERIORS})
), late AS (
    WITH students AS ({ENROLLED_STUDENTS})
    SELECT student_id, probability, dropout_probability, 'hindsight' AS knowledge FROM ({POSTERIORS})
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY semester, knowledge ORDER BY dropout_probability)
              + (count(*) OVER (PARTITION BY semester, knowledge, dropout_probability) - 1) / 2 AS mid_rank
    FROM (FROM arrivals JOIN early USING (score_id) UNION ALL BY NAME FROM arrivals JOIN late USING (student_id))
    JOIN ({OUTCOMES}) USING (student_id)
)
SELECT semester, knowledge, {CONFUSION_COUNTS}, {CONFUSION_METRICS},
       round_even(10000 * (sum(mid_rank) FILTER (dropped_out) - (tp + fn) * (tp + fn + 1) / 2)
                  / nullif((tp + fn) * (fp + tn), 0), 0) / 10000 AS roc_auc
FROM ranked GROUP BY semester, knowledge
"""
