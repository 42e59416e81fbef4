"""Build labelled semester histories and per-student features from the semester record log.

The log can be arbitrarily skewed by student ID. It is first reduced to one row per
student and semester, so downstream per-student windows only process a few rows each.
"""

from pyspark.sql import DataFrame

from cohortlens.functions.numeric import (
    decimal_mean,
    mean_from_scaled_sum,
    rounded_ratio,
    to_scaled_integer,
)
from cohortlens.functions.sql import literal_list, literal
from cohortlens.operators.as_of import find_skewed_ids
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.latest import latest_per_key
from cohortlens.schemas import FEATURE_TABLE, HISTORY

PROGRAMME_SEMESTERS = 6
PASS_MARK = 14
FEE_DEFAULT_DAYS = 60

SEMESTER_KEY = ("student_id", "semester")
RECORD_RECENCY = ("recorded_at", "record_id")

# Maximum number of distinct semesters for which semesters_by_student builds one aggregate per semester.
MAX_SEMESTER_SLOTS = 24

# Fraction of the log sampled to detect skewed IDs. Sampling affects the execution plan, not the result.
_HOT_ID_SAMPLE_FRACTION = 0.05

# Model features, defined as aggregates over a student's summarized semester records.
FEATURE_AGGREGATES = {
    "avg_attendance": "avg(attendance_pct)",
    "min_attendance": "min(attendance_pct)",
    "latest_attendance": "max_by(attendance_pct, semester) FILTER (WHERE attendance_pct IS NOT NULL)",
    "avg_ia_score": "avg(avg_ia_score)",
    "min_ia_score_overall": "min(min_ia_score)",
    "total_subjects_failed": "sum(subjects_failed)",
    # The cumulative backlog never decreases, so its maximum equals the total and needs no window.
    "max_cumulative_backlog": "sum(subjects_failed)",
    "fee_defaults_count": "count_if(fee_defaulted)",
    "avg_fee_delay": "avg(fee_delay_days)",
    "max_fee_delay": "max(fee_delay_days)",
    "avg_library_visits": "avg(library_visits_monthly)",
    "extracurricular_rate": "avg(CAST(extracurricular_active AS INT))",
    "total_counselor_visits": "coalesce(sum(counselor_visits), 0)",
    "semesters_completed": "max(semester)",
}


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each student and semester, breaking ties by highest ``record_id``."""
    return latest_per_key(records, SEMESTER_KEY, RECORD_RECENCY)


def summarize_record_marks(records: DataFrame) -> DataFrame:
    """Replace ``subject_scores`` with summary statistics and add fee delay flags. Null marks (missed tests) are ignored."""
    mark_count_expr = "coalesce(array_size(array_compact(subject_scores)), 0)"
    scaled_sum_expr = f"aggregate(subject_scores, 0D, (total, mark) -> total + coalesce({to_scaled_integer('mark', 1)}, 0))"
    return with_columns(
        records,
        num_subjects=mark_count_expr,
        avg_ia_score=mean_from_scaled_sum(scaled_sum_expr, mark_count_expr, 1),
        min_ia_score="array_min(subject_scores)",
        subjects_failed=f"coalesce(array_size(filter(subject_scores, mark -> mark < {PASS_MARK})), 0)",
        fee_paid_on_time="fee_delay_days = 0",
        fee_defaulted=f"fee_delay_days > {FEE_DEFAULT_DAYS}",
    ).drop("subject_scores")


def get_current_semesters(records: DataFrame) -> DataFrame:
    """Return the latest summarized record per student and semester. The mark arrays are dropped before the shuffle."""
    return get_latest_records(summarize_record_marks(records))


def get_partitioned_semesters(records: DataFrame, num_partitions: int) -> DataFrame:
    """Return :func:`get_current_semesters` hash-partitioned by student, matching a table with ``num_partitions`` buckets.

    The log is shuffled once. Only skewed IDs are deduplicated beforehand, so no single task receives all their records.
    """
    summarized_df = summarize_record_marks(records)
    skewed_ids_df = find_skewed_ids(
        [records.sample(_HOT_ID_SAMPLE_FRACTION, seed=0)], "student_id"
    )
    if skewed_ids_df is not None:
        deduplicated_df = get_latest_records(
            summarized_df.join(skewed_ids_df, "student_id", "left_semi")
        )
        summarized_df = (
            summarized_df.join(skewed_ids_df, "student_id", "left_anti")
            .union(deduplicated_df)
            .select(*summarized_df.columns)
        )
    return get_latest_records(summarized_df.repartition(num_partitions, "student_id"))


def semesters_by_student(records: DataFrame) -> DataFrame:
    """Return :func:`get_current_semesters` with only the columns needed for features, partitioned by student.

    A single aggregation per student selects the latest record of each semester. With partial aggregation, each input
    partition emits one row per skewed ID, and the feature aggregation and profile join need no further shuffle.
    This halves the bytes shuffled, at the cost of an extra scan to collect the distinct semester numbers.
    """
    summarized_df = summarize_record_marks(records).drop(
        "exit_event", "num_subjects", "fee_paid_on_time"
    )
    semester_numbers = [
        semester
        for (semester,) in records.select("semester")
        .distinct()
        .take(MAX_SEMESTER_SLOTS + 1)
    ]
    if not 0 < len(semester_numbers) <= MAX_SEMESTER_SLOTS:
        return get_latest_records(summarized_df)
    struct_fields = ", ".join(
        dict.fromkeys([*RECORD_RECENCY, *summarized_df.drop("student_id").columns])
    )
    latest_exprs = sorted(
        f"max(struct({struct_fields})) FILTER (WHERE semester <=> {literal(semester)})"
        for semester in semester_numbers
    )
    aggregated_df = aggregate_by(
        summarized_df, ["student_id"], latest=f"array({', '.join(latest_exprs)})"
    )
    return aggregated_df.selectExpr(
        "student_id", "inline(array_compact(latest))"
    ).select(*summarized_df.columns)


def build_semester_history(
    semesters: DataFrame, horizon: int = PROGRAMME_SEMESTERS
) -> DataFrame:
    """Add the cumulative backlog and the dropout label, which is true if the last semester is below ``horizon``.

    The label is only valid for cohorts that have had time to finish.
    """
    return with_columns(
        semesters,
        cumulative_backlog="sum(subjects_failed) OVER (PARTITION BY student_id ORDER BY semester)",
        dropped_out=f"max(semester) OVER (PARTITION BY student_id) < {horizon}",
    ).selectExpr(*HISTORY.names)


def compute_dropout_labels(
    records: DataFrame, horizon: int = PROGRAMME_SEMESTERS
) -> DataFrame:
    """Compute each student's dropout label. Corrections cannot change it, so the log needs no deduplication."""
    return aggregate_by(
        records, ["student_id"], dropped_out=f"max(semester) < {horizon}"
    )


def aggregate_student_features(
    semesters: DataFrame, horizon: int = PROGRAMME_SEMESTERS, **extra_aggs: str
) -> DataFrame:
    """Aggregate each student's semesters into model features, the dropout label and any ``extra_aggs``."""
    return aggregate_by(
        semesters,
        ["student_id"],
        **FEATURE_AGGREGATES,
        dropped_out=f"max(semester) < {horizon}",
        **extra_aggs,
    )


def aggregate_summary_features(semesters: DataFrame) -> DataFrame:
    """Aggregate the features displayed with a student's risk score, rounding means to one decimal place."""
    return aggregate_by(
        semesters,
        ["student_id"],
        avg_attendance=decimal_mean("attendance_pct", 1),
        avg_ia_score=decimal_mean("avg_ia_score", 1),
        fee_defaults_count="count_if(fee_defaulted)",
        semesters_completed="max(semester)",
        total_subjects_failed="sum(subjects_failed)",
    )


def build_feature_table(
    profiles: DataFrame,
    semesters: DataFrame,
    horizon: int = PROGRAMME_SEMESTERS,
    **extra_aggs: str,
) -> DataFrame:
    """Build the training table of profiles, features and labels for students with a profile and at least one semester."""
    return profiles.join(
        aggregate_student_features(semesters, horizon, **extra_aggs), "student_id"
    )


def summarize_dataset(
    profiles: DataFrame, records: DataFrame, horizon: int = PROGRAMME_SEMESTERS
) -> DataFrame:
    """Return a one-row summary of the training table: size, main dropout rates and column names."""
    semesters = records.select(*SEMESTER_KEY).distinct()
    students_df = aggregate_by(
        semesters,
        ["student_id"],
        n_semesters="count(*)",
        dropped_out=f"max(semester) < {horizon}",
    )
    flags_df = profiles.selectExpr(
        "student_id", "true AS has_profile", "is_orphan", "is_first_gen"
    )

    def dropout_rate_expr(flag: str) -> str:
        return rounded_ratio(
            f"count_if({flag} AND dropped_out)", f"count_if({flag})", 3
        )

    return aggregate_by(
        students_df.join(flags_df, "student_id", "left"),
        total_students="count(has_profile)",
        overall_dropout_rate=dropout_rate_expr("has_profile"),
        orphan_dropout_rate=dropout_rate_expr("is_orphan"),
        first_gen_dropout_rate=dropout_rate_expr("is_first_gen"),
        total_semester_records="coalesce(sum(n_semesters), 0)",
        features=f"array({literal_list(FEATURE_TABLE.names)})",
    )


def truncate_after_withdrawal(semesters: DataFrame) -> DataFrame:
    """Drop the semesters after each student's first withdrawal notice and count them in ``semesters_cut``."""
    student_window = "OVER (PARTITION BY student_id)"
    flagged_df = with_columns(
        semesters,
        _after_exit=f"coalesce(semester > min(IF(exit_event, semester, NULL)) {student_window}, false)",
    )
    counted_df = with_columns(
        flagged_df, semesters_cut=f"count_if(_after_exit) {student_window}"
    )
    return counted_df.filter("NOT _after_exit").drop("_after_exit")


def get_cohort_records(
    records: DataFrame, profiles: DataFrame, **flags: bool
) -> DataFrame:
    """Return the latest records of students whose profile matches the given flags, such as ``is_orphan=True``.

    The cohort filter is applied first so that only its records are sorted. Adaptive query execution handles join skew.
    """
    cohort_df = profiles
    for flag, value in flags.items():
        cohort_df = cohort_df.filter(cohort_df[flag] == value)
    return get_latest_records(records.join(cohort_df, "student_id", "left_semi"))
