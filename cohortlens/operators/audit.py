"""Data quality checks for profiles and semester records, run before training.

Each audit adds ``n_copies``, ``errors`` (the failing columns in alphabetical order) and ``status``. Nulls always pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal_list, concat_matching_names
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.history import PROGRAMME_SEMESTERS, get_latest_records
from cohortlens.operators.intake import FORM_CHOICES, FORM_RANGES

MAX_MARKS = 40

# Maps each column to the SQL predicate that marks it invalid.
PROFILE_ERROR_CONDITIONS = {
    "age": "age NOT BETWEEN {} AND {}".format(*FORM_RANGES["age"]),
    **{
        name: f"{name} NOT IN ({literal_list(choices)})"
        for name, choices in FORM_CHOICES.items()
    },
    "distance_from_home_km": "distance_from_home_km < 0",
    "prev_academic_score": "prev_academic_score NOT BETWEEN 0 AND 100",
}
RECORD_ERROR_CONDITIONS = {
    "student_id": "_lacks_profile",
    "semester": f"semester NOT BETWEEN 1 AND {PROGRAMME_SEMESTERS}",
    "attendance_pct": "attendance_pct NOT BETWEEN 0 AND 100",
    "subject_scores": f"array_min(subject_scores) < 0 OR array_max(subject_scores) > {MAX_MARKS}",
    **{
        name: f"{name} < 0"
        for name in ("fee_delay_days", "library_visits_monthly", "counselor_visits")
    },
}

IS_FAULTY = "status = 'faulty'"


def _with_validation_status(
    df: DataFrame, error_conditions: Mapping[str, str], is_superseded: str = "false"
) -> DataFrame:
    status = f"CASE WHEN {is_superseded} THEN 'superseded' WHEN errors <> '' THEN 'faulty' ELSE 'clean' END"
    return with_columns(
        with_columns(
            df, errors=concat_matching_names(dict(sorted(error_conditions.items())))
        ),
        status=status,
    )


def audit_profiles(profiles: DataFrame) -> DataFrame:
    """Mark each profile as clean or faulty. Profile ids are assumed to be unique."""
    return _with_validation_status(
        with_columns(profiles, n_copies="1L"), PROFILE_ERROR_CONDITIONS
    )


def find_ids_without_profile(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the student ids that have records but no profile, with their record counts."""
    return aggregate_by(records, ["student_id"], n_rows="count(*)").join(
        profiles, "student_id", "left_anti"
    )


def audit_records(records: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """Deduplicate records and mark each as superseded (by a later one for its student and semester), faulty or clean.

    Full rows are shuffled only by ``record_id``, after partial aggregation has merged duplicates in each partition.
    """
    flagged = records.join(
        unknown_ids.selectExpr("student_id", "true AS _lacks_profile"),
        "student_id",
        "left",
    )
    value_columns_sql = ", ".join(
        name for name in flagged.columns if name != "record_id"
    )
    deduplicated = aggregate_by(
        flagged,
        ["record_id"],
        values=f"first(struct({value_columns_sql}))",
        n_copies="count(*)",
    )
    latest_ids = get_latest_records(records).selectExpr(
        "record_id", "true AS _is_current"
    )
    joined = deduplicated.join(latest_ids, "record_id", "left").select(
        "record_id", "values.*", "n_copies", "_is_current"
    )
    return _with_validation_status(
        joined, RECORD_ERROR_CONDITIONS, "_is_current IS NULL"
    ).select(*records.columns, "n_copies", "errors", "status")


def count_by_status(audit_results: DataFrame) -> DataFrame:
    """Count distinct rows and delivered rows (including duplicates) per ``source`` and ``status``."""
    return aggregate_by(
        audit_results,
        ["source", "status"],
        n_rows="count(*)",
        n_delivered="sum(n_copies)",
    )


def count_by_failing_column(audit_results: DataFrame) -> DataFrame:
    """Count failing rows per ``source`` and column, both in total and excluding superseded rows."""
    failures = audit_results.filter("errors <> ''").selectExpr(
        "*", "explode(split(errors, ',')) AS column_name"
    )
    return aggregate_by(
        failures,
        ["source", "column_name"],
        n_rows="count(*)",
        n_faulty=f"count_if({IS_FAULTY})",
    )
