"""Point-in-time student features, excluding records and corrections made after a given timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.as_of import as_of_join, find_skewed_ids, as_of_join_by_entity
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.history import (
    FEATURE_AGGREGATES,
    PROGRAMME_SEMESTERS,
    RECORD_RECENCY,
    SEMESTER_KEY,
    summarize_record_marks,
)
from cohortlens.runtime import materialize
from cohortlens.schemas import FEATURE_TABLE, LONG

_COUNT_COLUMNS = (
    "n_semesters",
    "n_revised",
    *(name for name in FEATURE_AGGREGATES if FEATURE_TABLE[name].dataType == LONG),
)


def _aggregate_features(
    as_of_df: DataFrame, group_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Aggregate features from one row per semester, each with ``last_recorded_at`` and a nullable as-of ``entry``."""
    masked_df = with_columns(
        as_of_df, any_semester="semester", semester="IF(entry IS NULL, NULL, semester)"
    )
    return aggregate_by(
        masked_df.select("*", "entry.*"),
        group_cols,
        n_semesters="count(semester)",
        n_revised="count_if(recorded_at < last_recorded_at)",
        **FEATURE_AGGREGATES,
        dropped_out=f"max(any_semester) < {horizon}",
    )


def _compute_features_by_student(
    df: DataFrame, records: DataFrame, timestamp_col: str, horizon: int
) -> DataFrame:
    """Compute features by shuffling both inputs once on ``student_id``; the remaining work is partition-local."""
    queries_df = df.repartition("student_id").selectExpr(
        "student_id",
        f"{timestamp_col} AS _moment",
        "struct(*) AS _row",
        "monotonically_increasing_id() AS _number",
    )
    as_of_df = as_of_join_by_entity(
        queries_df,
        summarize_record_marks(records),
        SEMESTER_KEY,
        "_moment",
        RECORD_RECENCY,
    )
    features_df = _aggregate_features(
        as_of_df, ["student_id", "_number", "_row"], horizon
    )
    return features_df.select("_row.*", *features_df.columns[3:])


def _compute_features_for_skewed_ids(
    df: DataFrame, records: DataFrame, timestamp_col: str, horizon: int
) -> DataFrame:
    """Compute features by shuffling each timestamp once per semester, so one student can span many tasks."""
    join_keys = ["student_id", timestamp_col]
    # Both join sides get a fresh shuffle, which lets adaptive query execution split the partitions of skewed IDs.
    semesters_df = materialize(
        aggregate_by(records, SEMESTER_KEY, last_recorded_at="max(recorded_at)")
    )
    queries_df = materialize(
        df.select(*join_keys).distinct().join(semesters_df, "student_id")
    )
    as_of_df = as_of_join(
        queries_df,
        summarize_record_marks(records),
        SEMESTER_KEY,
        timestamp_col,
        RECORD_RECENCY,
    )
    return df.join(_aggregate_features(as_of_df, join_keys, horizon), join_keys, "left")


def with_point_in_time_features(
    df: DataFrame,
    records: DataFrame,
    timestamp_col: str,
    horizon: int = PROGRAMME_SEMESTERS,
) -> DataFrame:
    """Add the dropout label and features computed from each student's latest records as of the row's ``timestamp_col``.

    ``n_semesters`` counts those records, and ``n_revised`` counts the ones corrected later. Only ``n_revised`` and
    ``dropped_out`` depend on later records. If no record matches, sums and counts are 0 and other features are null.
    """
    skewed_ids_df = find_skewed_ids([df, records], "student_id")
    if skewed_ids_df is None:
        features_df = _compute_features_by_student(df, records, timestamp_col, horizon)
    else:
        non_skewed_dfs, skewed_dfs = (
            [
                input_df.join(skewed_ids_df, "student_id", join_type).select(
                    *input_df.columns
                )
                for input_df in (df, records)
            ]
            for join_type in ("left_anti", "left_semi")
        )
        features_df = _compute_features_by_student(
            *non_skewed_dfs, timestamp_col, horizon
        ).unionByName(
            _compute_features_for_skewed_ids(*skewed_dfs, timestamp_col, horizon)
        )
    return with_columns(
        features_df, **{name: f"coalesce({name}, 0)" for name in _COUNT_COLUMNS}
    )
