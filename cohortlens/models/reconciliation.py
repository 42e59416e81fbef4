"""Reconcile a model's fitted rows with the current source data for the same students.

Corrections and late results can arrive after a model has been trained. Retraining with new cohorts does not
update existing rows, so a student whose last semester arrived late would otherwise stay labelled as a dropout.
"""

from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal_list, literal, concat_matching_names
from cohortlens.models.encoding import (
    FEATURES,
    Encoding,
    no_nulls_predicate,
    with_features,
)
from cohortlens.models.lineage import ENROLLED, FITTED_ROWS_SCHEMA, PAST, FITTED_ROW_KEY
from cohortlens.operators.frames import with_columns

# Relative tolerance: well above the floating-point error from summation order, and well below any real correction.
VALUE_TOLERANCE = 1e-9

_IS_REVISED = f"status IN ({literal_list(('relabelled', 'corrected'))})"
IS_STALE = f"{_IS_REVISED} OR status = 'incomplete'"


def build_current_rows(
    past_df: DataFrame, enrolled_df: DataFrame, encoding: Encoding
) -> DataFrame:
    """Union both training tables, with each student's current values in a ``today`` struct in the model's ``encoding``."""

    def encode_rows(students: DataFrame, origin: str) -> DataFrame:
        encoded_df = with_features(
            with_columns(students, is_complete=no_nulls_predicate(students)), encoding
        )
        today_expr = "struct(is_complete, dropped_out, features) AS today"
        return encoded_df.selectExpr(
            f"{literal(origin)} AS origin", "student_id", today_expr
        )

    return encode_rows(past_df, PAST).union(encode_rows(enrolled_df, ENROLLED))


def _feature_changed_expr(index: int) -> str:
    old_value = f"get(features, {index})"
    new_value = f"get(today.features, {index})"
    return f"abs({new_value} - {old_value}) > {literal(VALUE_TOLERANCE)} * greatest(abs({old_value}), 1)"


def reconcile_fitted_rows(fitted_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add ``today``, ``changed_features`` (in model order) and the first matching ``status`` to each fitted row.

    * ``absent``: the student is no longer in the source tables, which is normal once a cohort is archived.
    * ``incomplete``: the student's row now contains a null, so it would be excluded from training.
    * ``relabelled``: the label has changed.
    * ``corrected``: a feature has changed.
    * ``unchanged``.

    Both sides have one row per student, so the single join has no key skew.
    """
    changed_expr = concat_matching_names(
        {name: _feature_changed_expr(index) for index, name in enumerate(FEATURES)}
    )
    joined_df = with_columns(
        fitted_df.join(current_df, FITTED_ROW_KEY, "left"),
        changed_features=f"IF(today.is_complete, {changed_expr}, '')",
    )
    status_expr = """CASE WHEN today IS NULL THEN 'absent' WHEN NOT today.is_complete THEN 'incomplete'
                     WHEN today.dropped_out <> dropped_out THEN 'relabelled'
                     WHEN changed_features <> '' THEN 'corrected' ELSE 'unchanged' END"""
    return with_columns(joined_df, status=status_expr)


def apply_corrections(reconciled_df: DataFrame, generation: int) -> DataFrame:
    """Update revised rows and tag them with ``generation``. Incomplete rows are dropped; absent students are kept."""
    updated_df = with_columns(
        reconciled_df.filter("status <> 'incomplete'"),
        generation=f"IF({_IS_REVISED}, {generation}, generation)",
        **{
            name: f"IF({_IS_REVISED}, today.{name}, {name})"
            for name in ("dropped_out", "features")
        },
    )
    return updated_df.select(*FITTED_ROWS_SCHEMA.names)
