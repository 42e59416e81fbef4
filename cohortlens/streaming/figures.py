"""Compute per-student semester metrics in a single streaming aggregation.

The metrics depend on the latest record for each semester, but update mode does not support
aggregating by semester and then again by student. Instead, each state entry has one slot per
semester in a span of consecutive semesters. Entries are fixed-size and partially aggregated before
the shuffle, regardless of how many records an id has. A programme fits in one span; out-of-range
semester numbers create additional spans, which are merged on read.
"""

from pyspark.sql import DataFrame

from cohortlens.operators.frames import aggregate_by
from cohortlens.operators.history import RECORD_RECENCY, summarize_record_marks

SEMESTERS_PER_SPAN = 8
SPAN_KEY = ("student_id", "span")


def aggregate_by_span(records_df: DataFrame) -> DataFrame:
    """Compute counts, sums and min/max values over the latest semester records for each student and span."""
    slotted_df = summarize_record_marks(records_df).selectExpr(
        "student_id",
        f"floor(semester / {SEMESTERS_PER_SPAN}) AS span",
        f"pmod(semester, {SEMESTERS_PER_SPAN}) AS slot",
        f"struct({', '.join(RECORD_RECENCY)}, semester, attendance_pct, subjects_failed, fee_defaulted) AS record",
    )
    slot_exprs = ", ".join(
        f"max(record) FILTER (WHERE slot = {slot})"
        for slot in range(SEMESTERS_PER_SPAN)
    )
    latest_df = aggregate_by(
        slotted_df, SPAN_KEY, semesters=f"array_compact(array({slot_exprs}))"
    )
    return latest_df.selectExpr(
        "*", "array_compact(semesters.attendance_pct) AS attendance"
    ).selectExpr(
        *SPAN_KEY,
        "size(semesters) AS n_semesters",
        "size(attendance) AS n_attendance",
        "aggregate(attendance, 0D, (total, value) -> total + value) AS total_attendance",
        "array_min(attendance) AS min_attendance",
        "try_element_at(attendance, -1) AS latest_attendance",
        "aggregate(semesters, 0L, (total, own) -> total + own.subjects_failed) AS total_subjects_failed",
        "size(filter(semesters, own -> own.fee_defaulted)) AS fee_defaults_count",
        "array_max(semesters.semester) AS semesters_completed",
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge the per-span aggregates into one row of metrics per student."""
    return aggregate_by(
        spans_df,
        ["student_id"],
        n_semesters="sum(n_semesters)",
        avg_attendance="try_divide(sum(total_attendance), sum(n_attendance))",
        min_attendance="min(min_attendance)",
        latest_attendance="max_by(latest_attendance, span) FILTER (WHERE n_attendance > 0)",
        total_subjects_failed="sum(total_subjects_failed)",
        fee_defaults_count="sum(fee_defaults_count)",
        semesters_completed="max(semesters_completed)",
    )
