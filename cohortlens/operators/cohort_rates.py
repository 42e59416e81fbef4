"""Dropout rates and trends by group. Students with an unknown outcome are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from cohortlens.operators.frames import (
    reindex_to_domain,
    with_columns,
    unpivot_columns,
    aggregate_by,
)
from cohortlens.operators.ranking import with_row_number, number_rows

# Income bands from lowest to highest.
INCOME_BANDS = ("BPL", "LIG", "MIG", "HIG")

VULNERABILITY_FLAGS = ("is_orphan", "is_first_gen", "has_guardian")


def compute_dropout_rates(students: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``n_students``, ``n_dropped`` and ``dropout_rate`` per group, excluding rows with a null grouping key."""
    return aggregate_by(
        students.filter(
            " AND ".join(
                f"{column} IS NOT NULL" for column in [*group_by, "dropped_out"]
            )
        ),
        group_by,
        n_students="count(*)",
        n_dropped="count_if(dropped_out)",
        dropout_rate="count_if(dropped_out) / count(*)",
    )


def rates_by_branch(students: DataFrame) -> DataFrame:
    """Rank branches by dropout rate. Branch names are free text, so their cardinality is unbounded."""
    ranked = number_rows(
        compute_dropout_rates(students, ["branch"]), [desc("dropout_rate"), "branch"]
    )
    return with_columns(ranked, position="CAST(position AS INT)")


def rates_by_income(students: DataFrame) -> DataFrame:
    """Return the four income bands in band order, each with its dropout rate and its rank by that rate."""
    rates = compute_dropout_rates(students, ["income_category"]).drop("n_dropped")
    bands = reindex_to_domain(rates, "income_category", INCOME_BANDS, n_students=0)
    return with_row_number(
        bands, [desc_nulls_last("dropout_rate"), "position"], "rate_rank"
    )


def rates_by_flag(
    students: DataFrame, flags: Sequence[str] = VULNERABILITY_FLAGS
) -> DataFrame:
    """Compute dropout and retention rates for each value of each flag in a single scan."""
    unpivoted = unpivot_columns(
        students, flags, "flag", "flag_value", keep=["dropped_out"]
    )
    return with_columns(
        compute_dropout_rates(unpivoted, ["flag", "flag_value"]),
        retained_rate="(n_students - n_dropped) / n_students",
    )


def rates_by_attendance_and_marks(students: DataFrame) -> DataFrame:
    """Compute outcome counts and dropout rates over integer bins of attendance percentage and marks."""
    binned = students.selectExpr(
        "floor(avg_attendance) AS attendance_cell",
        "floor(avg_ia_score) AS marks_cell",
        "dropped_out",
    )
    return compute_dropout_rates(binned, ["attendance_cell", "marks_cell"]).selectExpr(
        "attendance_cell",
        "marks_cell",
        "n_dropped",
        "n_students - n_dropped AS n_retained",
        "dropout_rate",
    )


def attendance_by_semester(history: DataFrame, students: DataFrame) -> DataFrame:
    """Compute mean attendance by semester and dropout outcome for the given ``students``."""
    return aggregate_by(
        history.join(students, "student_id", "left_semi"),
        ["dropped_out", "semester"],
        n_students="count(*)",
        n_values="count(attendance_pct)",
        mean_attendance="avg(attendance_pct)",
    )
