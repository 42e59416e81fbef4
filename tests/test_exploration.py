import pyarrow.parquet as pq
import pytest

from cohortlens.operators import distributions
from cohortlens.plans import exploration, exploration_sql
from cohortlens.schemas import FEATURE_TABLE, PROFILES
from tests.builders import past_student, table
from tests.checks import assert_same_rows, run_sql


def _students(spark, *students):
    return table(spark, "past_students", list(students))


def test_summary_interpolates_quartiles_and_includes_all_null_columns(
    spark, many_partitions
):
    ages = {"A": 16, "B": 17, "C": 17, "D": 23}
    students = [
        past_student(name, age=age, avg_attendance=None, min_attendance=None)
        for name, age in ages.items()
    ]
    students[0]["min_attendance"] = 5.0
    summary = {
        row[0]: row[1:]
        for row in distributions.describe_numeric_columns(
            _students(spark, *students)
        ).collect()
    }
    assert summary["age"] == pytest.approx(
        (4, 18.25, 10.25**0.5, 16, 16.75, 17, 18.5, 23)
    )
    assert summary["min_attendance"] == (1, 5, None, 5, 5, 5, 5, 5)
    assert summary["avg_attendance"] == (0, *[None] * 7)


def test_histogram_centers_constant_column_in_unit_range(spark):
    bins = distributions.histograms(
        _students(spark, past_student("A"), past_student("B", None)), ["avg_attendance"]
    )
    rows = bins.orderBy("bin").collect()
    assert (rows[0].bin_low, rows[-1].bin_high) == (74.5, 75.5)
    assert [row.n_students for row in rows] == [0] * 15 + [1] + [0] * 14


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    students = _students(
        spark,
        past_student("A", avg_attendance=0.1, avg_ia_score=1.0),
        past_student("B", avg_attendance=0.1, avg_ia_score=2.0),
        past_student("C", avg_attendance=0.7, avg_ia_score=None),
    )
    matrix = {
        row[:2]: row[2:] for row in distributions.correlations(students).collect()
    }
    assert len(matrix) == 64
    assert matrix["avg_attendance", "avg_attendance"] == (3, 1.0)
    assert (
        matrix["avg_attendance", "avg_ia_score"]
        == matrix["avg_ia_score", "avg_attendance"]
        == (2, None)
    )


def test_report_outputs_match_reference_sql(spark, awkward_dir, store, tmp_path):
    exploration.exploration_report(spark, awkward_dir, store.root)
    pq.write_table(
        store.read_csv("features", FEATURE_TABLE).toArrow(),
        tmp_path / "past_students.parquet",
    )
    expected = {
        "numeric_summary": run_sql(tmp_path, exploration_sql.DESCRIBE_FEATURES),
        "dropout_rate_by_branch": run_sql(
            tmp_path, exploration_sql.DROPOUT_RATE_BY_BRANCH
        ),
        "dropout_rate_by_income": run_sql(
            tmp_path, exploration_sql.DROPOUT_RATE_BY_INCOME
        ),
        "dropout_rate_by_flag": run_sql(tmp_path, exploration_sql.DROPOUT_RATE_BY_FLAG),
        "histograms": run_sql(tmp_path, exploration_sql.HISTOGRAM_BY_OUTCOME),
        "correlations": run_sql(tmp_path, exploration_sql.CORRELATION_MATRIX),
        "attendance_trend": run_sql(awkward_dir, exploration_sql.ATTENDANCE_TREND),
    }
    for name, rows in expected.items():
        assert_same_rows(store.read_csv(name, spark.createDataFrame(rows).schema), rows)
    expected_preview = run_sql(
        awkward_dir, "FROM student_profiles ORDER BY student_id LIMIT 5"
    )
    assert_same_rows(store.read_csv("profile_preview", PROFILES), expected_preview)
