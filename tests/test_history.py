import pytest

from cohortlens.operators import history
from cohortlens.operators.scorecard import with_period_risk
from tests.builders import profile, record, table


def _semesters(spark, *records):
    return history.get_current_semesters(
        table(spark, "semester_records", list(records))
    )


@pytest.fixture
def three_semesters(spark):
    return _semesters(
        spark,
        record(3, "S", 3, attendance_pct=60.0, subject_scores=[18.0], fee_delay_days=5),
        record(
            1,
            "S",
            1,
            attendance_pct=50.0,
            subject_scores=[13.9, 16.1],
            fee_delay_days=60,
        ),
        record(
            2,
            "S",
            2,
            attendance_pct=40.0,
            subject_scores=[12.0, 12.0, 12.0],
            fee_delay_days=61,
        ),
    )


def test_subject_score_aggregates_ignore_nulls(spark):
    score_lists = [[13.9, 14.0, None, 20.0, 30.0, 22.1], [None], [], None]
    records = [
        record(i, "S", i, subject_scores=scores) for i, scores in enumerate(score_lists)
    ]
    semesters_df = _semesters(spark, *records).orderBy("semester")
    actual = semesters_df.select(
        "num_subjects", "avg_ia_score", "min_ia_score", "subjects_failed"
    ).collect()
    assert [tuple(row) for row in actual] == [
        (5, 20.0, 13.9, 1),
        *[(0, None, None, 0)] * 3,
    ]


def test_deduplication_keeps_entire_latest_record_with_highest_id_as_tiebreaker(spark):
    deduplicated_df = _semesters(
        spark,
        record(9, "S", 1, day=0),
        record(2, "S", 1, day=5),
        record(3, "S", 1, day=5, attendance_pct=None),
        record(3, "S", 1, day=5, attendance_pct=None),
    )
    assert [
        (row.record_id, row.attendance_pct) for row in deduplicated_df.collect()
    ] == [(3, None)]


def test_computes_backlog_fee_default_and_risk_per_semester(spark, three_semesters):
    profiles_df = table(spark, "student_profiles", [profile("S")])
    periods = (
        with_period_risk(history.build_semester_history(three_semesters), profiles_df)
        .orderBy("semester")
        .collect()
    )
    assert [row.cumulative_backlog for row in periods] == [1, 4, 4]
    assert [row.fee_defaulted for row in periods] == [False, True, False]
    assert [row.period_risk for row in periods] == [0.08, 0.68, 0.18]


def test_aggregates_features_for_single_student(three_semesters):
    expected = {
        "avg_attendance": 50,
        "min_attendance": 40,
        "latest_attendance": 60,
        "avg_ia_score": 15,
        "total_subjects_failed": 4,
        "max_cumulative_backlog": 4,
        "fee_defaults_count": 1,
        "avg_fee_delay": 42,
        "max_fee_delay": 61,
        "semesters_completed": 3,
        "dropped_out": True,
    }
    assert (
        history.aggregate_student_features(three_semesters)
        .select(*expected)
        .first()
        .asDict()
        == expected
    )
    assert (
        not history.aggregate_student_features(three_semesters, horizon=3)
        .first()
        .dropped_out
    )


def test_superseded_exit_event_does_not_truncate_history(spark):
    semesters_df = _semesters(
        spark,
        record(1, "S", 1, exit_event=True),
        record(2, "S", 1, day=1, exit_event=None),
        record(3, "S", 2, exit_event=True),
        record(4, "S", 3, exit_event=True),
        record(5, "S", 5),
    )
    assert sorted(
        (row.semester, row.semesters_cut)
        for row in history.truncate_after_withdrawal(semesters_df).collect()
    ) == [
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("n_semesters", [0, 3, history.MAX_SEMESTER_SLOTS + 1])
def test_aggregate_deduplication_matches_sort_based_deduplication(
    spark, many_partitions, n_semesters
):
    record_ids = range(9 * n_semesters)
    rows = [
        record(
            n, "AAAB"[n % 4], n % n_semesters - 1, day=n % 2, attendance_pct=n or None
        )
        for n in record_ids
    ]
    records_df = table(spark, "semester_records", rows + rows[:5]).repartition(4)
    actual_df = history.semesters_by_student(records_df)
    assert sorted(actual_df.collect()) == sorted(
        history.get_current_semesters(records_df).select(actual_df.columns).collect()
    )
