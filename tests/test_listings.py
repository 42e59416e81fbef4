import json
from pathlib import Path

import pytest

from cohortlens.operators import listings
from cohortlens.operators.listings import CohortFilter, PageRequest
from cohortlens.plans import (
    counseling,
    counseling_sql,
    listings_sql,
    reports,
    reports_sql,
)
from cohortlens.plans.dashboard import dashboard_refresh
from cohortlens.plans.listings import (
    list_students,
    student_cards,
    student_detail,
    student_drilldown,
    student_explorer,
)
from tests.builders import profile, record, score, write_tables
from tests.checks import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def cohort_dir(tmp_path_factory):
    """Write a cohort of 50 students in which student n has a dropout probability of n / 50."""
    ids = {number: f"STU{number:05d}" for number in range(1, 51)}
    return write_tables(
        tmp_path_factory.mktemp("cohort"),
        student_profiles=[
            profile(student_id, branch=None if number == 1 else "Civil")
            for number, student_id in ids.items()
        ],
        risk_scores=[
            score(number, student_id, number / 50) for number, student_id in ids.items()
        ],
        semester_records=[record(1, ids[50], 1, attendance_pct=54.5)],
    )


def test_search_is_unanchored_case_insensitive_regex(spark, cohort_dir):
    page_df = list_students(
        spark, cohort_dir, pages=[PageRequest(search="stu0+4.", offset=2, limit=2)]
    )
    assert [(row.position, row.student_id, row.total) for row in page_df.collect()] == [
        (3, "STU00042", 10),
        (4, "STU00043", 10),
    ]


def test_empty_filters_are_ignored_and_empty_page_reports_total(spark, cohort_dir):
    page_requests = [
        PageRequest(tier="", track="", search="", offset=50),
        PageRequest(tier="high"),
    ]
    pages_df = list_students(spark, cohort_dir, pages=page_requests).select(
        "listing", "position", "total", "student_id"
    )
    assert sorted(map(tuple, pages_df.collect())) == [(1, 0, 50, None), (2, 0, 0, None)]


def test_deep_pagination_matches_shallow_pagination(
    spark, many_partitions, cohort_dir, monkeypatch
):
    page_requests = [
        PageRequest(offset=30, limit=15),
        PageRequest(tier="High", offset=10),
    ]
    shallow_rows = collect_rows(list_students(spark, cohort_dir, pages=page_requests))
    monkeypatch.setattr(listings, "SHALLOW_ROWS", 0)
    assert_same_rows(
        list_students(spark, cohort_dir, pages=page_requests), shallow_rows
    )


@pytest.mark.parametrize("paging", [{"limit": 0}, {"limit": 501}, {"offset": -1}])
def test_rejects_invalid_limit_or_offset(paging):
    with pytest.raises(ValueError, match=next(iter(paging))):
        PageRequest(**paging)


@pytest.mark.parametrize(
    ("min_tier", "expected"),
    [("Low", 50), ("Critical", 13), ("High", 26), ("critical", 26)],
)
def test_unknown_min_tier_defaults_to_high(spark, cohort_dir, min_tier, expected):
    alerts = (
        counseling.alert_feed(spark, cohort_dir, min_tier=min_tier)
        .orderBy("alert_rank")
        .collect()
    )
    assert [row.total_alerts for row in alerts] == [expected] * expected
    assert alerts[0].student_id == "STU00050"


@pytest.mark.parametrize(
    ("cohort", "search", "expected"),
    [
        (CohortFilter(), None, 50),
        (CohortFilter(branches=["Civil"]), "", 49),
        (CohortFilter(tiers=[]), None, 0),
        (CohortFilter(tiers=[]), "0001$", 1),
    ],
)
def test_empty_filter_list_matches_nothing_unless_search_overrides_it(
    spark, cohort_dir, cohort, search, expected
):
    assert (
        student_explorer(spark, cohort_dir, cohort=cohort, search=search).count()
        == expected
    )


def test_looks_up_students_by_exact_id(spark, cohort_dir):
    student_ids = ["STU00050", "stu00050", "STU00050"]
    details_df = student_detail(spark, cohort_dir, student_ids=student_ids).select(
        "student_id", "found", "avg_attendance"
    )
    assert sorted(map(tuple, details_df.collect())) == [
        ("STU00050", True, 54.5),
        ("stu00050", False, None),
    ]
    assert [
        row.attendance_pct
        for row in student_drilldown(
            spark, cohort_dir, student_ids=student_ids
        ).collect()
    ] == [54.5]


def test_student_cards_format_values_for_display(spark, cohort_dir):
    cards = {row.student_id: row for row in student_cards(spark, cohort_dir).collect()}
    critical_card = cards["STU00050"]
    new_student_card = cards["STU00001"]
    assert (
        critical_card.probability_text,
        critical_card.attendance_text,
        critical_card.marks_text,
    ) == ("100.0%", "55%", "25.0/40")
    assert critical_card.next_steps.startswith(
        "Meet the student at once; Find a mentor"
    )
    assert (
        new_student_card.orphan,
        new_student_card.guardian,
        new_student_card.attendance_text,
    ) == ("No", "Yes", None)
    assert (
        new_student_card.next_steps
        == "Follow progress as usual; Look again next semester"
    )


def test_listings_read_published_risk_table_without_source_tables(
    spark, awkward_dir, store
):
    counseling.publish_risk_table(spark, awkward_dir, store.root)
    sql_by_job = {
        counseling.alert_feed: counseling_sql.ALERT_FEED,
        list_students: listings_sql.LIST_STUDENTS,
        reports.risk_summary: reports_sql.RISK_SUMMARY,
    }
    for job, statement in sql_by_job.items():
        assert_same_rows(
            job(spark, "no such folder", risk_dir=store.root),
            run_sql(awkward_dir, statement),
        )


def test_exported_json_matches_risk_table_rows(spark, awkward_dir):
    exported = collect_rows(counseling.export_risk_json(spark, awkward_dir))
    assert [json.loads(row.pop("record")) for row in exported] == exported
    assert_same_rows(
        exported,
        run_sql(awkward_dir, counseling_sql.PUBLISH_RISK_TABLE).select(range(10)),
    )


def test_alerts_store_actions_as_array_and_worklists_are_partitioned_by_recipient(
    spark, cohort_dir, store
):
    counseling.alert_feed(spark, cohort_dir, store.root)
    counseling.recipient_worklists(spark, cohort_dir, store.root)
    top_alert = spark.read.json(store.path("alerts")).filter("alert_rank = 1").first()
    assert top_alert.actions == [
        "urgent_meeting",
        "subject_mentor",
        "attendance_counseling",
        "study_group",
    ]
    partitions = {
        path.name for path in Path(store.path("worklists")).glob("recipient=*")
    }
    assert partitions == {"recipient=standard_review", "recipient=subject_mentors"}


def test_dashboard_filter_applies_to_charts_but_not_kpis(spark, awkward_dir, store):
    manifest = dashboard_refresh(
        spark, awkward_dir, store.root, cohort=reports.IN_COUNSELING
    ).collect()
    row_counts = {f"{row.page}_{row.table_name}": row.n_rows for row in manifest}
    tables = {name: spark.read.parquet(store.path(name)) for name in row_counts}
    assert row_counts == {name: df.count() for name, df in tables.items()}
    assert (
        len(row_counts),
        row_counts["models_top_features"],
        row_counts["models_metric_profiles"],
    ) == (16, 12, 3 * 5)
    assert_same_rows(
        tables["overview_tiers"], run_sql(awkward_dir, reports_sql.TIER_DISTRIBUTION)
    )
    kpis_df = tables["overview_key_figures"].drop("avg_risk_text")
    assert_same_rows(kpis_df, run_sql(awkward_dir, reports_sql.RISK_SUMMARY))
