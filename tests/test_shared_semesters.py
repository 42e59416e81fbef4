"""Publish runs over the same records reuse one stored version of the semester table."""

import pytest

from cohortlens.plans.republishing import Publisher, PublishRun
from cohortlens.sources.risk_tables import (
    RISK_BY_STUDENT,
    SEMESTERS_BY_STUDENT,
    RiskTables,
)
from tests.builders import profile, random_past_students, record, write_tables


@pytest.fixture
def data_dir(tmp_path):
    past_students = random_past_students(40)
    profiles = [profile(f"S{n}") for n in range(20)]
    records = [
        record(n, f"S{n}", 2 if n % 2 else 6, day=400 * (n >= 10)) for n in range(20)
    ]
    return write_tables(
        tmp_path / "tables",
        past_students=past_students,
        student_profiles=profiles,
        semester_records=records,
    )


def _count_versions(store):
    return [
        len(list(store.versions(name)))
        for name in (RISK_BY_STUDENT, SEMESTERS_BY_STUDENT)
    ]


def test_semesters_are_rewritten_only_after_stored_table_changes(data_dir, store):
    publisher = Publisher(store, data_dir, 2023)
    tables = RiskTables(store)
    for run in (PublishRun(), PublishRun(2022)):
        publisher.carry_out(run)
    semesters = sorted(tables.semesters().collect())
    assert _count_versions(store) == [2, 1] and len(semesters) == 20

    tables.ledger().upsert(tables.semesters().replace("S1", "S99"))
    publisher.carry_out(PublishRun())
    assert sorted(tables.semesters().collect()) == semesters


def test_publisher_keeps_semesters_and_features_partitioned_by_student(data_dir, store):
    publisher = Publisher(store, data_dir, 2023)
    for df in (publisher._semesters.rows, publisher.features):
        student_counts = df.groupBy("student_id").count()
        assert (
            "Exchange"
            not in student_counts._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(student_counts.collect()) == sorted(
            (f"S{n}", 1) for n in range(20)
        )
