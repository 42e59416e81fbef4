"""Tests that corrections and late-arriving records are applied to the training rows of an already fitted model."""

import pytest

from cohortlens.models.encoding import FEATURES
from cohortlens.models.saving import load_model
from cohortlens.plans import republishing
from cohortlens.plans.corrections import (
    STALE_ROWS_OUTPUT,
    audit_fitted_rows,
    refit_on_corrections,
)
from cohortlens.plans.republishing import (
    PublishRun,
    retrain_and_republish,
    read_served_results,
)
from cohortlens.sources.store import MissingOutputError
from tests.builders import past_student, profile, record, write_tables
from tests.checks import assert_same_rows, collect_rows

PAST_STUDENTS = [
    past_student(f"S{n}", n % 2 == 0, is_orphan=n % 2 == 0) for n in range(20)
]
PROFILES = [profile(f"S{n}") for n in range(12)]

# Eight students from the 2022 intake and four from 2023; the even-numbered students dropped out.
RECORDS = [record(n, f"S{n}", 6 if n % 2 else 2, day=400 * (n >= 8)) for n in range(12)]

LATER_RECORDS = [
    record(20, "S0", 6, day=500),
    *[record(21, "S1", 6, day=500, fee_delay_days=10)] * 2,
    record(22, "S2", 2, day=500, attendance_pct=None),
    record(23, "S3", 6, day=500),
    record(24, "S9", 6, day=500, attendance_pct=10.0),
]


@pytest.fixture
def later_dir(spark, tmp_path, store):
    """Publish a model trained on 28 rows, then return a directory of updated tables with one past student archived."""
    initial_tables = {
        "past_students": PAST_STUDENTS,
        "student_profiles": PROFILES,
        "semester_records": RECORDS,
    }
    retrain_and_republish(
        spark,
        write_tables(tmp_path / "earlier", **initial_tables),
        store.root,
        [PublishRun(2022)],
    )
    past_students = [
        PAST_STUDENTS[0] | {"age": 30, "branch": "Civil"},
        *PAST_STUDENTS[2:],
    ]
    updated_tables = initial_tables | {
        "past_students": past_students,
        "semester_records": RECORDS + LATER_RECORDS,
    }
    return write_tables(tmp_path / "later", **updated_tables)


def _collect_audit_findings(spark, data_dir, store):
    audit = audit_fitted_rows(spark, data_dir, store.root).filter(
        "status <> 'unchanged'"
    )
    return sorted(
        map(
            tuple,
            audit.select(
                "origin", "student_id", "status", "changed_features"
            ).collect(),
        )
    )


def test_detects_stale_rows_and_refits_atomically_and_idempotently(
    spark, later_dir, store, monkeypatch
):
    assert _collect_audit_findings(spark, later_dir, store) == [
        ("enrolled", "S0", "relabelled", ""),
        ("enrolled", "S1", "corrected", "avg_fee_delay,max_fee_delay"),
        ("enrolled", "S2", "incomplete", ""),
        ("past", "S0", "corrected", "age,branch_enc"),
        ("past", "S1", "absent", ""),
    ]
    stale_model = load_model(store)
    served_rows = collect_rows(read_served_results(store))

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(republishing, "publish_scored_cohort", raise_interrupt)
        refit_on_corrections(spark, later_dir, store.root)
    assert_same_rows(read_served_results(store), served_rows)
    assert not store.has(STALE_ROWS_OUTPUT)

    changes = refit_on_corrections(spark, later_dir, store.root).collect()
    assert len(changes) == 12 and {(row.n_train, row.n_stale) for row in changes} == {
        (27, 4)
    }
    refitted_model = load_model(store)
    assert (
        refitted_model.lineage.parent_id == stale_model.model_id
        and read_served_results(store).first().n_train == 27
    )
    latest_rows = refitted_model.lineage.rows(spark).filter("generation = 3").collect()
    revised = {(row.origin, row.student_id): row for row in latest_rows}
    assert set(revised) == {("enrolled", "S0"), ("enrolled", "S1"), ("past", "S0")}
    assert not revised["enrolled", "S0"].dropped_out
    assert revised["enrolled", "S1"].features[FEATURES.index("max_fee_delay")] == 10
    assert refitted_model.classifier.scaler.mean[
        FEATURES.index("max_fee_delay")
    ] == pytest.approx(10 / 27)
    assert _collect_audit_findings(spark, later_dir, store) == [
        ("past", "S1", "absent", "")
    ]

    rerun_changes = refit_on_corrections(spark, later_dir, store.root).collect()
    assert {(row.change, row.alert_to, row.n_stale) for row in rerun_changes} == {
        ("same", None, 0)
    }
    assert load_model(store).model_id == refitted_model.model_id


def test_students_moved_to_test_split_are_removed_from_training_rows(
    spark, later_dir, store
):
    refit_on_corrections(spark, later_dir, store.root, first_test_year=2022)
    assert [row.origin for row in load_model(store).lineage.rows(spark).collect()] == [
        "past"
    ] * 20


def test_refit_raises_when_model_is_missing(spark, small_dir, store):
    with pytest.raises(MissingOutputError):
        refit_on_corrections(spark, small_dir, store.root)
