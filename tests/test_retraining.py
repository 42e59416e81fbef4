"""Models are saved with their training data, and retrained models are published atomically."""

import shutil

import pytest
from cohortlens.models.saving import BEST_MODEL, load_model, save_model
from cohortlens.plans import inputs, republishing
from cohortlens.plans.dashboard import dashboard_refresh
from cohortlens.plans.republishing import (
    PublishRun,
    model_lineage,
    retrain_and_republish,
    read_served_results,
)
from cohortlens.sources.risk_tables import SCORED_RISK
from cohortlens.sources.store import Store
from tests.builders import past_student, profile, record, write_tables
from tests.checks import assert_same_rows, collect_rows

# Historical training data in which only the orphans dropped out.
PAST_STUDENTS = [
    past_student(f"S{n}", n % 2 == 0, is_orphan=n % 2 == 0) for n in range(60)
]


def _write_cohort(directory, prefix, past=(), **dropout_fields):
    """Write 60 students for 2022 and 20 for 2023. Every second one drops out and has ``dropout_fields`` set."""
    records = [
        record(
            n,
            f"{prefix}{n}",
            2 if n % 2 else 6,
            day=400 * (n >= 60),
            **(dropout_fields if n % 2 else {}),
        )
        for n in range(80)
    ]
    profiles = [profile(f"{prefix}{n}") for n in range(80)]
    return write_tables(
        directory,
        past_students=list(past),
        semester_records=records,
        student_profiles=profiles,
    )


@pytest.fixture
def data_dir(tmp_path):
    return _write_cohort(tmp_path / "first", "S", PAST_STUDENTS, attendance_pct=30)


def _sizes(promotion_df):
    return [
        (row.n_train, row.in_service)
        for row in promotion_df.orderBy(promotion_df.candidate.desc()).collect()
    ]


def test_failure_before_commit_keeps_previous_model_and_results(
    spark, data_dir, store, monkeypatch
):
    previous_results = collect_rows(
        retrain_and_republish(spark, data_dir, store.root, [PublishRun()]).drop(
            "run_no"
        )
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(republishing, "save_model_results", raise_interrupt)
        retrain_and_republish(spark, data_dir, store.root, [PublishRun(2022)])
    assert len(store.files.names_in(f"{store.root}/{SCORED_RISK}")) == 2
    assert_same_rows(read_served_results(store), previous_results)
    assert load_model(store).lineage.n_students == 60


def test_retraining_fails_for_model_saved_without_training_data(spark, data_dir, store):
    save_model(
        store, inputs.fit_baseline(Store(spark), data_dir).classifier, BEST_MODEL
    )
    with pytest.raises(ValueError, match="without its fitted rows"):
        retrain_and_republish(spark, data_dir, store.root, [PublishRun(2022)])
