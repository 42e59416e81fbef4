"""Previous models can be evaluated on the same students and redeployed atomically."""

import pytest
from cohortlens.functions.risk import TierThresholds
from cohortlens.models.saving import BEST_MODEL, save_tier_thresholds, save_model
from cohortlens.models.service import (
    load_deployment_history,
    get_previous_model_id,
    redeploy_model,
)
from cohortlens.plans import inputs
from cohortlens.plans.backtests import point_in_time_backtest
from cohortlens.plans.republishing import PublishRun, retrain_and_republish
from cohortlens.plans.rollback import model_history, roll_back_model
from cohortlens.sources.store import MissingOutputError
from tests.builders import past_student, profile, record, write_tables


@pytest.fixture
def data_dir(tmp_path):
    """Write tables where orphans drop out historically and in 2023 (20 students), but non-orphans do in 2022 (200)."""
    past_students = [
        past_student(f"P{n}", n % 2 == 0, is_orphan=n % 2 == 0) for n in range(60)
    ]
    profiles = [profile(f"S{n}", is_orphan=n % 2 == 0) for n in range(220)]
    records = [
        record(n, f"S{n}", 2 if (n % 2 == 0) == (n >= 200) else 6, day=400 * (n >= 200))
        for n in range(220)
    ]
    return write_tables(
        tmp_path / "tables",
        past_students=past_students,
        student_profiles=profiles,
        semester_records=records,
    )


def test_repeated_rollbacks_never_redeploy_rolled_back_model(data_dir, store):
    with pytest.raises(MissingOutputError):
        get_previous_model_id(store)
    first = inputs.save_baseline(store, data_dir)
    save_tier_thresholds(store, TierThresholds(critical=0.9))
    second, third = (save_model(store, first.classifier, BEST_MODEL) for _ in range(2))
    unreleased = save_model(store.draft(), first.classifier, BEST_MODEL)

    assert (
        redeploy_model(store, get_previous_model_id(store)).model_id == second.model_id
    )
    assert redeploy_model(store, get_previous_model_id(store)).cuts == TierThresholds(
        critical=0.9
    )
    expected = [model.model_id for model in (first, second, third, second, first)]
    assert [model.model_id for model in load_deployment_history(store)] == expected
    with pytest.raises(ValueError, match="none to go back to"):
        get_previous_model_id(store)
    with pytest.raises(ValueError, match="has served"):
        redeploy_model(store, unreleased.model_id)


def test_empty_input_has_model_history_but_no_rollback_changes(spark, tmp_path, store):
    empty_dir = write_tables(
        tmp_path / "empty", past_students=[], student_profiles=[], semester_records=[]
    )
    retrain_and_republish(spark, empty_dir, store.root, [PublishRun(2022)])
    assert roll_back_model(spark, empty_dir, store.root).isEmpty()
    assert [
        row.f1_score for row in model_history(spark, empty_dir, store.root).collect()
    ] == [0, 0, 0]
    assert point_in_time_backtest(spark, empty_dir, model_dir=store.root).isEmpty()
