"""Check the physical plan properties that jobs need in order to scale to large, skewed cohorts."""

import re

import pytest

from cohortlens.catalog import JOBS
from cohortlens.operators import listings
from cohortlens.plans import inputs
from cohortlens.runtime import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _get_scanned_columns(plan, table):
    (schema,) = set(
        re.findall(
            rf"{table}\.parquet\].*?ReadSchema: struct<(.*?)>\n", plan, re.DOTALL
        )
    )
    return set(re.findall(r"(\w+):", schema))


@pytest.mark.parametrize("current", [inputs.semesters, inputs.latest_scores])
def test_logs_are_partially_deduplicated_before_single_shuffle(
    spark, small_dir, plan_of, current
):
    plan = plan_of(current(spark, small_dir))
    before_shuffle, _ = re.split(r"\(\d+\) Exchange", plan)
    assert re.search(r"WindowGroupLimit\n.*\n.*, 1, Partial", before_shuffle)


def test_feature_table_shuffles_records_once_after_partial_aggregation(
    spark, small_dir, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(inputs.features(spark, small_dir))
    assert (
        re.findall(r"Arguments: hashpartitioning\((\w+)#\d+, \d+\)", plan)
        == ["student_id"] * 2
    )
    _, between_shuffles, _ = re.split(r"\(\d+\) Exchange", plan)
    assert (
        "semester_records" in between_shuffles
        and "partial_max(struct(recorded_at" in between_shuffles
    )


def test_subject_score_arrays_are_not_shuffled(spark, small_dir, plan_of):
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput.*", plan_of(inputs.semesters(spark, small_dir))
    )
    assert "subjects_failed" in shuffle_input and "subject_scores" not in shuffle_input


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS["route_by_row"](spark, small_dir))
    key_columns = {"record_id", "student_id", "semester", "recorded_at"}
    assert _get_scanned_columns(plan, "semester_records") == key_columns | {
        "fee_delay_days"
    }
    assert "branch" not in _get_scanned_columns(plan, "student_profiles")
    assert "IsNotNull(probability)" in plan
    assert _get_scanned_columns(
        plan_of(JOBS["roc_auc"](spark, small_dir)), "semester_records"
    ) == {"student_id", "semester"}


def test_payload_is_parsed_once_despite_filters(spark, small_dir, plan_of):
    assert (
        plan_of(JOBS["fill_request_defaults"](spark, small_dir)).count("from_json") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "actions_detailed",
        "alert_feed",
        "assign_student_ids",
        "decision_tree_scores",
        "naive_bayes_scores",
        "parse_uploads",
        "period_risk",
        "score_forms",
        "student_detail",
        "student_explorer",
        "threshold_sweep",
        "tier_transitions",
        "warning_lead_time",
    ],
)
def test_large_jobs_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


def test_student_id_filter_is_pushed_down_to_every_scan(spark, small_dir, plan_of):
    plan = plan_of(
        JOBS["student_drilldown"](spark, small_dir, student_ids=["STU00042"])
    )
    filters = re.findall(r"PushedFilters: .*", plan)
    assert len(filters) == 3 and all(
        "EqualTo(student_id,STU00042)" in pushed for pushed in filters
    )


@pytest.mark.parametrize(
    "name", ["score_requests", "score_uploads", "score_uploads_with_proxies"]
)
def test_returned_predictions_are_not_recomputed(spark, small_dir, plan_of, name):
    assert "EXP(" not in plan_of(JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", ["alert_feed", "student_explorer"])
def test_bloom_filter_prunes_records_before_aggregation(
    spark, small_dir, plan_of, monkeypatch, name
):
    plans = []
    original_number_rows = listings.number_rows

    def capture_plan(df, order, **kwargs):
        plans.append(plan_of(df))
        return original_number_rows(df, order, **kwargs)

    monkeypatch.setattr(listings, "number_rows", capture_plan)
    JOBS[name](spark, small_dir)
    node_after_scan = re.search(
        r"semester_records\.parquet\].*?\n\n(.*?)\n\n", plans[0], re.DOTALL
    )[1]
    assert ") Filter" in node_after_scan and "might_contain(" in node_after_scan
    assert (
        spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.numBits", None) is None
    )
