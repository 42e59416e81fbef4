"""Tests for streaming jobs with out-of-order input files, restarts and micro-batch replay."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cohortlens.models import knn
from cohortlens.models.saving import BEST_MODEL, save_model
from cohortlens.plans.inputs import load_training_features
from cohortlens.streaming import jobs, jobs_sql
from cohortlens.streaming.runner import Pace
from tests.builders import build_edge_case_tables, profile, score, write_tables
from tests.checks import assert_same_rows, collect_rows, run_sql

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def _delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = Path(output_dir).glob("*_progress/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _run_interrupted(spark, job, source, tmp_path):
    tables = build_edge_case_tables()
    output_dir = str(tmp_path / "outputs")
    events = tables.pop(source)
    data_dir = write_tables(tmp_path / "data", **tables, **{source: events[0::3]})
    write_tables(tmp_path / "data", **{source: events[1::3]})
    job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)

    _delete_last_commit(output_dir)
    write_tables(tmp_path / "data", **{source: events[2::3] + events[:10]})
    return job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (jobs.stream_student_features, "semester_records"),
        (jobs.stream_current_risk, "risk_scores"),
        (jobs.stream_alerts, "risk_scores"),
        (jobs.stream_daily_tier_counts, "risk_scores"),
    ],
)
def test_output_after_restart_matches_batch_query(
    spark, awkward_dir, tmp_path, job, source
):
    expected = run_sql(awkward_dir, getattr(jobs_sql, job.__name__.upper()))
    assert_same_rows(_run_interrupted(spark, job, source, tmp_path), expected)


def test_requests_are_processed_exactly_once_and_rejections_stored_separately(
    spark, awkward_dir, tmp_path
):
    responses = _run_interrupted(
        spark, jobs.stream_score_requests, "scoring_requests", tmp_path
    )
    assert_same_rows(
        responses, collect_rows(jobs.stream_score_requests(spark, awkward_dir))
    )
    rejections = spark.read.parquet(
        str(tmp_path / "outputs" / "live_rejections" / "*")
    ).collect()
    assert len(rejections) == responses.filter("status = 'rejected'").count()
    assert ('{"age": 19', "payload") in {
        (row.payload, row.errors) for row in rejections
    }


def test_streaming_knn_distributed_search_matches_broadcast(
    spark, awkward_dir, store, monkeypatch
):
    save_model(
        store,
        knn.NearestNeighbours.fit_rows(load_training_features(spark, awkward_dir)),
        BEST_MODEL,
    )
    broadcast_rows = collect_rows(
        jobs.stream_score_requests(spark, awkward_dir, model_dir=store.root)
    )
    monkeypatch.setattr(knn, "MAX_SCORING_BROADCAST", 0)
    assert_same_rows(
        jobs.stream_score_requests(spark, awkward_dir, model_dir=store.root),
        broadcast_rows,
    )


def test_interval_trigger_picks_up_new_files(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data",
        student_profiles=[profile("S")],
        risk_scores=[score(1, "S", 0.9)],
    )

    def wait_for_batches(count):
        deadline = time.monotonic() + 300
        while len(list(store.versions("live_alerts"))) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_alerts,
            spark,
            data_dir,
            store.root,
            Pace(interval="200 milliseconds"),
        )
        try:
            wait_for_batches(1)
            write_tables(
                tmp_path / "data", risk_scores=[score(1, "S", 0.9), score(2, "S", 0.6)]
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(row.score_id for row in future.result().collect()) == [1, 2]


def test_state_store_defaults_to_rocksdb_and_leaves_session_conf_unset(
    spark, small_dir, store
):
    jobs.stream_daily_tier_counts(spark, small_dir, store.root)
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.root, "daily_tier_counts_progress/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
