import random
from datetime import timedelta

import pyarrow as pa
import pytest

from cohortlens.models.encoding import select_training_rows
from cohortlens.models.lineage import ENROLLED, Lineage
from cohortlens.models.saving import (
    BEST_MODEL,
    CLASSIFIER_TYPES,
    SavedModel,
    save_model,
)
from cohortlens.operators import as_of
from cohortlens.operators.as_of import as_of_join
from cohortlens.operators.point_in_time import with_point_in_time_features
from cohortlens.plans.backtests import point_in_time_backtest
from cohortlens.runtime import session_settings
from tests.builders import (
    START,
    past_student,
    profile,
    record,
    score,
    table,
    write_tables,
)
from tests.checks import assert_same_rows


def test_point_in_time_join_shuffles_each_side_once_and_preserves_duplicate_timestamps(
    spark, monkeypatch
):
    record_rows = [
        record(n, "S", n % 3 + 1, day=10 * n, subject_scores=[5.0]) for n in range(1, 7)
    ]
    score_rows = [score(day, "S", None, day) for day in (5, 10, 35, 35, 70)] + [
        score(1, "T", 0.5)
    ]
    records_df = table(spark, "semester_records", record_rows * 2)
    scores_df = table(spark, "risk_scores", score_rows)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = with_point_in_time_features(scores_df, records_df, "scored_at")
        assert (
            features_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 2
        )
        features = features_df.toArrow()
    assert sorted(features["total_subjects_failed"].to_pylist()) == [0, 0, 1, 3, 3, 3]
    monkeypatch.setattr(as_of, "BUSY_ROWS", 0)
    assert_same_rows(
        with_point_in_time_features(scores_df, records_df, "scored_at"), features
    )


def test_as_of_join_spreads_skewed_key_across_partitions(spark, many_partitions):
    rng = random.Random(0)

    def make_events(count, time_col):
        timestamps = (
            START + timedelta(hours=6 * rng.randrange(1200)) for _ in range(count)
        )
        return [
            {"id": rng.choice("aaaaaaab"), time_col: ts, "number": number}
            for number, ts in enumerate(timestamps)
        ]

    log = make_events(500, "since")
    queries = make_events(2000, "asked")
    dfs = (spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (queries, log))
    joined_df = as_of_join(*dfs, ["id"], "asked", ["since", "number"])
    actual = joined_df.selectExpr(
        "number", "coalesce(entry.number, -1) AS seen", "spark_partition_id() AS task"
    )
    actual = actual.toPandas()

    def find_latest_match(query):
        candidates = (
            row
            for row in log
            if row["id"] == query["id"] and row["since"] <= query["asked"]
        )
        return max(
            ((row["since"], row["number"]) for row in candidates), default=(None, -1)
        )[1]

    assert list(actual.sort_values("number")["seen"]) == list(
        map(find_latest_match, queries)
    )
    assert actual["task"].value_counts().max() < len(queries) / 3


def test_hindsight_backtest_detects_dropouts_missed_with_point_in_time_features(
    spark, tmp_path, store
):
    past_students = [
        past_student(f"L{n}", n < 20, min_attendance=20 if n < 20 else 80)
        for n in range(40)
    ]
    train_df = select_training_rows(table(spark, "past_students", past_students))
    lineage = Lineage.begin(store, train_df, ENROLLED)
    save_model(
        store,
        SavedModel(
            CLASSIFIER_TYPES["Decision Tree"].fit_rows(train_df), lineage=lineage
        ),
        BEST_MODEL,
    )

    records = [
        *[record(1, "absent at once", 1, attendance_pct=20)] * 2,
        record(2, "absent later", 1),
        record(3, "absent later", 2, day=180, attendance_pct=20),
        record(4, "corrected", 1),
        record(5, "corrected", 1, day=30, attendance_pct=20),
        record(6, "stays", 1),
        record(7, "stays", 6, day=900),
        record(8, "L0", 1, attendance_pct=20),
        record(9, "no profile", 1),
    ]
    profiles = [
        profile(student_id)
        for student_id in ("absent at once", "absent later", "corrected", "stays", "L0")
    ]
    data_dir = write_tables(
        tmp_path / "tables", semester_records=records, student_profiles=profiles
    )
    metrics_df = point_in_time_backtest(spark, data_dir, model_dir=store.root)
    assert sorted(
        map(
            tuple,
            metrics_df.select(
                "semester", "knowledge", "tp", "fn", "tn", "roc_auc"
            ).collect(),
        )
    ) == [
        (1, "hindsight", 3, 0, 1, 1),
        (1, "on_arrival", 1, 2, 1, 0.6667),
        (2, "hindsight", 1, 0, 0, None),
        (2, "on_arrival", 1, 0, 0, None),
    ]
