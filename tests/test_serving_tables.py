"""Tests for the stored risk table: point lookups, shuffle-free drilldowns and incremental updates."""

import re
from pathlib import Path

import duckdb
import pytest

from cohortlens.explain.importance import FeatureRanking
from cohortlens.models.encoding import FEATURES
from cohortlens.models.saving import BEST_MODEL, CLASSIFIER_TYPES, save_model
from cohortlens.operators.frames import with_columns
from cohortlens.operators.risk_reports import (
    update_risk_totals,
    risk_totals,
    summarize_risk,
    summarize_totals,
)
from cohortlens.plans import inputs, listings, rescoring, scoring
from cohortlens.plans.rescoring import (
    RISK_ALERTS,
    RISK_ALERTS_OUTPUT,
    LiveRiskTable,
    rescore_on_new_records,
)
from cohortlens.runtime import materialize, session_settings
from cohortlens.schemas import ASSESSMENT
from cohortlens.sources.buckets import choose_bucket_count
from cohortlens.sources.feed import AppendOnlyTable
from cohortlens.sources.key_order import BatchKeys
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.ledger import SemesterLedger
from cohortlens.sources.risk_tables import RISK_BY_STUDENT, RiskTables
from cohortlens.sources.store import OutputMismatchError, Store
from tests.builders import past_student, profile, record, table, write_tables
from tests.checks import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def served(spark, large_dir):
    """Return a store with the risk and semester tables for about 40,000 students."""
    store = Store(spark)
    listings.publish_risk_table(spark, large_dir, store.root)
    listings.prepare_drilldown(spark, large_dir, store.root)
    return store


@pytest.fixture
def as_if_large(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def _collect_with_scan_metrics(df):
    """Return the collected rows, the executed plan, and the file and row counts of the Parquet scans."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    metrics = (
        sum(scan.metrics().apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )
    return rows, plan.toString(), *metrics


def test_point_lookup_reads_one_page_of_one_bucket(
    spark, large_dir, store, as_if_large
):
    scored = scoring.score_cohort(spark, large_dir, store.root)
    student = scored.first()
    (found,), plan, _, n_scanned = _collect_with_scan_metrics(
        listings.student_detail(
            spark, "no such folder", store.root, [student.student_id]
        )
    )
    assert found.found and found.dropout_probability == student.dropout_probability
    assert "csv" not in plan.lower() and 0 < n_scanned <= 2000 < scored.count() / 10

    missing_id = student.student_id + "x"
    (missing,), _, _, n_scanned = _collect_with_scan_metrics(
        listings.student_detail(spark, "no such folder", store.root, [missing_id])
    )
    assert not missing.found and n_scanned == 0
    bloom_probe = f"FROM parquet_bloom_probe('{store.path(RISK_BY_STUDENT)}/*.parquet', 'student_id', '{missing_id}')"
    assert duckdb.sql(
        f"SELECT count(*), count_if(bloom_filter_excludes) >= 7 {bloom_probe}"
    ).fetchall() == [(8, True)]


def test_drilldown_on_bucketed_tables_avoids_shuffle(
    spark, served, large_dir, as_if_large
):
    rows, plan, *_ = _collect_with_scan_metrics(
        listings.student_drilldown(spark, "no such folder", served.root)
    )
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
    assert set(rows) == set(listings.student_drilldown(spark, large_dir).collect())
    assert not spark.catalog.listTables(pattern="cohortlens*")


def test_single_student_drilldown_prunes_to_one_bucket_per_table(
    spark, served, as_if_large
):
    rows, plan, _, n_scanned = _collect_with_scan_metrics(
        listings.student_drilldown(spark, "no such folder", served.root, ["STU00001"])
    )
    assert re.findall(r"SelectedBucketsCount: (\d+) out of 8", plan) == ["1", "1"]
    assert len(rows) >= 6 and n_scanned <= 3 * 2000


def test_bucket_count_scales_with_table_size_and_is_preserved_by_compaction(
    spark, store
):
    assert [
        choose_bucket_count(n_keys) for n_keys in (0, 4_000_001, 10**9, 10**12)
    ] == [8, 16, 2048, 65_536]
    keyed_table = KeyedTable(
        store, "numbers", spark.range(1).schema, ["id"], max_pending=1
    )
    keyed_table.replace(spark.range(10), n_buckets=4)
    keyed_table.upsert(spark.range(5, 100))
    assert (
        keyed_table.n_buckets()
        == len(list(Path(store.path("numbers")).glob("*.parquet")))
        == 4
    )
    assert (
        keyed_table.read().count() == 100
        and keyed_table.read().filter("id = 77").count() == 1
    )


def test_incremental_totals_match_full_recompute(spark):
    first = [
        ("A", 0.1001, "Low", "Monitoring"),
        ("B", 0.9, "Critical", "Welfare"),
        ("C", None, None, None),
    ]
    second = [
        first[0],
        ("B", 0.6002, "High", "Academic"),
        first[2],
        ("D", None, None, None),
    ]
    before = []
    totals = risk_totals(spark.createDataFrame([], ASSESSMENT))
    for after in (first, second, []):
        removed, added = set(before) - set(after), set(after) - set(before)
        removed_df, added_df, full_df = (
            spark.createDataFrame(list(rows), ASSESSMENT)
            for rows in (removed, added, after)
        )
        before = after
        totals = materialize(update_risk_totals(totals, removed_df, added_df))
        assert summarize_totals(totals).collect() == summarize_risk(full_df).collect()


def test_update_refreshes_summary_without_reading_other_buckets(
    spark, small_dir, store
):
    models = inputs.resolve_model_store(store, small_dir, None, ranked=True)
    tables = RiskTables(store)
    semesters = inputs.semesters(spark, small_dir)
    risk = scoring.publish_scored_cohort(
        store,
        models,
        inputs.load_enrolled_students(spark, small_dir),
        semesters=semesters,
    )
    stored = spark.read.parquet(store.path(RISK_BY_STUDENT))
    student_id, bucket_file = (
        stored.filter("risk_tier = 'Low'")
        .select("student_id", "_metadata.file_name")
        .first()
    )
    for file in Path(store.path(RISK_BY_STUDENT)).glob("*.parquet"):
        if file.name != bucket_file:
            file.write_bytes(b"made unreadable for the test")

    student_filter = f"student_id = '{student_id}'"
    updated = with_columns(
        risk.filter(student_filter),
        dropout_probability="0.7D",
        risk_tier="'High'",
        counseling_track="'Welfare'",
    )
    replaced = tables.update(
        updated,
        semesters.filter(student_filter),
        BatchKeys.in_rows(updated, "student_id"),
    )
    assert [row.risk_tier for row in replaced.collect()] == ["Low"]
    assert (
        tables.summary().collect()
        == summarize_risk(risk.filter(f"NOT {student_filter}").union(updated)).collect()
    )


class TestLiveRiskTable:
    FIRST = (
        record(1, "A", 1, attendance_pct=90),
        record(2, "B", 1, attendance_pct=20),
        record(3, "C", 1),
    )

    # A correction that raises risk, one that lowers it, a duplicate record, and a new student.
    BATCH = (
        record(4, "A", 1, day=9, attendance_pct=20),
        record(5, "B", 1, day=9, attendance_pct=90),
        FIRST[2],
        record(6, "D", 1, day=9, attendance_pct=20),
    )

    @pytest.fixture
    def live(self, spark, tmp_path, store):
        past_students = [
            past_student(f"P{n}", n < 10, avg_attendance=20 + n if n < 10 else 70 + n)
            for n in range(20)
        ]
        models = inputs.resolve_model_store(
            store,
            write_tables(tmp_path, past_students=past_students),
            None,
            ranked=True,
        )
        profiles = table(
            spark,
            "student_profiles",
            [profile(name, is_orphan=name == "D") for name in "ABCD"],
        )
        tree = CLASSIFIER_TYPES["Decision Tree"].fit_rows(
            inputs.load_training_features(spark, str(tmp_path))
        )
        FeatureRanking.load(models).save(
            models, save_model(models, tree, BEST_MODEL).marker
        )
        live = LiveRiskTable(store, models, profiles)
        live.build(table(spark, "semester_records", self.FIRST))
        return live

    @staticmethod
    def state(store):
        tables = RiskTables(store)
        alerts = AppendOnlyTable(store, RISK_ALERTS_OUTPUT, RISK_ALERTS).read()
        assert tables.summary().collect() == summarize_risk(tables.read()).collect()
        critical_ids = sorted(
            row.student_id
            for row in tables.read().filter("risk_tier = 'Critical'").collect()
        )
        return critical_ids, sorted(
            (row.student_id, row.previous_tier, row.alert_to)
            for row in alerts.collect()
        )

    def test_rescores_only_changed_students_and_alerts_exactly_once(
        self, spark, live, store, monkeypatch
    ):
        batch = table(spark, "semester_records", self.BATCH)

        def interrupt(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(rescoring.AppendOnlyTable, "append", interrupt)
            live.apply(batch)
        assert self.state(store) == (["B"], [])

        assert live.apply(batch).count() == 2
        changes = spark.read.parquet(store.path(RISK_BY_STUDENT))
        files = set(Path(store.root).rglob("*"))
        assert sorted(row.student_id for row in changes.collect()) == ["A", "B", "D"]
        assert (
            live.apply(batch).isEmpty()
            and live.apply(table(spark, "semester_records", self.FIRST)).isEmpty()
        )
        assert set(Path(store.root).rglob("*")) == files
        assert self.state(store) == (
            ["A", "D"],
            [("A", "Low", "subject_mentors"), ("D", None, "welfare_officer")],
        )

        details = listings.student_detail(
            spark, "no such folder", store.root, ["A", "C", "E"]
        )
        assert dict(details.select("student_id", "risk_tier").collect()) == {
            "A": "Critical",
            "C": "Low",
            "E": None,
        }
        assert (
            listings.student_drilldown(spark, "no such folder", store.root, ["A"])
            .first()
            .attendance_pct
            == 20
        )

    def test_skips_duplicate_and_stale_records_without_merging(
        self, spark, live, monkeypatch
    ):
        monkeypatch.setattr(
            SemesterLedger,
            "revised_by",
            lambda *_: pytest.fail("The batch was merged."),
        )
        replay = [
            *self.FIRST,
            record(0, "A", 1, attendance_pct=20),
            record(9, "B", 1, day=-1),
        ]
        assert live.apply(table(spark, "semester_records", replay)).isEmpty()

    def test_rejects_update_from_different_model(self, spark, live, store, tmp_path):
        other_models = inputs.resolve_model_store(
            Store(spark), str(tmp_path), None, ranked=True
        )
        mismatched_table = LiveRiskTable(
            store, other_models, table(spark, "student_profiles", [])
        )
        with pytest.raises(OutputMismatchError):
            mismatched_table.apply(table(spark, "semester_records", self.BATCH))


@pytest.mark.parametrize("name", ["KNN", "SVM", "Neural Network"])
def test_incremental_rescoring_matches_full_scoring(spark, awkward_dir, store, name):
    model = save_model(
        store,
        CLASSIFIER_TYPES[name].fit_rows(
            inputs.load_training_features(spark, awkward_dir)
        ),
        BEST_MODEL,
    )
    FeatureRanking(dict.fromkeys(FEATURES, 0.0)).save(store, model.marker)
    expected = scoring.score_new_cohort(spark, awkward_dir, model_dir=store.root).drop(
        "n_defaulted"
    )
    rescored = rescore_on_new_records(spark, awkward_dir, store.root, store.root)
    assert_same_rows(rescored.select(*expected.columns), collect_rows(expected))
    resumed = rescore_on_new_records(
        spark, awkward_dir, store.root, store.root, deliveries=1, resume=True
    )
    assert resumed.filter(
        "alert_to IS NOT NULL OR change NOT IN ('rescored', 'untouched')"
    ).isEmpty()
