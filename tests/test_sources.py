import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortlens import runtime
from cohortlens.plans.intake import parse_uploads
from cohortlens.schemas import (
    FACTOR_VALUES,
    INPUT_TABLES,
    INT,
    PROFILES,
    TEXT,
    build_schema,
)
from cohortlens.sources.csv_files import read_csv, write_csv
from cohortlens.sources.key_order import BatchKeys, CachedLookup
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.store import MissingOutputError, Store
from cohortlens.sources.tables import SINGLE_LINE_CSV, read_table
from tests.builders import EDGE_CASE_TEXTS, profile, table
from tests.checks import assert_same_rows, collect_rows

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


def _pairs(spark, **values):
    return runtime.create_small_table(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


@pytest.mark.parametrize(
    "write", [Store.write_csv, Store.write_json, Store.write_table]
)
def test_every_format_round_trips(spark, store, write):
    profiles = [
        profile(text, branch=text, distance_from_home_km=0.1 + 0.2)
        for text in [*EDGE_CASE_TEXTS, "\ufeffx", "\\N"]
    ]
    profiles += [
        dict.fromkeys(PROFILES.names),
        profile("far", distance_from_home_km=1.7e308, age=-1),
    ]
    assert_same_rows(
        write(store, "profiles", table(spark, "student_profiles", profiles)), profiles
    )


def test_array_column_round_trips_through_csv_as_json(spark, store):
    rows = [
        {"key": "S", "factors": [{"factor": "age", "value": 18.0}]},
        {"key": "T", "factors": None},
    ]
    stored = store.write_csv(
        "risk",
        runtime.create_small_table(
            spark, rows, build_schema(key=TEXT, factors=FACTOR_VALUES)
        ),
    )
    assert collect_rows(stored.orderBy("key")) == rows


def test_reads_externally_written_csv(spark, tmp_path):
    line = "S,18,M,Computer Science,False,True,False,MIG,False,False,20.0,65"
    (tmp_path / "student_profiles.csv").write_bytes(
        f"{','.join(PROFILES.names)}\r\n{line}\r\n".encode()
    )
    assert collect_rows(read_table(spark, str(tmp_path), "student_profiles")) == [
        profile("S")
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [("value,key\n1,2\n", "header"), ("key,value\na,two\n", "MALFORMED")],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, text, reason):
    (tmp_path / "pairs.csv").write_text(text)
    with pytest.raises(Exception, match=reason):
        read_csv(spark, str(tmp_path / "pairs.csv"), KEY_VALUE_SCHEMA).collect()


def test_reads_directory_of_files_as_uploads(spark, tmp_path):
    upload_dir = tmp_path / "csv_uploads"
    upload_dir.mkdir()
    (upload_dir / "a+b c.csv").write_bytes(b"\xef\xbb\xbfage,student_id\r\n19,S\r\n")
    (upload_dir / "notes.txt").write_text("age\n20\n")
    uploads = read_table(spark, str(tmp_path), "csv_uploads")
    assert sorted(row.file_name for row in uploads.collect()) == [
        "a+b c.csv",
        "notes.txt",
    ]
    assert [
        (row.student_id, row.age)
        for row in parse_uploads(spark, str(tmp_path)).collect()
    ] == [("S", 19)]


class TestStore:
    def test_rerun_replaces_output_and_keeps_previous_version(self, spark, store):
        previous = store.write_table("pairs", _pairs(spark, a=1))
        store.write_table("pairs", _pairs(spark, b=2))
        assert dict(store.read_table("pairs", KEY_VALUE_SCHEMA).collect()) == {"b": 2}
        assert dict(previous.collect()) == {"a": 1}

    def test_partially_written_version_is_never_read(self, store):
        def simulate_interrupted_write():
            with pytest.raises(KeyboardInterrupt), store.new_version(
                "notes"
            ) as version_dir:
                store.files.write_text(f"{version_dir}/document.json", '{"cut')
                raise KeyboardInterrupt

        simulate_interrupted_write()
        assert not store.has("notes")
        store.write_document("notes", {"whole": True})
        simulate_interrupted_write()
        assert store.read_document("notes") == {"whole": True}

    def test_finds_new_versions_without_directory_listing(
        self, spark, store, monkeypatch
    ):
        store.write_document("notes", {"number": 1})
        assert store.has("notes")
        monkeypatch.setattr(store.files, "names_in", None)
        Store(spark, store.root).write_document("notes", {"number": 2})
        assert store.read_document("notes") == {"number": 2}
        store.write_document("notes", {"number": 3})
        assert store.path("notes").endswith("v00000003")

    def test_draft_commits_atomically(self, spark, store):
        def read_numbers(view):
            return [view.read_document(name)["number"] for name in ("model", "summary")]

        def write_numbers(view, number):
            with view.together() as draft:
                draft.write_document("model", {"number": number})
                draft.write_document("summary", {"number": number})

        write_numbers(store, 1)
        uncommitted = store.draft()
        snapshot = store.snapshot()
        write_numbers(uncommitted, 2)
        assert read_numbers(uncommitted) == [2, 2] and read_numbers(
            Store(spark, store.root)
        ) == [1, 1]
        with pytest.raises(KeyboardInterrupt), store.together() as draft:
            write_numbers(draft, 3)
            raise KeyboardInterrupt
        assert read_numbers(store) == read_numbers(store.draft()) == [1, 1]
        write_numbers(store, 4)
        assert read_numbers(store) == [4, 4] and read_numbers(snapshot) == [1, 1]

    def test_missing_output_error_includes_name(self, store):
        with pytest.raises(MissingOutputError, match="'scaler'"):
            store.read_document("scaler")

    def test_json_output_includes_null_fields(self, spark, store):
        store.write_json("pairs", _pairs(spark, a=None))
        lines = [
            line
            for file in Path(store.path("pairs")).glob("*.json")
            for line in file.read_text().splitlines()
        ]
        assert list(map(json.loads, lines)) == [{"key": "a", "value": None}]

    def test_default_root_is_under_checkpoint_dir(self, spark):
        assert Path(Store(spark).root).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )


@pytest.mark.parametrize(("n_others", "is_rewritten"), [(0, True), (50, False)])
def test_upserts_compact_deltas_without_rewriting_large_base(
    spark, store, n_others, is_rewritten
):
    keyed_table = KeyedTable(store, "pairs", KEY_VALUE_SCHEMA, ["key"], max_pending=3)
    expected = {}
    assert keyed_table.read().collect() == []
    initial_batch = {"a": 1, "b": 1} | {f"other {i}": i for i in range(n_others)}
    for batch in [initial_batch, {"b": 2, "c": 2}, {"b": None}, {}, {"a": 5}, {"a": 5}]:
        keyed_table.upsert(_pairs(spark, **batch))
        expected |= batch
        assert sorted(map(tuple, keyed_table.read().collect())) == sorted(
            expected.items()
        )
    versions_read = {Path(file).parent.name for file in keyed_table.read().inputFiles()}
    assert (
        len(versions_read) <= 3 and ("v00000001" not in versions_read) == is_rewritten
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_every_input_table_can_be_read_from_csv(spark, awkward_dir, tmp_path):
    for name in INPUT_TABLES:
        original = read_table(spark, awkward_dir, name)
        write_csv(original, str(tmp_path / f"{name}.csv"))
        assert_same_rows(read_table(spark, str(tmp_path), name), collect_rows(original))


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    lines = (f'{i},"S,{i}",SVM,0.5,2024-01-01T00:00:00\n' for i in range(20_000))
    (tmp_path / "risk_scores.csv").write_text(
        ",".join(INPUT_TABLES["risk_scores"].names) + "\n" + "".join(lines)
    )
    with runtime.session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "64k", SINGLE_LINE_CSV: "true"}
    ):
        scores = read_table(spark, str(tmp_path), "risk_scores")
        assert scores.rdd.getNumPartitions() > 10
        assert (
            scores.filter("student_id = 'S,' || score_id").distinct().count() == 20_000
        )


def test_session_settings_respect_user_config_and_reset_after_outermost_block(spark):
    with runtime.session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", SINGLE_LINE_CSV: "true"}
    ):
        with runtime.session_settings(spark, {SINGLE_LINE_CSV: "true"}):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(SINGLE_LINE_CSV) == "true"
    assert spark.conf.get(SINGLE_LINE_CSV, None) is None


def test_single_key_batch_skips_most_stored_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def collect_values_and_scan_count(df):
        values = [row.value for row in df.collect()]
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        return values, sum(
            scans.apply(n).metrics().apply("numOutputRows").value()
            for n in range(scans.size())
        )

    full_df = session.range(0, 200_000, 1, 2).selectExpr(
        "hex(hash(id) * 7L + id) AS key", "int(id) AS value"
    )
    batch = _pairs(session, **{full_df.first().key: -1})
    keyed_table = KeyedTable(
        Store(session, str(tmp_path)), "pairs", KEY_VALUE_SCHEMA, ["key"]
    )
    keyed_table.replace(full_df)
    keyed_table.upsert(batch)
    values, n_scanned = collect_values_and_scan_count(
        BatchKeys.in_rows(batch, "key").exactly(keyed_table.read())
    )
    assert values == [-1] and n_scanned < 10_000

    full_df.write.parquet(str(tmp_path / "unsorted"))
    lookup = CachedLookup(
        lambda: session.read.parquet(str(tmp_path / "unsorted")), "key"
    )
    assert lookup.near(batch).count() == 200_000
    values, n_scanned = collect_values_and_scan_count(lookup.near(batch))
    assert values == [0] and n_scanned < 10_000
    batch.write.mode("append").parquet(str(tmp_path / "unsorted"))
    assert lookup.near(batch).join(batch, "key").count() == 2
