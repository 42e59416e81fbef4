"""Parallel reads of large CSV files match a single-task read. Size thresholds are lowered so a few kilobytes suffice."""

import csv
import io
import random

import pytest

from cohortlens.runtime import session_settings
from cohortlens.schemas import INT, TEXT, build_schema
from cohortlens.sources import csv_files
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.csv_records import QuoteAnalysis, read_text_lines
from tests.builders import EDGE_CASE_TEXTS
from tests.checks import assert_same_rows, collect_rows

NOTES_SCHEMA = build_schema(note=TEXT, number=INT, remark=TEXT)

# Field values that resemble records, the header or the end of a quoted field, plus one that spans many input splits.
AMBIGUOUS_CSV_TEXTS = [
    'a,1,b\nc,2,"d"\n',
    "\nnote,number,remark\n",
    '"\n"',
    '",\n,"',
    "\n\n",
    "x\uffffy",
    "line\n" * 900,
    None,
]


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "MIN_SHARED_BYTES", 0)
    settings = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings | {"spark.sql.files.openCostInBytes": "1"}):
        yield


def _make_notes(texts, count, seed=0):
    rng = random.Random(seed)
    short_texts = [text for text in texts if len(text or "") < 100]
    remarks = [*texts, *rng.choices(short_texts, k=count)]
    return [
        {"note": rng.choice(short_texts), "number": number, "remark": text}
        for number, text in enumerate(remarks)
    ]


def _to_csv_bytes(rows, line_end="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, NOTES_SCHEMA.names, lineterminator=line_end, quoting=csv.QUOTE_STRINGS
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_files_are_read_in_parallel(spark, tmp_path, line_end):
    first, second = (
        _make_notes([*EDGE_CASE_TEXTS, *AMBIGUOUS_CSV_TEXTS], 400, seed)
        for seed in (1, 2)
    )
    (tmp_path / "first.csv").write_bytes(
        b"\xef\xbb\xbf" + _to_csv_bytes(first, line_end) + line_end.encode()
    )
    (tmp_path / "second.csv").write_bytes(
        _to_csv_bytes(second, line_end).removesuffix(line_end.encode())
    )
    df = read_csv(spark, str(tmp_path), NOTES_SCHEMA)
    assert_same_rows(df, first + second)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 15
    assert (
        max(
            last[1] - start[1]
            for start, last in QuoteAnalysis.of(
                read_text_lines(spark, str(tmp_path))
            ).straddling
        )
        > 3000
    )


def test_csv_without_multiline_fields_uses_native_file_splits(spark, tmp_path):
    notes = _make_notes(["a,b", 'say "hi"', "", None], 500)
    (tmp_path / "notes.csv").write_bytes(_to_csv_bytes(notes, "\r\n"))
    df = read_csv(spark, str(tmp_path), NOTES_SCHEMA)
    assert_same_rows(df, notes)
    assert len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() > 5


def test_quotes_inside_unquoted_fields_are_read_as_literals(spark, tmp_path):
    lines = [
        f'5" disk,{number},"two\nlines"' if number % 50 == 0 else f"plain,{number},x"
        for number in range(200)
    ]
    (tmp_path / "notes.csv").write_text(
        "\n".join([",".join(NOTES_SCHEMA.names), *lines])
    )
    rows = collect_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA))
    assert len(rows) == 200 and rows[50] == {
        "note": '5" disk',
        "number": 50,
        "remark": "two\nlines",
    }


@pytest.mark.parametrize(
    ("header", "cell", "reason"),
    [("remark", "1", "header"), ("note", "one", "MALFORMED")],
)
def test_parallel_read_fails_on_schema_mismatch(spark, tmp_path, header, cell, reason):
    (tmp_path / "notes.csv").write_text(
        f"{header},number,remark\n" + f'"a\nb",{cell},c\n' * 200
    )
    with pytest.raises(Exception, match=reason):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()
