import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.functions.text_input import parse_csv_line
from cohortlens.operators.intake import (
    REQUEST_DEFAULTS,
    REQUIRED_UPLOAD_COLUMNS,
    fill_defaults,
    parse_requests,
)
from cohortlens.plans import intake
from tests import plain_parsers
from tests.builders import request, table
from tests.checks import assert_same_rows, evaluate, collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _reference_parsed_requests(data_dir):
    requests = run_sql(
        data_dir, "SELECT DISTINCT request_id, payload FROM scoring_requests"
    ).to_pylist()
    return [
        {"request_id": row["request_id"], **plain_parsers.parse_payload(row["payload"])}
        for row in requests
    ]


def _load_uploads(data_dir):
    return run_sql(data_dir, "FROM csv_uploads").to_pylist()


def test_request_validation_matches_reference_parser(spark, data_dir):
    expected = [
        {
            "request_id": row["request_id"],
            "is_valid": not row["errors"],
            "errors": row["errors"],
        }
        for row in _reference_parsed_requests(data_dir)
    ]
    assert_same_rows(intake.validate_requests(spark, data_dir), expected)


def test_fills_defaults_for_valid_requests(spark, data_dir):
    valid_rows = [
        row for row in _reference_parsed_requests(data_dir) if not row.pop("errors")
    ]
    provided_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in valid_rows
    ]
    expected = [
        {**REQUEST_DEFAULTS, **row, "n_defaulted": 26 - len(row)}
        for row in provided_fields
    ]
    assert_same_rows(intake.fill_request_defaults(spark, data_dir), expected)


def test_upload_parsing_matches_reference_parser(spark, data_dir):
    expected = [
        row
        for upload in _load_uploads(data_dir)
        for row in plain_parsers.parse_upload(upload)
    ]
    assert_same_rows(intake.parse_uploads(spark, data_dir), expected)


def test_upload_audit_matches_reference(spark, data_dir):
    def audit_upload(upload):
        null_stats = dict.fromkeys(["n_rows", "n_columns", "missing_columns"])
        if not (upload["file_name"] or "").endswith(".csv"):
            return null_stats | {"status": "not_csv"}
        if not (lines := plain_parsers.split_file_lines(upload["file_text"])):
            return null_stats | {"status": "empty"}
        header = plain_parsers.cells(lines[0])
        missing = ",".join(
            name for name in REQUIRED_UPLOAD_COLUMNS if name not in header
        )
        status = "incomplete" if missing else "ok"
        return {
            "status": status,
            "n_rows": len(lines) - 1,
            "n_columns": len(header),
            "missing_columns": missing,
        }

    expected = [
        {"upload_id": upload["upload_id"], **audit_upload(upload)}
        for upload in _load_uploads(data_dir)
    ]
    assert_same_rows(intake.audit_uploads(spark, data_dir), expected)


def test_invalid_requests_are_written_to_separate_partition_with_payload(
    spark, awkward_dir, store
):
    intake.validate_requests(spark, awkward_dir, store.root)
    invalid_df = spark.read.parquet(f"{store.path('checked_requests')}/is_valid=false")
    valid_df = spark.read.parquet(f"{store.path('checked_requests')}/is_valid=true")
    errors_by_payload = {row.payload: row.errors for row in invalid_df.collect()}
    assert errors_by_payload['{"age": 19} trailing'] == "payload"
    assert errors_by_payload['{"age": 20, "age": "bad"}'] == "age"
    assert {row.errors for row in valid_df.collect()} == {""}


def test_fills_defaults_for_missing_columns_and_nulls(spark):
    filled_df = fill_defaults(
        spark.createDataFrame([(21, None)], "age int, gender string")
    )
    assert collect_rows(filled_df) == [
        {**REQUEST_DEFAULTS, "age": 21, "n_defaulted": 24}
    ]


@settings(max_examples=5)
@given(st.lists(st.text('",a \\', min_size=1, max_size=9), min_size=100, max_size=150))
def test_parse_csv_line_matches_reference_parser(spark, lines):
    assert evaluate(spark, parse_csv_line("line"), "line string", zip(lines)) == list(
        map(plain_parsers.cells, lines)
    )


@settings(max_examples=3)
@given(st.lists(st.text("019.eE+- dn", max_size=6), min_size=100, max_size=150))
def test_type_coercion_matches_reference_parser(spark, texts):
    payloads = [
        f'{{"age": "{text}", "avg_attendance": "{text}", "is_orphan": "{text}"}}'
        for text in texts
    ]
    parsed_df = parse_requests(
        table(spark, "scoring_requests", [request(0, payload) for payload in payloads])
    )
    expected = [plain_parsers.parse_payload(payload) for payload in payloads]
    assert collect_rows(parsed_df.selectExpr(*expected[0])) == expected
