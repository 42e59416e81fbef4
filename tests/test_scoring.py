"""Compare request and upload scoring with reference parsers and the SQL implementation of the baseline model."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlens.operators.intake import REQUEST_DEFAULTS
from cohortlens.plans import scoring
from cohortlens.plans.classifiers_sql import POSTERIORS
from cohortlens.plans.explanations_sql import GLOBAL_IMPORTANCE
from cohortlens.plans.inputs_sql import DETAILED_ACTIONS, TIER, TRACK
from cohortlens.schemas import RISK_SUMMARY, SCORED_RISK_TABLE
from cohortlens.sources.store import MissingOutputError
from cohortlens.streaming.jobs import stream_score_requests
from tests import plain_parsers
from tests.checks import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def expected_answers(data_dir, tmp_path):
    """Return a function that computes scores, tracks and actions for fully populated rows in DuckDB."""
    top_features_sql = f"SELECT feature FROM ({GLOBAL_IMPORTANCE}) WHERE in_top_five ORDER BY importance_rank"
    top_features = run_sql(data_dir, top_features_sql)["feature"].to_pylist()

    def compute_expected(rows, columns):
        pq.write_table(
            pa.Table.from_pylist([row | {"id": n} for n, row in enumerate(rows)]),
            tmp_path / "rows.parquet",
        )
        query = f"""
        WITH students AS (
            SELECT *, list_has_any({top_features}, ['fee_defaults_count', 'max_fee_delay']) AS fees_matter,
                   list_has_any({top_features}, ['extracurricular_rate', 'avg_library_visits']) AS engagement_matters
            FROM '{tmp_path}/rows.parquet'
        )
        SELECT *, {TIER} AS risk_tier, {TRACK} AS counseling_track, {DETAILED_ACTIONS} AS actions,
               '{",".join(top_features)}' AS top_factors
        FROM ({POSTERIORS})
        """
        return run_sql(data_dir, query).select(columns)

    return compute_expected


def _fill_defaults(row, **defaults):
    return {**REQUEST_DEFAULTS, **defaults} | {
        name: value for name, value in row.items() if value is not None
    }


def _iter_accepted_lines(data_dir):
    for upload in run_sql(data_dir, "FROM csv_uploads").to_pylist():
        lines = [
            line for line in plain_parsers.parse_upload(upload) if not line["errors"]
        ]
        yield from (line | {"upload_total": len(lines)} for line in lines)


def test_request_scores_match_reference(spark, data_dir, expected_answers):
    requests = run_sql(
        data_dir,
        "SELECT DISTINCT request_id, student_id, payload FROM scoring_requests",
    ).to_pylist()
    parsed = [
        row | _fill_defaults(plain_parsers.parse_payload(row["payload"]))
        for row in requests
    ]
    accepted = [row for row in parsed if not row["errors"]]
    # The reference formula overflows on these requests, so their probabilities are only range-checked.
    overflow_ids = {
        row["request_id"] for row in accepted if row["avg_attendance"] > 1e100
    }

    responses = collect_rows(scoring.score_requests(spark, data_dir))
    assert len(responses) == len(accepted) and all(
        0 <= row["dropout_probability"] <= 1 for row in responses
    )
    assert_same_rows(
        [row for row in responses if row["request_id"] not in overflow_ids],
        expected_answers(
            [row for row in accepted if row["request_id"] not in overflow_ids],
            list(responses[0]),
        ),
    )


def test_streaming_request_scores_match_batch(spark, data_dir):
    streamed = stream_score_requests(spark, data_dir)
    scored, rejected = (
        streamed.filter(f"status = '{status}'").drop("status")
        for status in ("scored", "rejected")
    )
    assert_same_rows(
        scored,
        collect_rows(scoring.score_requests(spark, data_dir).select(*scored.columns)),
    )
    request_ids = run_sql(data_dir, "SELECT DISTINCT request_id FROM scoring_requests")
    assert_same_rows(streamed.select("request_id"), request_ids)
    assert {(row.dropout_probability, row.risk_tier) for row in rejected.collect()} == {
        (None, None)
    }


def test_upload_scores_match_reference(spark, data_dir, expected_answers):
    predictions = scoring.score_uploads(spark, data_dir)
    lines = [
        _fill_defaults(line, student_id="") for line in _iter_accepted_lines(data_dir)
    ]
    assert_same_rows(predictions, expected_answers(lines, predictions.columns))


def test_proxy_features_overwrite_uploaded_values(
    spark, data_dir, expected_answers, store
):
    lines = [
        _fill_defaults(line, student_id="", distance_from_home_km=50.0)
        for line in _iter_accepted_lines(data_dir)
    ]
    for line in lines:
        line["min_attendance"], line["latest_attendance"] = (
            line["avg_attendance"] * 0.7,
            line["avg_attendance"] * 0.9,
        )
        line["min_ia_score_overall"] = line["avg_ia_score"] * 0.6
    predictions = scoring.score_uploads_with_proxies(spark, data_dir, store.root)
    assert_same_rows(predictions, expected_answers(lines, predictions.columns))

    expected = predictions.select("student_id", "dropout_probability", "risk_tier")
    assert_same_rows(
        store.read_csv("short_upload_predictions", expected.schema),
        collect_rows(expected),
    )


def test_responses_include_top_factors_sorted_by_importance(spark, small_dir, store):
    scoring.score_requests(spark, small_dir, store.root)
    lines = [
        line
        for file in Path(store.path("responses")).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    response = json.loads(lines[0])
    importances = [factor["importance"] for factor in response["top_risk_factors"]]
    assert len(importances) == 5 and importances == sorted(importances, reverse=True)
    assert isinstance(response["actions"], list)


def test_score_cohort_writes_risk_table_and_summary(spark, awkward_dir, store):
    scored = scoring.score_cohort(spark, awkward_dir, store.root)
    stored = store.read_csv("risk_table", SCORED_RISK_TABLE)
    assert_same_rows(
        stored.selectExpr(
            "student_id", "branch", "top_risk_factors[2].value AS value_3"
        ),
        collect_rows(scored.select("student_id", "branch", "value_3")),
    )
    (summary,) = store.read_json("risk_summary", RISK_SUMMARY).collect()
    assert summary.tier_distribution == dict(
        scored.groupBy("risk_tier").count().collect()
    )


@pytest.mark.parametrize(
    "job", [scoring.score_requests, scoring.score_cohort, stream_score_requests]
)
def test_raises_when_model_dir_has_no_model(spark, small_dir, tmp_path, job):
    with pytest.raises(MissingOutputError, match="best_model"):
        job(spark, small_dir, model_dir=str(tmp_path))
