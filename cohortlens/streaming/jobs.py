"""Streaming jobs. Each produces the same final table regardless of input order, batching or restarts.

Late data is never dropped, so there are no watermarks. State holds one small entry per
student or id and is stored on disk in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.numeric import to_scaled_integer
from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds, risk_tier
from cohortlens.functions.routing import recipient
from cohortlens.functions.sql import literal
from cohortlens.models.saving import load_model
from cohortlens.operators.assessment import SCORE_RECENCY, assess_risk
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.intake import IS_ACCEPTED, fill_defaults, parse_requests
from cohortlens.plans.inputs import resolve_model_store
from cohortlens.runtime import materialize
from cohortlens.schemas import ASSESSMENT, DATE, DOUBLE, LONG, TEXT, build_schema
from cohortlens.serving import with_risk
from cohortlens.sources.feed import AppendOnlyTable
from cohortlens.sources.key_order import CachedLookup
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table, stream_table
from cohortlens.streaming.figures import SPAN_KEY, aggregate_by_span, merge_spans
from cohortlens.streaming.repeats import deduplicate_by_id
from cohortlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_ANSWERS = build_schema(
    request_id=LONG, student_id=TEXT, dropout_probability=DOUBLE, risk_tier=TEXT
)

_REJECTIONS = build_schema(request_id=LONG, student_id=TEXT, payload=TEXT, errors=TEXT)

_CURRENT_RISK = build_schema(ASSESSMENT, score_id=LONG, model_name=TEXT)

_ALERTS = build_schema(build_schema(score_id=LONG), ASSESSMENT, recipient=TEXT)

_DAILY_COUNTS = build_schema(
    score_date=DATE, risk_tier=TEXT, n_scores=LONG, mean_probability=DOUBLE
)


def _create_profile_lookup(spark: SparkSession, data_dir: str) -> CachedLookup:
    return CachedLookup(
        lambda: read_table(spark, data_dir, "student_profiles"), "student_id"
    )


def _assess_batch(scores: DataFrame, profile_lookup: CachedLookup) -> DataFrame:
    """Join a micro-batch of scores to the current student profiles and assess risk.

    This runs as a batch job outside the stateful query, so adaptive query execution can split skewed join keys.
    """
    scores = materialize(scores)
    return assess_risk(scores, profile_lookup.near(scores))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Score each request once as it arrives. Rejected requests go to a dead-letter table with their errors."""
    store = Store(spark, output_dir)
    model = load_model(
        resolve_model_store(store, data_dir, model_dir, reuse=True), cuts=cuts
    )
    responses_table = AppendOnlyTable(store, "live_answers", _ANSWERS)
    rejections_table = AppendOnlyTable(store, "live_rejections", _REJECTIONS)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_requests(batch_df))
        responses_table.append(
            with_risk(fill_defaults(parsed_df.filter(IS_ACCEPTED)), model), batch_id
        )
        rejections_table.append(parsed_df.filter(f"NOT {IS_ACCEPTED}"), batch_id)

    requests_df = stream_table(
        spark, data_dir, "scoring_requests", pace.files_per_batch
    ).drop("received_at")
    run_stream(
        deduplicate_by_id(requests_df, "request_id"),
        score_batch,
        store,
        responses_table.name,
        pace,
    )
    id_columns = ("request_id", "student_id")
    scored_df = responses_table.read().selectExpr(
        *id_columns, "'scored' AS status", "dropout_probability", "risk_tier"
    )
    return scored_df.unionByName(
        rejections_table.read().selectExpr(*id_columns, "'rejected' AS status"),
        allowMissingColumns=True,
    )


def stream_student_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each student's semester metrics. Each micro-batch updates only the students it contains."""
    store = Store(spark, output_dir)
    spans_df = aggregate_by_span(
        stream_table(spark, data_dir, "semester_records", pace.files_per_batch)
    )
    spans_table = KeyedTable(store, "live_student_figures", spans_df.schema, SPAN_KEY)
    run_stream(
        spans_df,
        lambda batch_df, _: spans_table.upsert(batch_df),
        store,
        spans_table.name,
        pace,
    )
    return merge_spans(spans_table.read())


def stream_current_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each student's latest probability, tier and track. Stale and failed scores never overwrite them."""
    store = Store(spark, output_dir)
    risk_table = KeyedTable(store, "live_risk", _CURRENT_RISK, ["student_id"])
    scores_df = stream_table(
        spark, data_dir, "risk_scores", pace.files_per_batch
    ).filter("probability IS NOT NULL")
    latest_score_expr = (
        f"max(struct({', '.join(SCORE_RECENCY)}, probability, model_name))"
    )
    latest_df = aggregate_by(scores_df, ["student_id"], score=latest_score_expr)
    profile_lookup = _create_profile_lookup(spark, data_dir)

    def upsert_assessments(batch_df: DataFrame, _: int) -> None:
        risk_table.upsert(_assess_batch(batch_df, profile_lookup))

    run_stream(
        latest_df.select("student_id", "score.*"),
        upsert_assessments,
        store,
        risk_table.name,
        pace,
    )
    return risk_table.read()


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per High or Critical score, routed to the role responsible for its counseling track."""
    store = Store(spark, output_dir)
    scores_df = stream_table(spark, data_dir, "risk_scores", pace.files_per_batch)
    high_risk_df = scores_df.filter(
        f"probability >= {literal(DEFAULT_THRESHOLDS.high)}"
    ).drop("model_name", "scored_at")
    alerts_table = AppendOnlyTable(store, "live_alerts", _ALERTS)
    profile_lookup = _create_profile_lookup(spark, data_dir)

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(
            with_columns(
                _assess_batch(batch_df, profile_lookup), recipient=recipient()
            ),
            batch_id,
        )

    run_stream(
        deduplicate_by_id(high_risk_df, "score_id"),
        append_alerts,
        store,
        alerts_table.name,
        pace,
    )
    return alerts_table.read()


def stream_daily_tier_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the score count and mean probability per day and tier. Late scores update their event date."""
    store = Store(spark, output_dir)
    counts_table = KeyedTable(
        store, "daily_tier_counts", _DAILY_COUNTS, ["score_date", "risk_tier"]
    )
    scores_df = stream_table(
        spark, data_dir, "risk_scores", pace.files_per_batch
    ).filter("probability IS NOT NULL")
    dated_scores_df = scores_df.selectExpr(
        "score_id",
        "probability",
        "to_date(scored_at) AS score_date",
        f"{risk_tier('probability')} AS risk_tier",
    )
    counts_df = aggregate_by(
        deduplicate_by_id(dated_scores_df, "score_id"),
        counts_table.key,
        n_scores="count(*)",
        mean_probability=f"avg({to_scaled_integer('probability', 4)}) / 10000",
    )
    run_stream(
        counts_df,
        lambda batch_df, _: counts_table.upsert(batch_df),
        store,
        counts_table.name,
        pace,
    )
    return counts_table.read()
