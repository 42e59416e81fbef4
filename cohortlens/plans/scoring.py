"""Jobs that score cohorts, requests, forms and uploads with a saved model.

``model_dir`` is a directory written by ``train_explain_score``; it is an error if it contains no model.
If it is omitted, the job first fits and saves a naive Bayes baseline on the past students.
Risk tiers use the thresholds saved with the model unless ``cuts`` overrides them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens import serving
from cohortlens.explain.importance import FeatureRanking
from cohortlens.functions.risk import TierThresholds
from cohortlens.models.saving import load_model
from cohortlens.operators import intake
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.plans import inputs
from cohortlens.plans.intake import store_forms, store_requests
from cohortlens.runtime import materialize, run_concurrently
from cohortlens.schemas import RISK_TABLE
from cohortlens.sources.risk_tables import RiskTables, SharedSemesters
from cohortlens.sources.store import Store

_RISK = ("dropout_probability", "risk_tier")


def publish_scored_cohort(
    store: Store,
    models: Store,
    students: DataFrame,
    keep: Sequence[str] = (),
    cuts: TierThresholds | None = None,
    semesters: DataFrame | SharedSemesters | None = None,
) -> DataFrame:
    """Score complete student rows once, write the risk table, its summary and any ``semesters``, and return them."""
    model = load_model(models, cuts=cuts)
    risk_df = materialize(
        serving.risk_table(
            students, model, FeatureRanking.load(models, model.marker), keep
        )
    )
    RiskTables(store).write_scored(risk_df, model.marker, semesters)
    return risk_df


def score_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Score all past students and write the risk table with probability, tier, track and top factor values."""
    store = Store(spark, output_dir)
    models = inputs.resolve_model_store(store, data_dir, model_dir, ranked=True)
    risk_df = publish_scored_cohort(
        store, models, inputs.load_training_students(spark, data_dir), cuts=cuts
    )
    return risk_df.selectExpr(*RISK_TABLE.names, *serving.FACTOR_COLUMNS)


def score_new_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Score enrolled students from their profiles and records and write their risk tiers. Nulls get default values."""
    store = Store(spark, output_dir)
    model = load_model(
        inputs.resolve_model_store(store, data_dir, model_dir), cuts=cuts
    )
    scored_df = serving.with_risk(inputs.load_enrolled_students(spark, data_dir), model)
    return store.write_table(
        "cohort_scores", scored_df.select("student_id", "n_defaulted", *_RISK)
    )


def _prepare_models_and_input(
    store: Store,
    data_dir: str,
    model_dir: str | None,
    validate: Callable[[Store, str], DataFrame],
    ranked: bool,
) -> tuple[Store, DataFrame]:
    """Resolve the model store while ``validate`` parses the input and quarantines invalid rows."""
    steps = {
        "models": lambda: inputs.resolve_model_store(
            store, data_dir, model_dir, ranked=ranked
        ),
        "checked": lambda: validate(store, data_dir),
    }
    models, validated_df = run_concurrently(store.spark, steps).values()
    return models, validated_df.filter("is_valid")


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Score each valid request and write a JSON response with probability, tier, track, top factors and actions."""
    store = Store(spark, output_dir)
    models, requests_df = _prepare_models_and_input(
        store, data_dir, model_dir, store_requests, ranked=True
    )
    model = load_model(models, cuts=cuts)
    responses_df = serving.build_request_responses(
        requests_df, model, FeatureRanking.load(models, model.marker)
    )
    return store.write_json("responses", responses_df).selectExpr(
        "request_id",
        "student_id",
        *_RISK,
        "counseling_track",
        "array_join(top_risk_factors.factor, ',') AS top_factors",
        "array_join(actions, ',') AS actions",
    )


def score_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Return the probability, tier, track (based on feature values) and brief actions for each valid short form."""
    models, forms_df = _prepare_models_and_input(
        Store(spark, output_dir), data_dir, model_dir, store_forms, ranked=False
    )
    return with_columns(
        serving.build_form_responses(forms_df, load_model(models, cuts=cuts)),
        actions="array_join(actions, ',')",
    )


def _store_upload_lines(store: Store, data_dir: str) -> DataFrame:
    """Write the lines of all ``.csv`` uploads, split by validity. A null student ID becomes an empty string."""
    lines_df = with_columns(
        inputs.load_upload_lines(store.spark, data_dir),
        student_id="coalesce(student_id, '')",
    )
    return inputs.write_by_validity(store, "checked_upload_lines", lines_df)


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Write the probability, tier and track for each valid line of the uploaded CSV files."""
    store = Store(spark, output_dir)
    models, lines_df = _prepare_models_and_input(
        store, data_dir, model_dir, _store_upload_lines, ranked=True
    )
    model = load_model(models, cuts=cuts)
    scored_df = serving.with_risk(intake.fill_defaults(lines_df), model)
    routed_df = serving.with_track(
        scored_df, FeatureRanking.load(models, model.marker).top()
    )
    predictions_df = routed_df.select(
        "upload_id", "row_no", "student_id", *_RISK, "counseling_track"
    )
    totals_df = aggregate_by(lines_df, ["upload_id"], upload_total="count(*)")
    return store.write_table(
        "upload_predictions", predictions_df.join(totals_df, "upload_id")
    )


def score_uploads_with_proxies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cuts: TierThresholds | None = None,
) -> DataFrame:
    """Score short-format uploads, estimating min/max features from means, and write a predictions CSV."""
    store = Store(spark, output_dir)
    models, lines_df = _prepare_models_and_input(
        store, data_dir, model_dir, _store_upload_lines, ranked=False
    )
    scored_df = serving.with_risk(
        intake.expand_short_uploads(lines_df), load_model(models, cuts=cuts)
    )
    predictions_df = materialize(
        scored_df.select(
            "upload_id", "row_no", "student_id", *intake.STUDY_PROXIES, *_RISK
        )
    )
    store.write_csv(
        "short_upload_predictions", predictions_df.select("student_id", *_RISK)
    )
    return predictions_df
