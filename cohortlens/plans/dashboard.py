"""Build all dashboard tables from a single load of the published outputs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.explain.importance import read_importance
from cohortlens.functions.labels import format_percent
from cohortlens.functions.sql import literal
from cohortlens.models.saving import load_model
from cohortlens.operators import cohort_rates, listings, metrics, risk_reports
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.listings import EVERYONE, CohortFilter
from cohortlens.plans import inputs
from cohortlens.plans.counseling import publish_risk_table
from cohortlens.plans.reports import publish_summary
from cohortlens.plans.training import read_model_results
from cohortlens.runtime import cached, materialize, run_concurrently, create_small_table
from cohortlens.schemas import LONG, TEXT, build_schema
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

CHARTED_FEATURES = 12
CHARTED_METRICS = (*metrics.CONFUSION_METRICS, "roc_auc")

_MANIFEST = build_schema(page=TEXT, table_name=TEXT, n_rows=LONG)

PageTable = tuple[str, str]


@dataclass(frozen=True)
class DashboardData:
    """Source DataFrames for the dashboard pages."""

    risk: DataFrame
    summary: DataFrame
    semesters: DataFrame
    past_students: DataFrame
    model_results: DataFrame
    importance: DataFrame


def get_page_table_builders(
    data: DashboardData, cohort: CohortFilter = EVERYONE, search: str | None = None
) -> dict[PageTable, Callable[[], DataFrame]]:
    """Return table builders keyed by page and table name. Key figures and past cohorts ignore the cohort filter."""
    cohort_df = cohort.apply(data.risk)
    explorer_df = listings.filter_explorer_students(data.risk, cohort, search)
    return {
        ("sidebar", "branches"): lambda: risk_reports.list_branches(data.risk),
        ("overview", "key_figures"): lambda: with_columns(
            risk_reports.key_figures(data.summary),
            avg_risk_text=format_percent("avg_dropout_prob"),
        ),
        ("overview", "tiers"): lambda: risk_reports.count_by_tier(cohort_df),
        ("overview", "tracks"): lambda: risk_reports.count_by_track(cohort_df),
        ("overview", "vulnerability"): lambda: risk_reports.pivot_segments_by_tier(
            cohort_df
        ),
        ("overview", "priority_alerts"): lambda: listings.build_priority_cards(
            cohort_df
        ),
        ("explorer", "students"): lambda: listings.build_explorer_table(
            data.risk, cohort, search
        ),
        ("explorer", "cards"): lambda: listings.build_detail_cards(explorer_df),
        ("explorer", "semester_trends"): lambda: listings.build_drilldown(
            explorer_df, data.semesters
        ),
        ("models", "comparison"): lambda: data.model_results,
        ("models", "metric_profiles"): lambda: metrics.unpivot_metrics(
            data.model_results, CHARTED_METRICS
        ),
        ("models", "top_features"): lambda: data.importance.filter(
            f"importance_rank <= {CHARTED_FEATURES}"
        ),
        ("analytics", "rate_by_branch"): lambda: cohort_rates.rates_by_branch(
            data.past_students
        ),
        ("analytics", "rate_by_income"): lambda: cohort_rates.rates_by_income(
            data.past_students
        ),
        ("analytics", "rate_by_flag"): lambda: cohort_rates.rates_by_flag(
            data.past_students
        ),
        (
            "analytics",
            "attendance_against_risk",
        ): lambda: risk_reports.attendance_against_risk(cohort_df),
    }


def _load_dashboard_data(
    store: Store, data_dir: str, risk_dir: str | None, model_dir: str | None
) -> DashboardData:
    """Load the published outputs, first publishing to ``store`` any whose directory is not given."""
    spark = store.spark

    def run_backtest() -> DataFrame:
        predictions = materialize(
            inputs.load_latest_predictions(spark, data_dir).drop("student_id")
        )
        auc_df = metrics.compute_rounded_roc_auc(predictions).select(
            "model_name", "roc_auc"
        )
        return store.write_table(
            "backtest_results",
            metrics.leaderboard(predictions).join(auc_df, "model_name"),
        )

    tasks = {
        "models": lambda: inputs.resolve_model_store(
            store, data_dir, model_dir, ranked=True
        )
    }
    if not model_dir:
        tasks["backtest"] = run_backtest
    if not risk_dir:
        tasks["risk"] = lambda: publish_risk_table(spark, data_dir, store.root)
    results = run_concurrently(spark, tasks)

    model_store = results["models"].snapshot()
    risk_store = Store(spark, risk_dir or store.root)
    marker = load_model(model_store).marker
    risk_tables = RiskTables(
        model_store if risk_store.root == model_store.root else risk_store.snapshot()
    )
    if model_dir:
        risk_tables.scored_by(marker, or_issued=True)
    risk = risk_tables.read()
    summary = risk_tables.summary()
    return DashboardData(
        risk,
        publish_summary(store, risk) if summary is None else summary,
        semesters=inputs.load_display_semesters(spark, data_dir, risk_tables),
        past_students=read_table(spark, data_dir, "past_students"),
        model_results=(
            read_model_results(model_store, marker)
            if model_dir
            else results["backtest"]
        ),
        importance=read_importance(model_store, marker),
    )


def _build_manifest(
    spark: SparkSession, stored: dict[PageTable, DataFrame]
) -> DataFrame:
    """Count the rows of all stored tables in a single job. Empty tables get a count of 0."""
    zero_counts = create_small_table(
        spark,
        [{"page": page, "table_name": name, "n_rows": 0} for page, name in stored],
        _MANIFEST,
    )
    unit_counts = (
        table.selectExpr(literal(page), literal(name), "1L")
        for (page, name), table in stored.items()
    )
    return aggregate_by(
        reduce(DataFrame.union, unit_counts, zero_counts),
        ["page", "table_name"],
        n_rows="sum(n_rows)",
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_dir: str | None = None,
    model_dir: str | None = None,
    cohort: CohortFilter = EVERYONE,
    search: str | None = None,
) -> DataFrame:
    """Write each dashboard table as ``<page>_<table>`` and return a manifest with their row counts.

    Without ``risk_dir``, the risk table is published first. Without ``model_dir``, the model page
    shows a backtest of the issued scores and the naive Bayes baseline's feature importance.
    With ``model_dir``, the job fails if the metrics, feature ranking or risk table come from
    a model other than the deployed one.
    """
    store = Store(spark, output_dir)
    data = _load_dashboard_data(store, data_dir, risk_dir, model_dir)

    def write_page_table(key: PageTable, build: Callable[[], DataFrame]) -> DataFrame:
        return store.write_table("_".join(key), build())

    with cached(data.risk):
        builders = get_page_table_builders(data, cohort, search)
        stored = run_concurrently(
            spark,
            {
                key: partial(write_page_table, key, build)
                for key, build in builders.items()
            },
        )
    return _build_manifest(spark, stored)
