"""Exploratory statistics for a labelled training table."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.sql import literal
from cohortlens.operators import cohort_rates, distributions
from cohortlens.operators.frames import aggregate_by
from cohortlens.operators.history import PROGRAMME_SEMESTERS, build_semester_history
from cohortlens.operators.timelines import compute_retention_curves
from cohortlens.plans import history, inputs
from cohortlens.runtime import cached, materialize, run_concurrently
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

PREVIEW_ROWS = 5


def dropout_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by the dropout rate of their past students."""
    return cohort_rates.rates_by_branch(read_table(spark, data_dir, "past_students"))


def dropout_rate_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropout rate and rank of each income band, in band order."""
    return cohort_rates.rates_by_income(read_table(spark, data_dir, "past_students"))


def dropout_rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropout rates by orphan, first-generation and guardian status."""
    return cohort_rates.rates_by_flag(read_table(spark, data_dir, "past_students"))


def attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean attendance per semester for dropouts and retained students."""
    history_df = build_semester_history(inputs.semesters(spark, data_dir))
    return cohort_rates.attendance_by_semester(
        history_df, read_table(spark, data_dir, "student_profiles")
    )


def retention_by_semester(
    spark: SparkSession, data_dir: str, horizon: int = PROGRAMME_SEMESTERS
) -> DataFrame:
    """Compute the per-semester retention curve for each intake year and vulnerability segment."""
    profiles, records = (
        read_table(spark, data_dir, name)
        for name in ("student_profiles", "semester_records")
    )
    return compute_retention_curves(profiles, records, horizon)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the training table, with exact quartiles."""
    return distributions.describe_numeric_columns(
        read_table(spark, data_dir, "past_students")
    )


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of every numeric column in a single pass."""
    return distributions.approximate_quartiles(
        read_table(spark, data_dir, "past_students"), rank_error
    )


def histogram_by_outcome(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute attendance and marks histograms separately for dropouts and retained students."""
    return distributions.histograms(
        read_table(spark, data_dir, "past_students"), bins=bins
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among seven key features and the dropout label."""
    return distributions.correlations(read_table(spark, data_dir, "past_students"))


def attendance_marks_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes into a 2D grid of attendance and marks that can be plotted for any cohort size."""
    return cohort_rates.rates_by_attendance_and_marks(
        read_table(spark, data_dir, "past_students")
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample, stratified by outcome, for plotting attendance against marks."""
    points = distributions.select_scatter_points(
        read_table(spark, data_dir, "past_students")
    )
    return distributions.sample_by_outcome(points, size, seed)


def _summarize_table(name: str, table: DataFrame) -> DataFrame:
    label_expr = "dropped_out" if "dropped_out" in table.columns else "NULL"
    students = aggregate_by(
        table, ["student_id"], n_rows="count(*)", has_left=f"max(int({label_expr}))"
    )
    return aggregate_by(
        students,
        table_name=literal(name),
        n_rows="coalesce(sum(n_rows), 0)",
        n_columns=literal(len(table.columns)),
        n_students="count(*)",
        dropout_rate="avg(has_left)",
    )


def _write_statistics(
    store: Store, profiles: DataFrame, semesters: DataFrame, features: DataFrame
) -> None:
    builders: dict[str, Callable[[], DataFrame]] = {
        "profile_preview": lambda: profiles.orderBy("student_id").limit(PREVIEW_ROWS),
        "numeric_summary": lambda: distributions.describe_numeric_columns(features),
        "dropout_rate_by_branch": lambda: cohort_rates.rates_by_branch(features),
        "dropout_rate_by_income": lambda: cohort_rates.rates_by_income(features),
        "dropout_rate_by_flag": lambda: cohort_rates.rates_by_flag(features),
        "histograms": lambda: distributions.histograms(features),
        "correlations": lambda: distributions.correlations(features),
        "attendance_marks_grid": lambda: cohort_rates.rates_by_attendance_and_marks(
            features
        ),
        "attendance_trend": lambda: cohort_rates.attendance_by_semester(
            semesters, features
        ),
    }

    def write_statistic(name: str) -> None:
        store.write_csv(name, builders[name]())

    with cached(features):
        run_concurrently(
            store.spark, {name: partial(write_statistic, name) for name in builders}
        )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export profiles, history and features as CSV, write their statistics tables, and return their shapes."""
    store = Store(spark, output_dir)
    semesters = materialize(inputs.semesters(spark, data_dir))
    export_tasks = {
        history.PROFILES_OUTPUT: lambda: history.profiles_csv_exchange(
            spark, data_dir, store.root
        ),
        history.HISTORY_OUTPUT: lambda: history.store_history(store, semesters),
        history.FEATURES_OUTPUT: lambda: history.store_features(
            store, data_dir, semesters
        ),
    }
    tables = run_concurrently(spark, export_tasks)
    _write_statistics(store, *tables.values())
    return reduce(
        DataFrame.unionByName,
        (_summarize_table(name, table) for name, table in tables.items()),
    )
