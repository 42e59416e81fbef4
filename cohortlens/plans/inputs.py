"""Input loaders and helpers shared by several jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortlens.explain.explainer import rank_features
from cohortlens.models.encoding import (
    SOURCE_COLUMNS,
    STANDARD_ENCODING,
    Encoding,
    filter_complete_rows,
    select_training_rows,
    with_features,
)
from cohortlens.models.lineage import Lineage
from cohortlens.models.naive_bayes import NaiveBayes
from cohortlens.models.saving import BEST_MODEL, SavedModel, save_model
from cohortlens.operators import assessment, intake, metrics
from cohortlens.operators.history import (
    PROGRAMME_SEMESTERS,
    get_current_semesters,
    build_feature_table,
    get_partitioned_semesters,
    semesters_by_student,
)
from cohortlens.runtime import (
    cached,
    materialize_partitioned,
    run_concurrently,
    runtime_filters,
)
from cohortlens.schemas import ASSESSMENT, RISK_PROFILE, RISK_TABLE
from cohortlens.sources.buckets import choose_bucket_count
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table, repartition_across_cores


def semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each student and semester, in summarised form."""
    return get_current_semesters(read_table(spark, data_dir, "semester_records"))


def materialize_semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize :func:`semesters` partitioned by student, so later aggregations and joins avoid a shuffle.

    Writing the result alongside a risk table also avoids a shuffle if that table has at least one bucket per core.
    """
    profiles, records = (
        read_table(spark, data_dir, name)
        for name in ("student_profiles", "semester_records")
    )
    n_buckets = choose_bucket_count(
        max(profiles.count(), records.count() // PROGRAMME_SEMESTERS)
    )
    n_cores = spark.sparkContext.defaultParallelism
    return materialize_partitioned(
        get_partitioned_semesters(records, max(n_buckets, n_cores))
    )


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk score for each student."""
    return assessment.get_latest_scores(read_table(spark, data_dir, "risk_scores"))


def load_assessed_students(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Load scored students with profile, tier and track from ``risk_dir``, or compute them from the input tables."""
    if risk_dir:
        return RiskTables(Store(spark, risk_dir)).read()
    return assessment.assess_risk(
        latest_scores(spark, data_dir), read_table(spark, data_dir, "student_profiles")
    )


def load_students_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load assessed students with their semester aggregates, including the failed subject count."""
    return assessment.with_history(
        load_assessed_students(spark, data_dir), semesters(spark, data_dir)
    )


def risk_table(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Read the risk table from ``risk_dir`` if given, otherwise compute it from the input tables."""
    if risk_dir:
        return RiskTables(Store(spark, risk_dir)).read()
    return load_students_with_history(spark, data_dir).selectExpr(*RISK_TABLE.names)


@contextmanager
def risk_table_to_filter(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> Iterator[DataFrame]:
    """Yield the risk table for a ``with`` block that filters it by tier, track or branch.

    Students are assessed first. The ids that match the block's filter are then pushed down to the semester record
    scan as a runtime Bloom filter, so other students' records are not summarised, shuffled or aggregated.
    """
    if risk_dir:
        yield risk_table(spark, data_dir, risk_dir)
        return
    assessed_df = load_assessed_students(spark, data_dir).select(
        *ASSESSMENT.names, *RISK_PROFILE.names
    )
    with cached(assessed_df), runtime_filters(spark, n_keys=assessed_df.count()):
        yield assessment.with_history(
            assessed_df, semesters(spark, data_dir)
        ).selectExpr(*RISK_TABLE.names)


def load_display_semesters(
    spark: SparkSession, data_dir: str, risk_tables: RiskTables
) -> DataFrame:
    """Load the semesters stored with a risk table for display, falling back to the source semester records."""
    stored_df = risk_tables.semesters()
    return semesters(spark, data_dir) if stored_df is None else stored_df


def load_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest score for each model and student, labelled with the student's actual outcome."""
    scores = read_table(spark, data_dir, "risk_scores")
    return metrics.get_labelled_predictions(
        scores, read_table(spark, data_dir, "semester_records")
    )


def load_training_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past students, dropping rows that contain nulls."""
    return filter_complete_rows(read_table(spark, data_dir, "past_students"))


def load_training_features(
    spark: SparkSession, data_dir: str, encoding: Encoding = STANDARD_ENCODING
) -> DataFrame:
    """Load the id, label and ``features`` of past students, dropping rows that contain nulls."""
    return select_training_rows(load_training_students(spark, data_dir), encoding)


def features(
    spark: SparkSession,
    data_dir: str,
    horizon: int = PROGRAMME_SEMESTERS,
    **extra_aggs: str,
) -> DataFrame:
    """Build the enrolled students' feature table plus any ``extra_aggs``, shuffling the semester records once."""
    semesters_df = semesters_by_student(read_table(spark, data_dir, "semester_records"))
    return build_feature_table(
        read_table(spark, data_dir, "student_profiles"),
        semesters_df,
        horizon,
        **extra_aggs,
    )


def fill_missing_inputs(students: DataFrame) -> DataFrame:
    """Fill missing model inputs in feature table rows with their default values."""
    return intake.fill_defaults(
        students, {name: intake.REQUEST_DEFAULTS[name] for name in SOURCE_COLUMNS}
    )


def load_enrolled_students(
    spark: SparkSession, data_dir: str, semesters_df: DataFrame | None = None
) -> DataFrame:
    """Build the enrolled students' feature table, filling missing model inputs with defaults.

    Pass ``semesters_df`` to reuse current semester records that are already loaded.
    """
    if semesters_df is None:
        return fill_missing_inputs(features(spark, data_dir))
    return fill_missing_inputs(
        build_feature_table(
            read_table(spark, data_dir, "student_profiles"), semesters_df
        )
    )


def load_parsed_requests(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and parse requests, returning their typed fields, ``errors`` and any ``extra_cols``."""
    requests = read_table(spark, data_dir, "scoring_requests").select(
        "request_id", "student_id", "payload", *extra_cols
    )
    return intake.parse_requests(requests.dropDuplicates(["request_id"]))


def checked_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate form submissions, adding an ``errors`` column."""
    return intake.validate_forms(
        read_table(spark, data_dir, "form_submissions").dropDuplicates(["form_id"])
    )


def load_encoded_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded ``features`` of each valid short form."""
    valid_df = checked_forms(spark, data_dir).filter(intake.IS_ACCEPTED)
    return with_features(intake.expand_forms(valid_df)).select("form_id", "features")


def load_upload_lines(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse every uploaded CSV line into a typed row with its ``errors`` and its file's ``extra_cols``."""
    chunks = intake.split_uploads_into_chunks(
        read_table(spark, data_dir, "csv_uploads"), extra_cols
    )
    return intake.parse_upload_lines(repartition_across_cores(chunks), extra_cols)


def write_by_validity(store: Store, name: str, validated_df: DataFrame) -> DataFrame:
    """Write rows partitioned by ``is_valid`` in a single pass and return all rows with that column added."""
    return store.write_table(
        name,
        validated_df.selectExpr("*", f"{intake.IS_ACCEPTED} AS is_valid"),
        ["is_valid"],
    )


def compute_baseline_attributions(
    spark: SparkSession, data_dir: str
) -> tuple[NaiveBayes, DataFrame]:
    """Fit naive Bayes on all past students and return the model and the rows with log-odds attributions (``phi``)."""
    students = load_training_features(spark, data_dir)
    model = NaiveBayes.fit_rows(students)
    return model, students.selectExpr("*", f"{model.contributions()} AS phi")


def fit_baseline(store: Store, data_dir: str) -> SavedModel:
    """Fit naive Bayes on all past students while concurrently writing the training rows to ``store``."""
    students = load_training_features(store.spark, data_dir)
    tasks = {
        "model": lambda: NaiveBayes.fit_rows(students),
        "lineage": lambda: Lineage.begin(store, students),
    }
    model, lineage = run_concurrently(store.spark, tasks).values()
    return SavedModel(model, lineage=lineage)


def save_baseline(store: Store, data_dir: str) -> SavedModel:
    """Fit the naive Bayes baseline and save it as the deployed model."""
    return save_model(store, fit_baseline(store, data_dir), BEST_MODEL)


def resolve_model_store(
    store: Store,
    data_dir: str,
    model_dir: str | None,
    *,
    ranked: bool = False,
    reuse: bool = False,
) -> Store:
    """Return the store that holds a scoring job's model and, if ``ranked`` is set, its feature ranking.

    Uses ``model_dir`` if given. Otherwise, fits a naive Bayes baseline on the past students and
    saves it under the job's ``store``. With ``reuse``, an existing baseline is not refitted.
    """
    if model_dir:
        return Store(store.spark, model_dir)
    baseline_store = Store(store.spark, f"{store.root}/baseline")
    if not (reuse and baseline_store.has(BEST_MODEL)):
        model = save_baseline(baseline_store, data_dir)
        if ranked:
            rank_features(
                load_training_features(store.spark, data_dir), model.classifier
            ).save(baseline_store, model.marker)
    return baseline_store
