"""Jobs that detect training rows made stale by corrections or late-arriving results, and refit on corrected data.

Without ``model_dir``, these jobs use the baseline model as it would have been fitted on the ``fitted_on`` date:
on the past students plus the intakes up to ``last_intake``, using only records from before that date.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.routing import recipient
from cohortlens.functions.sql import literal
from cohortlens.models.reconciliation import (
    IS_STALE,
    apply_corrections,
    reconcile_fitted_rows,
    build_current_rows,
)
from cohortlens.models.saving import BEST_MODEL, SavedModel, load_model, save_model
from cohortlens.models.succession import (
    CompletedCohorts,
    get_lineage,
    refit_with_new_cohorts,
    train_challenger,
)
from cohortlens.operators.frames import with_columns
from cohortlens.operators.history import build_feature_table, semesters_by_student
from cohortlens.plans import inputs
from cohortlens.plans.republishing import Publisher, PublishRun
from cohortlens.plans.rescoring import BECAME_URGENT, compare_with_previous
from cohortlens.runtime import materialize
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

STALE_ROWS_OUTPUT = "stale_training_rows"
REFIT_CHANGES_OUTPUT = "refit_changes"

# FITTED_ON is the month after the final results for LAST_INTAKE were due.
FITTED_ON, LAST_INTAKE = "2023-08-01", 2021

_FINDINGS = (
    "origin",
    "student_id",
    "generation",
    "dropped_out",
    "status",
    "changed_features",
)


def _prepare_model_store(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    fitted_on: str,
    last_intake: int,
) -> Store:
    store = Store(spark, model_dir)
    if not model_dir:
        profiles, records = (
            read_table(spark, data_dir, name)
            for name in ("student_profiles", "semester_records")
        )
        snapshot = records.filter(
            f"recorded_at < CAST({literal(fitted_on)} AS TIMESTAMP_NTZ)"
        )
        cohorts = CompletedCohorts.of(
            build_feature_table(profiles, semesters_by_student(snapshot)),
            snapshot,
            last_intake + 1,
        )
        save_model(
            store,
            refit_with_new_cohorts(
                store, inputs.fit_baseline(store, data_dir), cohorts, last_intake
            ),
            BEST_MODEL,
        )
    return store


def _reconcile_model_rows(
    model: SavedModel, data_dir: str, enrolled_features: DataFrame
) -> DataFrame:
    spark = enrolled_features.sparkSession
    current_rows = build_current_rows(
        read_table(spark, data_dir, "past_students"), enrolled_features, model.encoding
    )
    return reconcile_fitted_rows(get_lineage(model).rows(spark), current_rows)


def audit_fitted_rows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fitted_on: str = FITTED_ON,
    last_intake: int = LAST_INTAKE,
) -> DataFrame:
    """Reconcile each of the serving model's training rows against the current source tables.

    ``dropped_out`` is the label used in training. ``status`` is one of unchanged, corrected, relabelled,
    incomplete or absent, and ``changed_features`` lists the features that differ.
    """
    model = load_model(
        _prepare_model_store(spark, data_dir, model_dir, fitted_on, last_intake)
    )
    return _reconcile_model_rows(
        model, data_dir, inputs.features(spark, data_dir)
    ).select(*_FINDINGS)


def refit_on_corrections(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_test_year: int = 2023,
    fitted_on: str = FITTED_ON,
    last_intake: int = LAST_INTAKE,
) -> DataFrame:
    """Refit the serving model on its corrected training rows and report the change in each student's risk.

    No students are added, and intakes from ``first_test_year`` onward are held out. The model, its results, the
    ``n_stale`` stale rows and the changes are published atomically. ``alert_to`` is the recipient to notify when a
    student escalates to High or Critical. The refit is skipped if no rows are stale, so a rerun raises no alerts.
    """
    store = _prepare_model_store(spark, data_dir, model_dir, fitted_on, last_intake)
    model = load_model(store)
    publisher = Publisher(store, data_dir, first_test_year)
    if not RiskTables(store).exists():
        publisher.carry_out(PublishRun())
    previous_risk = RiskTables(store).scored_by(model.marker).read()
    lineage = get_lineage(model)
    reconciled = materialize(_reconcile_model_rows(model, data_dir, publisher.features))
    n_stale = reconciled.filter(IS_STALE).count()

    def compute_changes(serving_store: Store) -> DataFrame:
        return with_columns(
            compare_with_previous(RiskTables(serving_store).read(), previous_risk),
            change="coalesce(change, 'same')",
            alert_to=f"IF({BECAME_URGENT}, {recipient()}, NULL)",
            n_train=f"{get_lineage(load_model(serving_store)).n_students}L",
            n_stale=f"{n_stale}L",
        )

    if not n_stale:
        return compute_changes(store)
    with store.together() as staging:
        staging.write_table(
            STALE_ROWS_OUTPUT, reconciled.filter(IS_STALE).select(*_FINDINGS)
        )
        corrected_rows = apply_corrections(reconciled, lineage.generation + 1)
        refitted_model = train_challenger(
            staging,
            model,
            lineage.followed_by(
                staging, corrected_rows, publisher.cohorts.test, model.model_id
            ),
        )
        publisher.write_results(
            staging, save_model(staging, refitted_model, BEST_MODEL)
        )
        return staging.write_table(REFIT_CHANGES_OUTPUT, compute_changes(staging))
