"""Jobs that retrain on completed cohorts and atomically publish each model with its outputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.explain.importance import IMPORTANCE, FeatureRanking
from cohortlens.functions.sql import literal
from cohortlens.models.saving import BEST_MODEL, SavedModel, load_model, save_model
from cohortlens.models.service import redeploy_model
from cohortlens.models.succession import (
    CompletedCohorts,
    get_lineage,
    rank_features_on_fitted_rows,
    refit_with_new_cohorts,
    evaluate_model,
)
from cohortlens.operators.history import build_feature_table
from cohortlens.plans import inputs
from cohortlens.plans.scoring import publish_scored_cohort
from cohortlens.plans.training import MODEL_RESULTS_OUTPUT, save_model_results
from cohortlens.runtime import materialize_partitioned, run_concurrently
from cohortlens.schemas import ASSESSMENT
from cohortlens.sources.risk_tables import RiskTables, SharedSemesters
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table


@dataclass(frozen=True)
class PublishRun:
    """A run that refits with intakes up to ``last_intake``, or publishes the deployed model unchanged if it is None.

    ``stopped`` simulates a crash immediately after the model is written, before the commit.
    """

    last_intake: int | None = None
    stopped: bool = False


YEARLY_RUNS = (
    PublishRun(),
    PublishRun(2021),
    PublishRun(2022, stopped=True),
    PublishRun(2022),
)


class Publisher:
    """Atomically replaces a store's model, scaler, metrics, feature ranking, risk table and summary."""

    def __init__(self, store: Store, data_dir: str, first_test_year: int):
        spark = store.spark
        self._store = store
        self._data_dir = data_dir
        profiles, records = (
            read_table(spark, data_dir, name)
            for name in ("student_profiles", "semester_records")
        )
        self._semesters = SharedSemesters(inputs.materialize_semesters(spark, data_dir))
        self.features = materialize_partitioned(
            build_feature_table(profiles, self._semesters.rows)
        )
        self.cohorts = CompletedCohorts.of(self.features, records, first_test_year)

    def _write_model(self, draft: Store, last_intake: int | None) -> SavedModel:
        if not draft.has(BEST_MODEL):
            inputs.save_baseline(draft, self._data_dir)
        if last_intake is None:
            return load_model(draft)
        return save_model(
            draft,
            refit_with_new_cohorts(draft, load_model(draft), self.cohorts, last_intake),
            BEST_MODEL,
        )

    def _write_metrics(self, draft: Store, model: SavedModel) -> None:
        save_model_results(draft, model, [evaluate_model(self.cohorts.test, model)])

    def _write_risk(self, draft: Store, model: SavedModel) -> None:
        if not draft.has(IMPORTANCE, model.marker):
            rank_features_on_fitted_rows(draft, model).save(draft, model.marker)
        publish_scored_cohort(
            draft,
            draft,
            inputs.fill_missing_inputs(self.features),
            semesters=self._semesters,
        )

    def write_results(self, draft: Store, model: SavedModel) -> None:
        """Write the metrics, feature ranking, risk table and summary for the model staged in ``draft``."""
        tasks = {
            "metrics": lambda: self._write_metrics(draft, model),
            "risk": lambda: self._write_risk(draft, model),
        }
        run_concurrently(draft.spark, tasks)

    def carry_out(self, run: PublishRun) -> None:
        """Execute a publish run. A store with no model starts from a naive Bayes baseline fitted on past students."""
        draft = self._store.draft()
        model = self._write_model(draft, run.last_intake)
        if run.stopped:
            return
        self.write_results(draft, model)
        draft.release()

    def restore(self, model_id: str) -> None:
        """Redeploy an earlier model with its saved metrics and feature ranking, and rescore the risk table."""
        with self._store.together() as draft:
            model = redeploy_model(draft, model_id)
            for name in (MODEL_RESULTS_OUTPUT, IMPORTANCE):
                if draft.has(name, model.marker):
                    draft.write_document(
                        name, draft.read_document(name, model.marker), model.marker
                    )
            if not draft.has(MODEL_RESULTS_OUTPUT, model.marker):
                self._write_metrics(draft, model)
            self._write_risk(draft, model)


def read_served_results(store: Store) -> DataFrame:
    """Read each student's stored risk, with the deployed model's metrics, top factors and summary counts."""
    snapshot = store.snapshot()
    marker = load_model(snapshot).marker
    best_result = next(
        row
        for row in snapshot.read_document(MODEL_RESULTS_OUTPUT, marker)["results"]
        if row["is_best"]
    )
    tables = RiskTables(snapshot).scored_by(marker)
    summary = tables.summary().first()
    return tables.read().selectExpr(
        *ASSESSMENT.names,
        f"{best_result['n_train']}L AS n_train",
        f"{literal(best_result['f1_score'])} AS f1_score",
        f"{literal(','.join(FeatureRanking.load(snapshot, marker).top()))} AS top_factors",
        *(f"{summary[name]}L AS {name}" for name in ("high_count", "critical_count")),
    )


def retrain_and_republish(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    runs: Sequence[PublishRun] = YEARLY_RUNS,
    first_test_year: int = 2023,
) -> DataFrame:
    """Retrain with each completed cohort, publish atomically, and return the results served after each run.

    Models are evaluated on intakes from ``first_test_year`` onward and score all enrolled students. ``model_dir`` then
    serves listings, lookups and the dashboard. To publish a promoted model, pass a single run without ``last_intake``.
    """
    store, run_results = Store(spark, model_dir), []
    publisher = Publisher(store, data_dir, first_test_year)
    for run_no, run in enumerate(runs, start=1):
        publisher.carry_out(run)
        run_results.append(
            read_served_results(store).selectExpr(f"{run_no} AS run_no", "*")
        )
    return reduce(DataFrame.union, run_results)


def model_lineage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the students in the deployed model's training set, with the model generation that first included each.

    Without ``model_dir``, a baseline is first retrained with intakes up to 2021, then again with the 2022 intake.
    """
    store = Store(spark, model_dir)
    if not model_dir:
        publisher = Publisher(store, data_dir, first_test_year=2023)
        for last_intake in (2021, 2022):
            publisher.carry_out(PublishRun(last_intake))
    lineage = get_lineage(load_model(store))
    training_rows = lineage.rows(spark).drop("features")
    return training_rows.selectExpr(
        "*",
        f"{lineage.generation} AS model_generation",
        f"{lineage.n_students}L AS n_train",
    )
