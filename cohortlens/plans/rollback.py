"""Jobs that compare current and past model deployments and roll back a model that underperforms its predecessor.

Without ``model_dir``, these jobs first publish the baseline, then a successor retrained with the intakes before
``first_test_year``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens import serving
from cohortlens.functions.risk import ALERT_TIERS
from cohortlens.functions.routing import recipient
from cohortlens.functions.sql import literal_list, literal
from cohortlens.models.saving import SavedModel, load_model
from cohortlens.models.service import load_deployment_history, get_previous_model_id
from cohortlens.models.succession import get_lineage
from cohortlens.operators import metrics
from cohortlens.operators.frames import with_columns
from cohortlens.plans.republishing import Publisher, PublishRun
from cohortlens.plans.rescoring import BECAME_URGENT, compare_with_previous
from cohortlens.runtime import create_small_table
from cohortlens.schemas import RISK_TABLE
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store

MODEL_HISTORY_OUTPUT = "model_history"
ROLLBACK_CHANGES_OUTPUT = "rollback_changes"


def _prepare_model_store(
    spark: SparkSession, data_dir: str, model_dir: str | None, first_test_year: int
) -> tuple[Store, Publisher]:
    store = Store(spark, model_dir)
    publisher = Publisher(store, data_dir, first_test_year)
    if not model_dir:
        for run in (PublishRun(), PublishRun(first_test_year - 1)):
            publisher.carry_out(run)
    return store, publisher


def _evaluate_model(test_df: DataFrame, model: SavedModel, term: int) -> DataFrame:
    """Return one row with a model's confusion counts and its alert counts under its own tier thresholds."""
    is_alerted = f"risk_tier IN ({literal_list(ALERT_TIERS)})"
    lineage = get_lineage(model)
    counts = metrics.compute_confusion_counts(
        with_columns(serving.with_risk(test_df, model), predicted="predicted IS TRUE"),
        [],
        n_alerted=f"count_if({is_alerted})",
        n_leavers_alerted=f"count_if(dropped_out AND {is_alerted})",
    )
    return counts.selectExpr(
        f"{term} AS term",
        f"{literal(model.model_id)} AS model_id",
        f"{literal(model.classifier.name)} AS model_name",
        f"{lineage.generation} AS generation",
        f"{lineage.n_students}L AS n_train",
        "*",
    )


def model_history(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first_test_year: int = 2023,
) -> DataFrame:
    """Evaluate every model in the deployment history on the same test set: intakes from ``first_test_year`` onward.

    The metrics saved with each model are not comparable, because each used the test set available at the time.
    Returns one row per deployment, numbered from 1 in ``term``; the stored table also includes ``model_id``.
    """
    store, publisher = _prepare_model_store(spark, data_dir, model_dir, first_test_year)
    models = load_deployment_history(store)
    evaluations = (
        _evaluate_model(publisher.cohorts.test, model, term)
        for term, model in enumerate(models, start=1)
    )
    history = with_columns(
        metrics.with_metrics(reduce(DataFrame.union, evaluations)),
        in_service=f"term = {len(models)}",
    )
    return store.write_table(MODEL_HISTORY_OUTPUT, history).drop("model_id")


def roll_back_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    term: int | None = None,
    first_test_year: int = 2023,
) -> DataFrame:
    """Redeploy an earlier model with its metrics and feature ranking, and return the change for each student.

    ``term`` selects a deployment from ``model_history`` and defaults to the current model's predecessor. The restored
    model scores the current records, and all outputs are replaced atomically. ``alert_to`` is the alert recipient for
    students it escalates to High or Critical. With an explicit ``term``, retries restore the same model.
    """
    store, publisher = _prepare_model_store(spark, data_dir, model_dir, first_test_year)
    model_ids_by_term = {
        term_no: model.model_id
        for term_no, model in enumerate(load_deployment_history(store), start=1)
    }
    if term is not None and term not in model_ids_by_term:
        raise ValueError(
            f"The terms of service in {store.root} are 1 to {len(model_ids_by_term)}, not {term}."
        )
    tables = RiskTables(store)
    previous_risk = (
        tables.read() if tables.exists() else create_small_table(spark, [], RISK_TABLE)
    )
    publisher.restore(
        get_previous_model_id(store) if term is None else model_ids_by_term[term]
    )

    changes = with_columns(
        compare_with_previous(tables.read(), previous_risk),
        change="coalesce(change, 'same')",
        alert_to=f"IF({BECAME_URGENT}, {recipient()}, NULL)",
        n_train=f"{get_lineage(load_model(store)).n_students}L",
    )
    return store.write_table(ROLLBACK_CHANGES_OUTPUT, changes)
