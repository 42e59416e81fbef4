"""Incremental rescoring of the stored risk table from new semester records, with alerts for escalated risk."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens import serving
from cohortlens.explain.importance import FeatureRanking
from cohortlens.functions.risk import ALERT_TIERS, tier_level
from cohortlens.functions.routing import recipient
from cohortlens.functions.sql import literal_list, literal
from cohortlens.models.saving import load_model
from cohortlens.operators.frames import with_columns
from cohortlens.operators.history import get_current_semesters, build_feature_table
from cohortlens.plans import inputs
from cohortlens.runtime import materialize, create_small_table
from cohortlens.schemas import ASSESSMENT, TEXT, build_schema
from cohortlens.sources.feed import AppendOnlyTable
from cohortlens.sources.key_order import BatchKeys
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

RISK_ALERTS_OUTPUT = "risk_alerts"
RISK_ALERTS = build_schema(ASSESSMENT, previous_tier=TEXT, alert_to=TEXT)

BECAME_URGENT = (
    f"change IN ('new', 'raised') AND risk_tier IN ({literal_list(ALERT_TIERS)})"
)

_PREVIOUS = ("previous_probability", "previous_tier", "previous_track")


def compare_with_previous(risk: DataFrame, previous: DataFrame) -> DataFrame:
    """Join each assessment to its previous one and add the tier ``change``: new, raised, lowered, or null if same."""
    previous_risk = previous.selectExpr(*ASSESSMENT.names, "true").toDF(
        "student_id", *_PREVIOUS, "_was_there"
    )
    current_level = tier_level()
    previous_level = tier_level("previous_tier")
    change = f"""CASE WHEN _was_there IS NULL THEN 'new'
                      WHEN {current_level} > {previous_level} THEN 'raised' WHEN {current_level} < {previous_level} THEN 'lowered' END"""
    return with_columns(
        risk.select(*ASSESSMENT.names).join(previous_risk, "student_id", "left"),
        change=change,
    ).drop("_was_there")


class LiveRiskTable:
    """A served risk table, updated incrementally from record batches using the model deployed in ``model_store``.

    Each batch's semesters, risk rows, summary and alerts are committed atomically, so a failed batch leaves them
    unchanged and can be retried. A batch with no new data writes nothing.
    """

    def __init__(self, store: Store, models: Store, profiles: DataFrame):
        self._store, self._profiles = store, profiles
        self._model = load_model(models)
        self._ranking = FeatureRanking.load(models, self._model.marker)

    def _score(self, profiles: DataFrame, semesters: DataFrame) -> DataFrame:
        students = inputs.fill_missing_inputs(build_feature_table(profiles, semesters))
        return materialize(serving.risk_table(students, self._model, self._ranking))

    def build(self, records: DataFrame) -> None:
        """Build and publish the table from scratch using ``records``, without generating alerts."""
        semesters = materialize(get_current_semesters(records))
        risk = self._score(self._profiles, semesters)
        RiskTables(self._store).write_scored(
            risk, self._model.marker, semesters, export=False
        )

    def apply(self, records: DataFrame) -> DataFrame:
        """Rescore students with new or changed data in ``records`` and return the resulting alerts."""
        tables = RiskTables(self._store).scored_by(self._model.marker)
        batch_keys = BatchKeys.in_rows(records, "student_id")
        ledger = tables.ledger()
        empty_alerts = create_small_table(self._store.spark, [], RISK_ALERTS)
        if ledger.knows(records, batch_keys):
            return empty_alerts
        semesters = materialize(ledger.revised_by(records, batch_keys))
        if semesters.isEmpty():
            return empty_alerts
        risk = self._score(batch_keys.near(self._profiles), semesters)
        with self._store.together() as draft:
            escalated = compare_with_previous(
                risk, RiskTables(draft).update(risk, semesters, batch_keys)
            ).filter(BECAME_URGENT)
            AppendOnlyTable(draft, RISK_ALERTS_OUTPUT, RISK_ALERTS).append(
                with_columns(escalated, alert_to=recipient())
            )
        return self._store.read_table(RISK_ALERTS_OUTPUT, RISK_ALERTS)


def rescore_on_new_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cut: str = "2023-01-01",
    deliveries: int = 2,
    resume: bool = False,
) -> DataFrame:
    """Rescore students with records on or after ``cut``, upsert them into the risk table, and alert on escalations.

    The table is first built from the earlier records, unless ``resume`` is set to reuse the one in ``output_dir``.
    The batch is applied ``deliveries`` times to simulate scheduler retries; updates are idempotent.
    """
    store = Store(spark, output_dir)
    records = read_table(spark, data_dir, "semester_records")
    model_store = inputs.resolve_model_store(
        store, data_dir, model_dir, ranked=True, reuse=resume
    )
    table = LiveRiskTable(
        store, model_store, read_table(spark, data_dir, "student_profiles")
    )
    is_before_cutoff = f"recorded_at < CAST({literal(cut)} AS TIMESTAMP_NTZ)"
    if not resume:
        table.build(records.filter(is_before_cutoff))
    initial_risk = RiskTables(store).read()
    batch = records.filter(f"NOT {is_before_cutoff}")
    alerts_per_delivery = [table.apply(batch) for _ in range(deliveries)]
    alerts = reduce(
        DataFrame.union, alerts_per_delivery, create_small_table(spark, [], RISK_ALERTS)
    )

    batch_students = batch.selectExpr("student_id", "'rescored' AS _reason").distinct()
    changes = compare_with_previous(RiskTables(store).read(), initial_risk).join(
        batch_students, "student_id", "left"
    )
    labeled_changes = with_columns(
        changes, change="coalesce(change, _reason, 'untouched')"
    ).drop("_reason")
    return labeled_changes.join(
        alerts.select("student_id", "alert_to"), "student_id", "left"
    )
