"""Jobs that derive counseling tracks, actions, alerts and worklists from issued scores.

Jobs that take ``risk_dir`` read the risk table written there by :func:`publish_risk_table`
or by a cohort scoring job. If it is omitted, they compute the published table's rows from the input tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from cohortlens.functions.actions import BRIEF_PLAYBOOK, DETAILED_PLAYBOOK
from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.functions.routing import DEFAULT_TOP_FACTORS, track_by_feature_values
from cohortlens.operators import assessment, listings
from cohortlens.operators.frames import with_columns
from cohortlens.plans import inputs
from cohortlens.schemas import ASSESSMENT, RISK_PROFILE, RISK_TABLE
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

# Two feature importance rankings to compare: one emphasizes fees, the other engagement.
FEES_OR_ENGAGEMENT = (
    ("avg_attendance", "max_fee_delay", "is_orphan", "avg_ia_score", "age"),
    ("avg_attendance", "extracurricular_rate", "avg_fee_delay", "is_orphan", "age"),
)

_ACTION_COLUMNS = ("student_id", "position", "counseling_track", "action")


def publish_risk_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: TierThresholds = DEFAULT_THRESHOLDS,
    top_factors: Sequence[str] = DEFAULT_TOP_FACTORS,
) -> DataFrame:
    """Write each student's current probability, tier and track along with their profile and summary metrics."""
    profiles = read_table(spark, data_dir, "student_profiles")
    assessed = assessment.assess_risk(
        inputs.latest_scores(spark, data_dir), profiles, cuts, top_factors
    )
    risk_df = assessment.with_history(
        assessed, inputs.semesters(spark, data_dir)
    ).selectExpr(*RISK_TABLE.names)
    return RiskTables(Store(spark, output_dir)).write_published(risk_df)


def rescoring_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students who are missing from the risk table or whose score predates their records, with the reason."""
    scores, records = (
        read_table(spark, data_dir, name)
        for name in ("risk_scores", "semester_records")
    )
    return assessment.find_stale_scores(
        scores, records, read_table(spark, data_dir, "student_profiles")
    )


def route_by_importance(
    spark: SparkSession,
    data_dir: str,
    rankings: Sequence[Sequence[str]] = FEES_OR_ENGAGEMENT,
    cuts: TierThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the track each student would be assigned under each feature importance ranking."""
    profiles = read_table(spark, data_dir, "student_profiles")
    assessed = assessment.assess_risk(
        inputs.latest_scores(spark, data_dir), profiles, cuts
    )
    return assessment.route_under_rankings(assessed, rankings)


def route_by_row(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Assign each student a track from their tier and feature values, ignoring model feature importance."""
    return inputs.risk_table(spark, data_dir, risk_dir).selectExpr(
        "student_id",
        "risk_tier",
        "fee_defaults_count",
        f"{track_by_feature_values()} AS counseling_track",
    )


def routing_policy_comparison(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Count the students assigned the same or different tracks by the two routing policies."""
    return assessment.compare_routing(inputs.risk_table(spark, data_dir, risk_dir))


def actions_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ordered detailed playbook actions for each student's track, keeping those whose conditions are met."""
    return assessment.explode_actions(
        inputs.load_students_with_history(spark, data_dir), DETAILED_PLAYBOOK
    ).select(*_ACTION_COLUMNS)


def actions_brief(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """List the ordered brief playbook actions for each student's track. Most are unconditional."""
    return assessment.explode_actions(
        inputs.load_assessed_students(spark, data_dir, risk_dir), BRIEF_PLAYBOOK
    ).select(*_ACTION_COLUMNS)


def alert_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_dir: str | None = None,
    min_tier: str = "High",
) -> DataFrame:
    """Write JSON alerts for students at or above ``min_tier``, ranked by descending risk, with their actions."""
    with inputs.risk_table_to_filter(spark, data_dir, risk_dir) as risk_df:
        alerts = listings.alerts(risk_df, min_tier)
    Store(spark, output_dir).write_json("alerts", alerts)
    return with_columns(alerts, actions="array_join(actions, ',')")


def recipient_worklists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_dir: str | None = None,
) -> DataFrame:
    """Write student worklists partitioned by recipient role and sorted by queue position."""
    assessed = inputs.load_assessed_students(spark, data_dir, risk_dir).select(
        *ASSESSMENT.names
    )
    worklists = listings.worklists(assessed).sortWithinPartitions(
        "recipient", "queue_position"
    )
    return Store(spark, output_dir).write_table(
        "worklists", worklists, partition_by=["recipient"]
    )


def export_risk_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_dir: str | None = None,
) -> DataFrame:
    """Export student risk as JSON Lines for downstream systems, and return the raw lines with their parsed fields."""
    store = Store(spark, output_dir)
    risk_df = inputs.load_assessed_students(spark, data_dir, risk_dir).selectExpr(
        *ASSESSMENT.names, *RISK_PROFILE.names
    )
    store.write_json("risk_records", risk_df)
    lines = spark.read.text(store.path("risk_records")).toDF("record")
    return lines.withColumn(
        "risk", from_json("record", risk_df.schema, {"mode": "FAILFAST"})
    ).select("risk.*", "record")
