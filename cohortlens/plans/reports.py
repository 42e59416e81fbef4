"""Jobs that aggregate assessed students into reports.

The risk table is read from ``risk_dir`` if given, and otherwise derived from the input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.operators import risk_reports
from cohortlens.operators.listings import CohortFilter
from cohortlens.plans import inputs
from cohortlens.plans.listings import IN_MAIN_BRANCHES, MAIN_BRANCHES
from cohortlens.sources.risk_tables import RISK_SUMMARY_OUTPUT
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

IN_COUNSELING = CohortFilter(
    tracks=("Welfare", "Academic", "Career Guidance"), branches=MAIN_BRANCHES
)


def publish_summary(store: Store, risk: DataFrame) -> DataFrame:
    """Write the risk table summary as a single JSON document and read it back."""
    return store.write_json(RISK_SUMMARY_OUTPUT, risk_reports.summarize_risk(risk))


def risk_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_dir: str | None = None,
) -> DataFrame:
    """Publish the number of scored students, their mean probability and the counts per tier and track."""
    risk = inputs.load_assessed_students(spark, data_dir, risk_dir)
    return risk_reports.key_figures(publish_summary(Store(spark, output_dir), risk))


def tier_distribution(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    cohort: CohortFilter = IN_COUNSELING,
) -> DataFrame:
    """Count a cohort's students in each of the four tiers."""
    return risk_reports.count_by_tier(
        cohort.apply(inputs.load_assessed_students(spark, data_dir, risk_dir))
    )


def track_distribution(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    cohort: CohortFilter = IN_MAIN_BRANCHES,
) -> DataFrame:
    """Count a cohort's students on each counseling track, with each track's share."""
    return risk_reports.count_by_track(
        cohort.apply(inputs.load_assessed_students(spark, data_dir, risk_dir))
    )


def vulnerability_matrix(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate student counts by vulnerability segment and risk tier."""
    return risk_reports.pivot_segments_by_tier(
        inputs.load_assessed_students(spark, data_dir, risk_dir)
    )


def attendance_risk_points(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Return each scored student's mean attendance, dropout probability and risk tier."""
    return risk_reports.attendance_against_risk(
        inputs.risk_table(spark, data_dir, risk_dir)
    )


def branch_choices(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """List the distinct branches of scored students in sorted order, for use as filter options."""
    return risk_reports.list_branches(
        inputs.load_assessed_students(spark, data_dir, risk_dir)
    )


def action_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who need each counseling action, per branch."""
    return risk_reports.compute_action_workload(
        inputs.load_students_with_history(spark, data_dir)
    )


def tier_transitions(
    spark: SparkSession, data_dir: str, cuts: TierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count tier transitions between each student's consecutive scores."""
    return risk_reports.build_transition_matrix(
        risk_reports.count_tier_transitions(
            read_table(spark, data_dir, "risk_scores"), cuts
        )
    )
