"""Jobs that list, search and look up assessed students.

The risk table is read from ``risk_dir`` if given, and otherwise derived from the input tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.functions.risk import TIERS
from cohortlens.operators import listings
from cohortlens.operators.frames import with_columns
from cohortlens.operators.listings import CohortFilter, PageRequest
from cohortlens.plans import inputs
from cohortlens.plans.counseling import publish_risk_table
from cohortlens.plans.scoring import score_cohort
from cohortlens.runtime import materialize, create_small_table
from cohortlens.schemas import ASSESSMENT, select_fields
from cohortlens.serving import FACTOR_COLUMNS
from cohortlens.sources.risk_tables import RiskTables
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table

MAIN_BRANCHES = ("Computer Science", "Mechanical", "Electrical", "Civil")

IN_MAIN_BRANCHES = CohortFilter(branches=MAIN_BRANCHES)
EXPLORER_COHORT = CohortFilter(
    TIERS, ("Monitoring", "Academic", "Welfare"), MAIN_BRANCHES
)

# Default requests: the first page, a filtered search, and an out-of-range page that returns only the total count.
STANDING_LISTINGS = (
    PageRequest(),
    PageRequest(
        tier="High", track="Academic", search="stu.*[1-5]$", offset=5, limit=500
    ),
    PageRequest(tier="Critical", offset=1_000_000_000),
)


def list_students(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    pages: Sequence[PageRequest] = STANDING_LISTINGS,
) -> DataFrame:
    """Return a filtered page of students for each request, with the total match count before pagination."""
    risk = inputs.load_assessed_students(spark, data_dir, risk_dir).select(
        *ASSESSMENT.names
    )
    return listings.pages(risk if risk_dir else materialize(risk), pages)


def _filter_by_student_ids(
    df: DataFrame, student_ids: Sequence[str] | None
) -> DataFrame:
    """Filter to ``student_ids``, if given. Unlike a join, the predicate is pushed down to the file scans."""
    return (
        df
        if student_ids is None
        else df.filter(col("student_id").isin(list(student_ids)))
    )


def _build_id_table(spark: SparkSession, student_ids: Sequence[str]) -> DataFrame:
    return create_small_table(
        spark,
        [{"student_id": student_id} for student_id in student_ids],
        select_fields(ASSESSMENT, "student_id"),
    )


def student_detail(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    student_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Look up each student's risk row and actions by exact ID, flagging IDs that are not found.

    ``student_ids`` defaults to all students in ``scoring_requests``.
    """
    if student_ids is None:
        requested_ids = read_table(spark, data_dir, "scoring_requests")
    else:
        requested_ids = _build_id_table(spark, student_ids)
    details = listings.look_up_students(
        _filter_by_student_ids(
            inputs.risk_table(spark, data_dir, risk_dir), student_ids
        ),
        requested_ids,
    )
    return with_columns(details, actions="array_join(actions, ',')")


def student_explorer(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    cohort: CohortFilter = EXPLORER_COHORT,
    search: str | None = None,
) -> DataFrame:
    """Rank all students in a cohort, or all whose ID matches a search, by descending risk."""
    with inputs.risk_table_to_filter(spark, data_dir, risk_dir) as risk:
        return listings.build_explorer_table(risk, cohort, search)


def student_cards(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Format each scored student's profile, metrics and recommended actions as display text for staff."""
    return listings.build_detail_cards(inputs.risk_table(spark, data_dir, risk_dir))


def student_drilldown(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    student_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Join risk and profile data with per-semester attendance and marks, for all scored students or the given IDs.

    If ``risk_dir`` also stores semesters, they are used instead of reading the semester log.
    """
    if risk_dir:
        tables = RiskTables(Store(spark, risk_dir))
        risk = tables.read()
        semesters = inputs.load_display_semesters(spark, data_dir, tables)
    else:
        risk = inputs.load_assessed_students(spark, data_dir)
        semesters = inputs.semesters(spark, data_dir)
    return listings.build_drilldown(
        _filter_by_student_ids(risk, student_ids),
        _filter_by_student_ids(semesters, student_ids),
    )


def prepare_drilldown(
    spark: SparkSession, data_dir: str, risk_dir: str | None = None
) -> DataFrame:
    """Store the risk table and semesters with matching bucketing, and return the drilldown for all students.

    Subsequent drilldowns need no shuffle, and a single-student drilldown reads one file per table.
    Without ``risk_dir``, a risk table is first published from the issued scores.
    """
    store = Store(spark, risk_dir)
    if not risk_dir:
        publish_risk_table(spark, data_dir, store.root)
    RiskTables(store).add_semesters(inputs.semesters(spark, data_dir))
    return student_drilldown(spark, data_dir, store.root)


def priority_alerts(
    spark: SparkSession,
    data_dir: str,
    risk_dir: str | None = None,
    cohort: CohortFilter = IN_MAIN_BRANCHES,
    size: int = 10,
) -> DataFrame:
    """Return a cohort's top ``size`` High or Critical students by risk, with tags and display labels."""
    cards = listings.build_priority_cards(
        cohort.apply(inputs.load_assessed_students(spark, data_dir, risk_dir)), size
    )
    return cards.select(
        "position",
        *ASSESSMENT.names,
        "branch",
        "tags",
        "track_slug",
        "probability_text",
    )


def serve_scored_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_dir: str | None = None,
    listing: PageRequest = PageRequest(tier="Critical", track="Welfare"),
    student_ids: Sequence[str] | None = None,
    min_tier: str = "High",
) -> DataFrame:
    """Query a stored risk table for a listing, lookups and alerts, and write the results with top factors as JSON.

    A model is only needed when ``risk_dir`` is omitted, in which case the past students are scored first.
    ``student_ids`` defaults to all past students.
    """
    store = Store(spark, output_dir)
    if not risk_dir:
        score_cohort(spark, data_dir, store.root)
    risk = RiskTables(Store(spark, risk_dir or store.root)).read_with_factors()
    requested_ids = (
        read_table(spark, data_dir, "past_students")
        if student_ids is None
        else _build_id_table(spark, student_ids)
    )
    responses = store.write_json(
        "answers",
        listings.answers(
            risk,
            listing,
            requested_ids,
            min_tier,
            _filter_by_student_ids(risk, student_ids),
        ),
    )
    scalar_columns = (
        name
        for name in responses.columns
        if name not in ("top_risk_factors", "actions")
    )
    return responses.selectExpr(
        *scalar_columns, *FACTOR_COLUMNS, "array_join(actions, ',') AS actions"
    )
