"""Filtered, ranked and paginated views of the risk table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, lit

from cohortlens.functions import labels
from cohortlens.functions.actions import BRIEF_PLAYBOOK, action_texts
from cohortlens.functions.risk import ALERT_TIERS, TIERS, tier_level
from cohortlens.functions.routing import recipient
from cohortlens.functions.sql import literal_list
from cohortlens.operators.assessment import with_actions
from cohortlens.operators.frames import with_columns
from cohortlens.operators.ranking import SortOrder, number_rows, get_top_rows
from cohortlens.runtime import create_small_table
from cohortlens.schemas import INT, LONG, build_schema

MAX_PAGE_SIZE = 500

# Pages that end within this many rows use a top-k query; deeper pages require numbering all matching rows.
SHALLOW_ROWS = 10_000

EXPLORER_COLUMNS = (
    "student_id",
    "risk_tier",
    "counseling_track",
    "dropout_probability",
    "branch",
    "age",
    "is_orphan",
    "is_first_gen",
    "avg_attendance",
    "avg_ia_score",
    "fee_defaults_count",
)


def order_by_risk_desc() -> SortOrder:
    """Return a sort order of descending dropout probability. Ties are common, so ``student_id`` breaks them."""
    return [desc("dropout_probability"), "student_id"]


def id_matches(pattern: str) -> Column:
    """Return a predicate that matches a Java regular expression anywhere in ``student_id``, ignoring case."""
    return col("student_id").rlike(f"(?iu){pattern}")


@dataclass(frozen=True)
class CohortFilter:
    """Filter on risk tier, counseling track and branch. ``None`` matches all rows; an empty list matches none."""

    tiers: Sequence[str] | None = None
    tracks: Sequence[str] | None = None
    branches: Sequence[str] | None = None

    def apply(self, risk: DataFrame) -> DataFrame:
        allowed_values = {
            "risk_tier": self.tiers,
            "counseling_track": self.tracks,
            "branch": self.branches,
        }
        for column, values in allowed_values.items():
            if values is not None:
                risk = risk.filter(col(column).isin(list(values)))
        return risk


EVERYONE = CohortFilter()


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of students, ordered by ID. Missing or empty filters are ignored."""

    tier: str | None = None
    track: str | None = None
    search: str | None = None
    offset: int = 0
    limit: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_PAGE_SIZE:
            raise ValueError(
                f"limit must be between 1 and {MAX_PAGE_SIZE}, got {self.limit}."
            )
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, got {self.offset}.")

    def condition(self) -> Column:
        predicate = lit(True)
        if self.tier:
            predicate &= col("risk_tier") == self.tier
        if self.track:
            predicate &= col("counseling_track") == self.track
        if self.search:
            predicate &= id_matches(self.search)
        return predicate


def pages(risk: DataFrame, page_requests: Sequence[PageRequest]) -> DataFrame:
    """Return the requested pages, numbered from 1 in ``listing``, each with its ``total`` before pagination.

    An empty page is returned as a placeholder row with position 0 to preserve its total.
    ``risk`` is scanned once for the totals and once per page, so it should be a materialized table.
    """
    schema = build_schema(
        build_schema(listing=INT, position=LONG, total=LONG), risk.schema.toNullable()
    )
    totals = risk.agg(
        *(count_if(listing.condition()) for listing in page_requests)
    ).first()

    def build_page(listing_no: int, listing: PageRequest, total: int) -> DataFrame:
        if listing.offset >= total:
            return create_small_table(
                risk.sparkSession,
                [{"listing": listing_no, "position": 0, "total": total}],
                schema,
            )
        filtered_df = risk.filter(listing.condition())
        end = listing.offset + listing.limit
        order = ["student_id"]
        numbered_df = (
            get_top_rows(filtered_df, order, end)
            if end <= SHALLOW_ROWS
            else number_rows(filtered_df, order)
        )
        return numbered_df.filter(
            f"position > {listing.offset} AND position <= {end}"
        ).selectExpr(
            f"{listing_no} AS listing",
            "CAST(position AS BIGINT) AS position",
            f"{total}L AS total",
            *risk.columns,
        )

    page_dfs = (
        build_page(index + 1, listing, totals[index])
        for index, listing in enumerate(page_requests)
    )
    return reduce(DataFrame.unionByName, page_dfs)


def look_up_students(risk: DataFrame, lookup_ids: DataFrame) -> DataFrame:
    """Return the risk row and actions for each distinct ID in ``lookup_ids``, with nulls where ``found`` is false."""
    distinct_ids_df = (
        lookup_ids.select("student_id").filter("student_id IS NOT NULL").distinct()
    )
    details_df = with_actions(risk.selectExpr("*", "true AS found"))
    return with_columns(
        distinct_ids_df.join(details_df, "student_id", "left"),
        found="found IS NOT NULL",
    )


def alerts(risk: DataFrame, min_tier: str = "High") -> DataFrame:
    """Return students at or above ``min_tier`` with actions, ranked by descending risk. Unknown tiers default to High."""
    tiers = TIERS[TIERS.index(min_tier) :] if min_tier in TIERS else ALERT_TIERS
    alerts_df = risk.filter(f"risk_tier IN ({literal_list(tiers)})").selectExpr(
        "*", f"{tier_level()} AS tier_level"
    )
    return with_actions(
        number_rows(
            alerts_df, order_by_risk_desc(), position="alert_rank", total="total_alerts"
        )
    )


def answers(
    risk: DataFrame,
    listing: PageRequest,
    lookup_ids: DataFrame,
    min_tier: str = "High",
    pruned_risk: DataFrame | None = None,
) -> DataFrame:
    """Union a page, the alerts and the student lookups into one table of full risk rows, tagged by ``answer``.

    ``pruned_risk`` is an optional subset of ``risk`` for the lookups. It must contain every row matching ``lookup_ids``.
    """
    page_df = pages(risk, [listing]).filter("position > 0")
    alerts_df = alerts(risk, min_tier).withColumnsRenamed(
        {"alert_rank": "position", "total_alerts": "total"}
    )
    result_dfs = (
        with_columns(page_df, answer="'listing'", found="true"),
        with_columns(alerts_df, answer="'alerts'", found="true"),
        with_columns(
            look_up_students(risk if pruned_risk is None else pruned_risk, lookup_ids),
            answer="'detail'",
        ),
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    return combined_df.select(
        "answer",
        "student_id",
        "position",
        "total",
        "found",
        *risk.columns[1:],
        "actions",
    )


def build_priority_cards(risk: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` High or Critical students by risk, with display labels for their cards."""
    top_risk_df = get_top_rows(
        risk.filter(f"risk_tier IN ({literal_list(ALERT_TIERS)})"),
        order_by_risk_desc(),
        size,
    )
    return with_columns(
        top_risk_df,
        tags=labels.vulnerability_tags(),
        track_slug=labels.slugify("counseling_track"),
        probability_text=labels.format_percent("dropout_probability"),
    )


def filter_explorer_students(
    risk: DataFrame, cohort: CohortFilter = EVERYONE, search: str | None = None
) -> DataFrame:
    """Filter students for the explorer. A ``search`` covers all students and overrides the ``cohort`` filter."""
    return risk.filter(id_matches(search)) if search else cohort.apply(risk)


def build_explorer_table(
    risk: DataFrame, cohort: CohortFilter = EVERYONE, search: str | None = None
) -> DataFrame:
    """Return the explorer columns for matching students, ranked by descending risk."""
    filtered_df = filter_explorer_students(risk, cohort, search)
    return number_rows(
        filtered_df.selectExpr(*EXPLORER_COLUMNS),
        order_by_risk_desc(),
        total="n_matches",
    )


def worklists(risk: DataFrame) -> DataFrame:
    """Add the role responsible for each student, the student's position in that role's queue and the queue length."""
    routed_df = risk.selectExpr("*", f"{recipient()} AS recipient")
    return number_rows(
        routed_df,
        order_by_risk_desc(),
        within="recipient",
        position="queue_position",
        total="queue_length",
    )


def _profile_card_exprs() -> list[str]:
    return [
        "age",
        "branch",
        "income_category",
        f"{labels.format_yes_no('is_orphan')} AS orphan",
        f"{labels.format_yes_no('has_guardian')} AS guardian",
        f"{labels.format_yes_no('is_first_gen')} AS first_gen",
    ]


def build_detail_cards(risk: DataFrame) -> DataFrame:
    """Format each student's profile, assessment and brief actions for display to staff."""
    return with_actions(risk, BRIEF_PLAYBOOK).selectExpr(
        "student_id",
        *_profile_card_exprs(),
        f"{labels.format_percent('dropout_probability')} AS probability_text",
        "risk_tier",
        "counseling_track",
        f"{labels.format_fixed_point('avg_attendance', 0)} || '%' AS attendance_text",
        f"{labels.format_fixed_point('avg_ia_score', 1)} || '/40' AS marks_text",
        "fee_defaults_count",
        "semesters_completed",
        f"array_join({action_texts('actions')}, '; ') AS next_steps",
    )


def build_drilldown(risk: DataFrame, semesters: DataFrame) -> DataFrame:
    """Join each student's card to their attendance and marks per semester. ``point_no`` is 0 if there is no history."""
    cards_df = risk.selectExpr(
        "student_id", "dropout_probability", "risk_tier", *_profile_card_exprs()
    )
    trend_cols = ["semester", "attendance_pct", "avg_ia_score"]
    trend_df = semesters.selectExpr(
        "student_id",
        "row_number() OVER (PARTITION BY student_id ORDER BY semester) AS point_no",
        *trend_cols,
    )
    return cards_df.join(trend_df, "student_id", "left").selectExpr(
        "student_id",
        "coalesce(point_no, 0) AS point_no",
        *cards_df.columns[1:],
        *trend_cols,
    )
