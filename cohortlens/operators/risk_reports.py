"""Aggregate reports over risk-assessed students."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.numeric import (
    decimal_mean,
    mean_from_scaled_sum,
    to_scaled_integer,
)
from cohortlens.functions.risk import (
    DEFAULT_THRESHOLDS,
    TIERS,
    TierThresholds,
    risk_tier,
)
from cohortlens.functions.routing import TRACKS, vulnerability_segment
from cohortlens.functions.sql import literal
from cohortlens.operators.assessment import explode_actions, get_latest_scores
from cohortlens.operators.distributions import build_category_codes
from cohortlens.operators.frames import reindex_to_domain, with_columns, aggregate_by

TIERS_BY_URGENCY = TIERS[::-1]

_TOTALS_KEY = ("risk_tier", "counseling_track")


def _count_if_expr(column: str, value: str) -> str:
    return f"count_if({column} = {literal(value)})"


def _nonzero_map_expr(values: Sequence[str], count_expr: Callable[[str], str]) -> str:
    entries = ", ".join(f"{literal(value)}, {count_expr(value)}" for value in values)
    return f"map_filter(map({entries}), (value, n) -> n > 0)"


def _value_counts_expr(column: str, values: Sequence[str]) -> str:
    return _nonzero_map_expr(values, lambda value: _count_if_expr(column, value))


def summarize_risk(risk_df: DataFrame) -> DataFrame:
    """Return one row with the student count, mean probability and maps of tier and track counts, in a single pass."""
    return aggregate_by(
        risk_df,
        total_students="count(*)",
        tier_distribution=_value_counts_expr("risk_tier", TIERS),
        track_distribution=_value_counts_expr("counseling_track", TRACKS),
        avg_dropout_prob=decimal_mean("dropout_probability", 4),
        critical_count=_count_if_expr("risk_tier", "Critical"),
        high_count=_count_if_expr("risk_tier", "High"),
    )


def risk_totals(risk_df: DataFrame) -> DataFrame:
    """Compute the partial aggregates for the risk summary per tier and track.

    All values are integers, so incremental updates accumulate no floating-point error.
    """
    return aggregate_by(
        risk_df,
        _TOTALS_KEY,
        n_students="count(*)",
        n_scored="count(dropout_probability)",
        probability_units=f"coalesce(sum(bigint({to_scaled_integer('dropout_probability', 4)})), 0)",
    )


def update_risk_totals(
    totals: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update :func:`risk_totals` for the ``removed`` and ``added`` rows."""
    sum_columns = [name for name in totals.columns if name not in _TOTALS_KEY]
    retractions = with_columns(
        risk_totals(removed), **{name: f"-{name}" for name in sum_columns}
    )
    combined = totals.unionByName(retractions).unionByName(risk_totals(added))
    return aggregate_by(
        combined, _TOTALS_KEY, **{name: f"sum({name})" for name in sum_columns}
    ).filter("n_students > 0")


def summarize_totals(totals: DataFrame) -> DataFrame:
    """Compute the same summary as :func:`summarize_risk` from pre-aggregated ``totals``."""

    def distribution_expr(column: str, values: Sequence[str]) -> str:
        return _nonzero_map_expr(
            values,
            lambda value: f"sum(n_students) FILTER (WHERE {column} = {literal(value)})",
        )

    return aggregate_by(
        totals,
        total_students="coalesce(sum(n_students), 0)",
        tier_distribution=distribution_expr("risk_tier", TIERS),
        track_distribution=distribution_expr("counseling_track", TRACKS),
        avg_dropout_prob=mean_from_scaled_sum(
            "sum(probability_units)", "sum(n_scored)", 4
        ),
        critical_count="coalesce(sum(n_students) FILTER (WHERE risk_tier = 'Critical'), 0)",
        high_count="coalesce(sum(n_students) FILTER (WHERE risk_tier = 'High'), 0)",
    )


def key_figures(summary: DataFrame) -> DataFrame:
    """Flatten the risk summary's maps into one count column per tier and per track."""

    def count_column_expr(map_column: str, key: str) -> str:
        return f"coalesce({map_column}[{literal(key)}], 0) AS {key.split()[0].lower()}_count"

    return summary.selectExpr(
        "total_students",
        "avg_dropout_prob",
        *(count_column_expr("tier_distribution", tier) for tier in TIERS),
        *(count_column_expr("track_distribution", track) for track in TRACKS),
    )


def count_by_tier(risk_df: DataFrame) -> DataFrame:
    """Count students per tier, most urgent first, filling empty tiers with 0."""
    counts = aggregate_by(risk_df, ["risk_tier"], n_students="count(*)")
    return reindex_to_domain(counts, "risk_tier", TIERS_BY_URGENCY, n_students=0)


def count_by_track(risk_df: DataFrame) -> DataFrame:
    """Count students per observed track and compute each track's share of the total."""
    counts = aggregate_by(
        risk_df, tracks=_value_counts_expr("counseling_track", TRACKS), total="count(*)"
    )
    per_track = counts.selectExpr(
        "explode(tracks) AS (counseling_track, n_students)", "total"
    )
    return per_track.selectExpr(
        "counseling_track", "n_students", "n_students / total AS share"
    )


def pivot_segments_by_tier(risk_df: DataFrame) -> DataFrame:
    """Return one row per observed vulnerability segment, with a count column for each tier."""
    segments = risk_df.selectExpr(f"{vulnerability_segment()} AS segment", "risk_tier")
    count_exprs = {
        f"{tier.lower()}_count": _count_if_expr("risk_tier", tier)
        for tier in TIERS_BY_URGENCY
    }
    return aggregate_by(segments, ["segment"], **count_exprs)


def list_branches(risk_df: DataFrame) -> DataFrame:
    """Return the distinct branches with their student counts, indexed from 0 in code-point order."""
    return build_category_codes(risk_df, ["branch"]).selectExpr(
        "category AS branch", "code AS position", "n_students"
    )


def attendance_against_risk(risk_df: DataFrame) -> DataFrame:
    """Return scatter plot data of attendance versus risk, excluding students with null attendance."""
    return risk_df.filter("avg_attendance IS NOT NULL").select(
        "student_id", "avg_attendance", "dropout_probability", "risk_tier", "branch"
    )


def compute_action_workload(risk_df: DataFrame) -> DataFrame:
    """Compute student counts and expected dropouts per branch, track and action."""
    return aggregate_by(
        explode_actions(risk_df),
        ["branch", "counseling_track", "action"],
        n_students="count(*)",
        n_critical=_count_if_expr("risk_tier", "Critical"),
        expected_dropouts="sum(dropout_probability)",
    )


def count_tier_transitions(
    scores: DataFrame, thresholds: TierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each student's tier transitions between consecutive scores, including same-tier transitions.

    The score log can be heavily skewed on ``student_id``. To avoid sorting a hot key in a single task,
    transitions are first counted within each calendar day. The per-student window then runs over
    those daily aggregates only, pairing each day's last score with the next day's first.
    """
    tiered_scores = get_latest_scores(
        scores, per=["student_id", "scored_at"]
    ).selectExpr(
        "student_id",
        "scored_at",
        "to_date(scored_at) AS day",
        f"{risk_tier('probability', thresholds)} AS from_tier",
    )
    day_window = "OVER (PARTITION BY student_id, day ORDER BY scored_at)"
    paired = with_columns(
        tiered_scores,
        to_tier=f"lead(from_tier) {day_window}",
        opening_tier=f"first(from_tier) {day_window}",
    )
    daily_counts = aggregate_by(
        paired,
        ["student_id", "day", "opening_tier", "from_tier", "to_tier"],
        n_moves="count(*)",
    )
    next_day_tier = "lead(opening_tier) OVER (PARTITION BY student_id ORDER BY day, to_tier NULLS LAST)"
    transitions = with_columns(
        daily_counts, to_tier=f"coalesce(to_tier, {next_day_tier})"
    ).filter("to_tier IS NOT NULL")
    return aggregate_by(
        transitions, ["student_id", "from_tier", "to_tier"], n_moves="sum(n_moves)"
    )


def build_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Count transitions and distinct students per tier pair, with each pair's share of its ``from_tier`` total."""
    counts = aggregate_by(
        transitions,
        ["from_tier", "to_tier"],
        n_moves="sum(n_moves)",
        n_students="count(*)",
    )
    return with_columns(
        counts, share="n_moves / sum(n_moves) OVER (PARTITION BY from_tier)"
    )
