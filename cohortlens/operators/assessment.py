"""Derive risk tiers, counseling tracks, actions and the risk table from dropout probabilities."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.actions import DETAILED_PLAYBOOK, Playbook, action_codes
from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds, risk_tier
from cohortlens.functions.routing import (
    DEFAULT_TOP_FACTORS,
    track_by_importance,
    track_by_feature_values,
)
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.history import aggregate_summary_features
from cohortlens.operators.latest import latest_per_key

SCORE_RECENCY = ("scored_at", "score_id")


def get_latest_scores(
    scores: DataFrame, per: Sequence[str] = ("student_id",)
) -> DataFrame:
    """Return the latest score for each key, ignoring failed scoring attempts (null probability)."""
    return latest_per_key(scores.filter("probability IS NOT NULL"), per, SCORE_RECENCY)


def find_stale_scores(
    scores: DataFrame, records: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return students with a profile and semester records whose score is missing or older than their latest record."""
    record_times = aggregate_by(
        records, ["student_id"], last_recorded_at="max(recorded_at)"
    )
    score_stats = aggregate_by(
        scores,
        ["student_id"],
        last_scored_at="max(scored_at) FILTER (WHERE probability IS NOT NULL)",
        tries="count(*)",
    )
    students = record_times.join(profiles, "student_id", "left_semi").join(
        score_stats, "student_id", "left"
    )
    reason = """CASE WHEN tries IS NULL THEN 'never_scored'
                     WHEN last_scored_at IS NULL THEN 'scoring_failed' ELSE 'newer_records' END"""
    return students.filter(
        "last_scored_at IS NULL OR last_scored_at < last_recorded_at"
    ).selectExpr(
        "student_id", f"{reason} AS reason", "last_recorded_at", "last_scored_at"
    )


def assess_risk(
    scores: DataFrame,
    profiles: DataFrame,
    thresholds: TierThresholds = DEFAULT_THRESHOLDS,
    top_factors: Collection[str] = DEFAULT_TOP_FACTORS,
) -> DataFrame:
    """Inner-join scores to profiles and add ``risk_tier`` and ``counseling_track``."""
    scored_profiles = profiles.join(
        scores.withColumnRenamed("probability", "dropout_probability"), "student_id"
    )
    return route(scored_profiles, thresholds, top_factors)


def route(
    students: DataFrame,
    thresholds: TierThresholds = DEFAULT_THRESHOLDS,
    top_factors: Collection[str] = DEFAULT_TOP_FACTORS,
) -> DataFrame:
    """Add ``risk_tier`` and ``counseling_track`` to rows with profile columns and a ``dropout_probability``."""
    tiered = students.selectExpr(
        "*", f"{risk_tier('dropout_probability', thresholds)} AS risk_tier"
    )
    return tiered.selectExpr(
        "*", f"{track_by_importance(top_factors)} AS counseling_track"
    )


def with_history(assessments: DataFrame, semesters: DataFrame) -> DataFrame:
    """Add each student's summary features. Without history, ``fee_defaults_count`` is 0 and the rest are null."""
    joined = assessments.join(
        aggregate_summary_features(semesters), "student_id", "left"
    )
    return with_columns(joined, fee_defaults_count="coalesce(fee_defaults_count, 0)")


def with_actions(
    assessments: DataFrame, playbook: Playbook = DETAILED_PLAYBOOK
) -> DataFrame:
    """Add ``actions``, the ordered list of action codes.

    Rules that need ``total_subjects_failed`` do not apply if that column is missing, as in the published risk table.
    """
    actions_expr = f"{action_codes(playbook)} AS actions"
    if "total_subjects_failed" in assessments.columns:
        return assessments.selectExpr("*", actions_expr)
    with_null_failures = assessments.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS total_subjects_failed"
    )
    return with_null_failures.selectExpr("*", actions_expr).drop(
        "total_subjects_failed"
    )


def explode_actions(
    assessments: DataFrame, playbook: Playbook = DETAILED_PLAYBOOK
) -> DataFrame:
    """Return one row per student and ``action``, with its 1-based ``position``."""
    exploded = with_actions(assessments, playbook).selectExpr(
        "*", "posexplode(actions) AS (position, action)"
    )
    return with_columns(exploded.drop("actions"), position="position + 1")


def route_under_rankings(
    assessments: DataFrame, rankings: Sequence[Collection[str]]
) -> DataFrame:
    """Return each student's track for each list of top factors; ``ranking`` is the list's 1-based index."""
    stack_args = ", ".join(
        f"{index}, {track_by_importance(top_factors)}"
        for index, top_factors in enumerate(rankings, start=1)
    )
    return assessments.selectExpr(
        "student_id",
        "risk_tier",
        f"stack({len(rankings)}, {stack_args}) AS (ranking, counseling_track)",
    ).select("student_id", "ranking", "risk_tier", "counseling_track")


def compare_routing(risk_table: DataFrame) -> DataFrame:
    """Count students by risk tier, stored track and the track derived from their own feature values."""
    tracks = risk_table.selectExpr(
        "risk_tier",
        "counseling_track AS track_by_importance",
        f"{track_by_feature_values()} AS track_by_row",
    )
    return aggregate_by(
        tracks,
        tracks.columns,
        n_students="count(*)",
        agree="track_by_importance = track_by_row",
    )
