"""Row-wise transformations that turn a saved model's predictions into responses for staff and API clients."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from cohortlens.explain.importance import FeatureRanking
from cohortlens.functions.actions import BRIEF_PLAYBOOK
from cohortlens.functions.numeric import round_half_even
from cohortlens.functions.risk import risk_tier
from cohortlens.functions.routing import track_by_importance, track_by_feature_values
from cohortlens.functions.sql import literal
from cohortlens.models.encoding import FEATURES
from cohortlens.models.saving import SavedModel
from cohortlens.operators.assessment import with_actions
from cohortlens.operators.frames import with_columns
from cohortlens.operators.intake import expand_forms, fill_defaults
from cohortlens.schemas import SCORED_RISK_TABLE

PROBABILITY_DIGITS = 4
FACTORS_PER_STUDENT = 3

ROUNDED_PROBABILITY = (
    f"{round_half_even('probability', PROBABILITY_DIGITS)} AS dropout_probability"
)

# Expressions that flatten the top_risk_factors array into the columns factor_1, value_1 and so on.
FACTOR_COLUMNS = tuple(
    f"top_risk_factors[{index}].{field} AS {field}_{index + 1}"
    for index in range(FACTORS_PER_STUDENT)
    for field in ("factor", "value")
)


def with_risk(students_df: DataFrame, model: SavedModel) -> DataFrame:
    """Score complete rows, adding a rounded ``dropout_probability`` and a ``risk_tier`` from the unrounded value."""
    tier_expr = risk_tier("probability", model.cuts)
    return model.score(students_df).selectExpr(
        "*", ROUNDED_PROBABILITY, f"{tier_expr} AS risk_tier"
    )


def with_track(scored_df: DataFrame, top_factors: Collection[str]) -> DataFrame:
    """Add ``counseling_track`` based on the model's top factors. Rows must already have a risk tier."""
    return scored_df.selectExpr(
        "*", f"{track_by_importance(top_factors)} AS counseling_track"
    )


def risk_table(
    students_df: DataFrame,
    model: SavedModel,
    ranking: FeatureRanking,
    extra_columns: Collection[str] = (),
) -> DataFrame:
    """Build the risk table from complete student rows, including each student's values for the model's top factors."""
    factor_structs = ", ".join(
        f"named_struct('factor', {literal(name)}, 'value', features[{FEATURES.index(name)}])"
        for name in ranking.top(FACTORS_PER_STUDENT)
    )
    risk_df = with_columns(
        with_track(with_risk(students_df, model), ranking.top()),
        avg_attendance=round_half_even("avg_attendance", 1),
        avg_ia_score=round_half_even("avg_ia_score", 1),
        top_risk_factors=f"array({factor_structs})",
    )
    return risk_df.selectExpr(*SCORED_RISK_TABLE.names, *extra_columns)


def build_request_responses(
    requests_df: DataFrame, model: SavedModel, ranking: FeatureRanking
) -> DataFrame:
    """Build the full response for each parsed, valid request, scored on its own fields with defaults filled in."""
    factor_structs = ", ".join(
        f"named_struct('factor', {literal(name)}, 'importance', {literal(ranking.importance[name])})"
        for name in ranking.top()
    )
    routed_df = with_track(with_risk(fill_defaults(requests_df), model), ranking.top())
    return with_actions(routed_df).selectExpr(
        "request_id",
        "student_id",
        "dropout_probability",
        "risk_tier",
        "counseling_track",
        f"array({factor_structs}) AS top_risk_factors",
        "actions",
    )


def build_form_responses(forms_df: DataFrame, model: SavedModel) -> DataFrame:
    """Build the short response for each valid form, with a track based on its feature values and brief actions."""
    routed_df = with_risk(expand_forms(forms_df), model).selectExpr(
        "*", f"{track_by_feature_values()} AS counseling_track"
    )
    responses_df = with_actions(routed_df, BRIEF_PLAYBOOK)
    return responses_df.select(
        "form_id", "dropout_probability", "risk_tier", "counseling_track", "actions"
    )
