"""Feature importance rankings derived from per-student attributions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from cohortlens.functions.numeric import round_half_even, to_scaled_integer
from cohortlens.functions.sql import literal_list
from cohortlens.models.encoding import FEATURES
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.schemas import FEATURE_IMPORTANCE, build_schema
from cohortlens.sources.store import Store

IMPORTANCE = "importance"
IMPORTANCE_DIGITS = 4

# Number of top features used for routing and reported with each prediction.
N_TOP_FACTORS = 5

_FEATURE_NAME_EXPR = f"array({literal_list(FEATURES)})[slot]"


@dataclass(frozen=True)
class FeatureRanking:
    """Mean absolute attribution per feature, in descending order. Ties keep the model's feature order."""

    importance: dict[str, float]

    @classmethod
    def of(cls, explained_df: DataFrame) -> Self:
        exploded_df = explained_df.selectExpr("posexplode_outer(phi) AS (slot, phi)")
        means_df = aggregate_by(
            exploded_df,
            ["slot"],
            importance=round_half_even("avg(abs(phi))", IMPORTANCE_DIGITS),
        )
        importance = dict.fromkeys(FEATURES, 0.0) | {
            FEATURES[index]: mean for index, mean in means_df.collect()
        }
        return cls(dict(sorted(importance.items(), key=lambda item: -item[1])))

    def top(self, count: int = N_TOP_FACTORS) -> list[str]:
        return list(self.importance)[:count]

    def save(self, store: Store, marker: str | None = None) -> None:
        """Save the ranking with its model's ``marker``. Uses a JSON array because object keys are unordered."""
        records = [
            {"feature": feature, "importance": importance, "importance_rank": rank}
            for rank, (feature, importance) in enumerate(
                self.importance.items(), start=1
            )
        ]
        store.write_document(IMPORTANCE, {"features": records}, marker)

    @classmethod
    def load(cls, store: Store, marker: str | None = None) -> Self:
        """Load the latest ranking, or the one matching ``marker`` if given. Never falls back to another model's."""
        records = store.read_document(IMPORTANCE, marker)["features"]
        return cls({record["feature"]: record["importance"] for record in records})


def read_importance(store: Store, marker: str | None = None) -> DataFrame:
    """Read a saved ranking as a DataFrame with one row per feature."""
    document_df = store.read_json(
        IMPORTANCE, build_schema(features=ArrayType(FEATURE_IMPORTANCE)), marker
    )
    return document_df.selectExpr("inline(features)")


def explode_features(
    explained_df: DataFrame, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Explode attributions to one row per student and ``feature``, also selecting ``extra_exprs``."""
    exploded_df = explained_df.withColumnRenamed("phi", "_phi").selectExpr(
        "*", "posexplode_outer(_phi) AS (slot, phi)"
    )
    return exploded_df.selectExpr(
        "student_id", f"{_FEATURE_NAME_EXPR} AS feature", "phi", *extra_exprs
    )


def _with_top_factors(explained_df: DataFrame, count: int) -> DataFrame:
    """Add ``strongest``: name, value and rounded attribution of the top ``count`` features, ties in feature order."""
    scaled_phi_expr = (
        f"transform(phi, value -> {to_scaled_integer('value', IMPORTANCE_DIGITS)})"
    )
    df = with_columns(
        explained_df, _rest=scaled_phi_expr, _slots="CAST(array() AS ARRAY<INT>)"
    )
    # Repeatedly masking the maximum supports codegen, unlike sorting (value, feature) pairs.
    for _ in range(min(count, len(FEATURES))):
        df = with_columns(
            with_columns(df, _slot="int(array_position(_rest, array_max(_rest))) - 1"),
            _slots="concat(_slots, array(_slot))",
            _rest="concat(slice(_rest, 1, _slot), array(double('-inf')), slice(_rest, _slot + 2, size(_rest)))",
        )
    phi_expr = round_half_even("phi[slot]", IMPORTANCE_DIGITS)
    factor_expr = f"named_struct('feature', {_FEATURE_NAME_EXPR}, 'feature_value', features[slot], 'phi', {phi_expr})"
    return with_columns(df, strongest=f"transform(_slots, slot -> {factor_expr})").drop(
        "_rest", "_slot", "_slots"
    )


def explode_top_factors(explained_df: DataFrame, count: int = 3) -> DataFrame:
    """Return one row for each of a student's top ``count`` features by attribution, ranked without a shuffle."""
    factors_df = _with_top_factors(explained_df, count).selectExpr(
        "*", "posexplode_outer(strongest) AS (index, factor)"
    )
    return factors_df.selectExpr("student_id", "index + 1 AS position", "factor.*")


def with_student_risk_factors(
    explained_df: DataFrame, count: int = N_TOP_FACTORS
) -> DataFrame:
    """Add ``own_factors``: up to ``count`` features that increase the student's risk, by descending attribution."""
    risk_factors_expr = "filter(strongest, factor -> factor.phi > 0).feature"
    return with_columns(
        _with_top_factors(explained_df, count), own_factors=risk_factors_expr
    ).drop("strongest")
