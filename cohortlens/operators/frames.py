"""Helpers for applying SQL expressions to DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortlens.functions.sql import literal_list, literal


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, preserving column order. All expressions are evaluated against the input columns."""
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *(f"{expressions[n]} AS `{n}`" if n in expressions else f"`{n}`" for n in names)
    )


def aggregate_by(
    df: DataFrame, group_by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Return one row of named aggregates per group."""
    return df.groupBy(*group_by).agg(
        *(expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items())
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value, with the name of its source column."""
    return df.unpivot(list(keep), list(columns), name_column, value_column).filter(
        f"`{value_column}` IS NOT NULL"
    )


def reindex_to_domain(
    df: DataFrame, key: str, domain: Sequence[str], **fill_values: int
) -> DataFrame:
    """Return exactly one row per value of ``domain``, with its 1-based ``position``.

    ``df`` must have at most one row per key. For missing keys, the columns named in
    ``fill_values`` take the given value and the others are null.
    """
    domain_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"posexplode(array({literal_list(domain)})) AS (position, {key})"
    )
    matched_df = broadcast(df.filter(f"{key} IN ({literal_list(domain)})"))
    fill_exprs = {
        name: f"coalesce({name}, {literal(value)})"
        for name, value in fill_values.items()
    }
    return with_columns(
        domain_df.join(matched_df, key, "left"), position="position + 1", **fill_exprs
    )
