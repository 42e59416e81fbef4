"""Deduplicate a log containing duplicates, corrections and late-arriving data to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order`` expressions such as ``"probability DESC"``.

    Spark applies a small limit both before and after the shuffle, so each input partition
    emits at most ``limit`` rows per key. A skewed key therefore costs no more than
    any other, and column pruning still applies.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order)}) AS _rank"
    return df.selectExpr("*", rank_expr).filter(f"_rank <= {limit}").drop("_rank")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_cols`` descending."""
    return first_per_key(df, key_cols, [f"{column} DESC" for column in recency_cols])
