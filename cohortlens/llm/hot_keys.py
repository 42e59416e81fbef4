"""Salted joins for skewed data, where one key may account for a large share of all rows.

Every row is assigned to one of 64 salt buckets. A pre-aggregated bitmask records the buckets in which
each key occurs, and the other side is replicated to only those buckets, so a rare key needs one copy.
Both sides then get their own shuffle, which lets adaptive query execution split a skewed bucket further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from cohortlens.llm.columns import power_of_two, private_name

N_SALT_BUCKETS = 64

_SALT_COLUMN = private_name("lane")


def _with_salt(df: DataFrame, salt: Column | str) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(salt), lit(N_SALT_BUCKETS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return bit_or(power_of_two(col(_SALT_COLUMN))).alias(_SALT_COLUMN)


def _replicate_by_salt(df: DataFrame) -> DataFrame:
    buckets = F.filter(
        lit(list(range(N_SALT_BUCKETS))),
        lambda bucket: bit_get(_SALT_COLUMN, bucket) == 1,
    )
    return df.withColumn(_SALT_COLUMN, explode(buckets))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, salted by ``salt``, to a lookup table with one row per ``key``. ``how`` must be inner or left."""
    salted = _with_salt(df, salt)
    lookup_with_mask = salted.groupBy(key).agg(_salt_bitmask()).join(lookup_df, key)
    return salted.join(
        _replicate_by_salt(lookup_with_mask), [key, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], salt: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once, each with the ``aggregates`` of its group."""
    salted = _with_salt(df, salt)
    count_col = private_name("size")
    groups = salted.groupBy(*keys).agg(
        count("*").alias(count_col), _salt_bitmask(), *aggregates
    )
    duplicate_groups = groups.filter(col(count_col) > 1).drop(count_col)
    return salted.join(
        _replicate_by_salt(duplicate_groups), [*keys, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)
