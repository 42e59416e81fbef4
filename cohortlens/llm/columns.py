"""Column expressions shared by the corpus operators. All are evaluated in the JVM, without Python UDFs."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_col = private_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_preserving_columns(
    df: DataFrame, used_cols: Collection[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` and return only the original columns of ``df``.

    Columns not in ``used_cols`` are temporarily renamed so that ``func`` cannot overwrite them.
    """
    names = [
        name if name in used_cols else private_name("hidden") for name in df.columns
    ]
    return func(df.toDF(*names)).select(*names).toDF(*df.columns)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null join key that sorts by ``doc_id`` and distinguishes texts with duplicate or null ids."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def seeded_uniform(*values: Column | str, seed: int) -> Column:
    """Hash ``values`` and the seed to a uniform number in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for each element, which takes quadratic time on long texts.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative ``combine``, in O(log n) passes."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = power_of_two(exponent).cast("int")
        return transform(
            totals,
            lambda total, i: when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)
