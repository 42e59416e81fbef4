"""Exact row numbers and running totals for DataFrames of any size.

An unpartitioned window, or one with a low-cardinality partition key, sorts each group in
a single task. This module range-partitions the rows instead, numbers each partition
independently, and collects only per-partition subtotals to compute the global offsets.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from cohortlens.functions.sql import literal_list, lookup
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.runtime import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame,
    order: SortOrder,
    *,
    within: str | None = None,
    weight: str | None = None,
    position: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` column by ``order``, which must have no ties, and optionally a ``total`` column.

    ``within`` names a low-cardinality column; numbering restarts for each of its values.
    ``weight`` names an integer column of row weights, which makes
    ``position`` a running total.

    The range partitions are checkpointed because their boundaries are sampled and
    could change if Spark recomputed them after losing an executor.
    """
    sort_keys = [within, *order] if within else list(order)
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = materialize(
        with_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )

    group_expr = within or "true"
    weights_df = partitioned_df.selectExpr(
        "_slice", "_row", f"{group_expr} AS _group", f"{weight or 1} AS _weight"
    )
    subtotals = aggregate_by(
        weights_df, ["_slice", "_group"], size="sum(_weight)", first_row="min(_row)"
    ).collect()
    partition_sizes = Counter()
    group_sizes = Counter()
    for subtotal in sorted(subtotals, key=lambda row: row["first_row"]):
        partition_sizes[subtotal["_slice"]] += subtotal["size"]
        group_sizes[subtotal["_group"]] += subtotal["size"]
    partition_offsets = accumulate(
        (
            partition_sizes[partition_id]
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    group_offsets = dict(
        zip(group_sizes, accumulate(group_sizes.values(), initial=0), strict=False)
    )

    if weight:
        local_position_expr = f"sum({weight}) OVER (PARTITION BY _slice ORDER BY _row ROWS UNBOUNDED PRECEDING)"
    else:
        local_position_expr = f"_row % {2**_ROW_BITS} + 1"
    new_columns = {
        position: f"{local_position_expr} + array({literal_list(partition_offsets)})[_slice] - {lookup(group_expr, group_offsets, 0)}"
    }
    if total:
        new_columns[total] = f"CAST({lookup(group_expr, group_sizes, 0)} AS BIGINT)"
    return with_columns(partitioned_df, **new_columns).drop("_slice", "_row")


def with_row_number(
    rows: DataFrame, order: SortOrder, position: str = "position"
) -> DataFrame:
    """Add a 1-based ``position`` column in a single task. Intended for small inputs, such as one row per model."""
    sorted_df = rows.coalesce(1).sortWithinPartitions(*order)
    return with_columns(
        sorted_df, **{position: "int(monotonically_increasing_id()) + 1"}
    )


def get_top_rows(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, with a leading ``position`` column. Each partition emits only its local top-k."""
    return with_row_number(rows.orderBy(*order).limit(limit), order).select(
        "position", *rows.columns
    )
