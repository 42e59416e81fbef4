"""Student feature distributions: summary statistics, histograms, correlations, category codes and samples."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from cohortlens.functions.numeric import clamp, seeded_uniform
from cohortlens.functions.sql import literal_list, literal
from cohortlens.operators.frames import (
    reindex_to_domain,
    with_columns,
    unpivot_columns,
    aggregate_by,
)
from cohortlens.operators.latest import first_per_key
from cohortlens.operators.ranking import number_rows

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

PLOTTED_MEASURES = ("avg_attendance", "avg_ia_score")

CORRELATED_COLUMNS = (
    "avg_attendance",
    "avg_ia_score",
    "total_subjects_failed",
    "fee_defaults_count",
    "avg_fee_delay",
    "prev_academic_score",
    "avg_library_visits",
    "dropped_out",
)


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null value, with its column index in ``slot``."""
    casts_sql = ", ".join(f"CAST(`{name}` AS DOUBLE)" for name in columns)
    return df.selectExpr(f"posexplode(array({casts_sql})) AS (slot, value)").filter(
        "value IS NOT NULL"
    )


def _map_slots_to_column_names(
    slot_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``slot`` with ``column_name`` and add a row for each column that has no values."""
    column_stats = with_columns(
        slot_stats, column_name=f"array({literal_list(columns)})[slot]"
    ).drop("slot")
    return reindex_to_domain(column_stats, "column_name", columns, n_values=0).drop(
        "position"
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per numeric column.

    Spark's exact ``percentile`` holds all values of a column in one task. To avoid that,
    this counts each distinct value and uses a distributed cumulative sum to find the
    values at the target ranks.
    """
    columns = get_numeric_columns(df)
    value_counts = aggregate_by(
        _unpivot_numeric_columns(df, columns), ["slot", "value"], n="count(*)"
    )
    ranked = number_rows(
        value_counts,
        ["value"],
        within="slot",
        weight="n",
        position="reached",
        total="n_values",
    )
    means = aggregate_by(ranked, ["slot"], mean_value="sum(n * value) / sum(n)")

    def value_at_rank(rank: str) -> str:
        return f"min(value) FILTER (WHERE reached > {rank})"

    def interpolate_quantile(fraction: float) -> str:
        rank = f"({literal(fraction)} * (n_values - 1))"
        lower = value_at_rank(f"floor({rank})")
        upper = value_at_rank(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    statistics = aggregate_by(
        ranked.join(broadcast(means), "slot"),
        ["slot", "n_values", "mean_value"],
        std_value="sqrt(try_divide(sum(n * pow(value - mean_value, 2)), n_values - 1))",
        min_value="min(value)",
        **{
            name: interpolate_quantile(fraction) for name, fraction in QUARTILES.items()
        },
        max_value="max(value)",
    )
    return _map_slots_to_column_names(statistics, columns)


def approximate_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles of every numeric column using mergeable sketches, in one pass and without a sort."""
    columns = get_numeric_columns(df)
    quantiles_expr = f"array({literal_list(QUARTILES.values())})"
    estimates = aggregate_by(
        _unpivot_numeric_columns(df, columns),
        ["slot"],
        n_values="count(*)",
        estimates=f"percentile_approx(value, {quantiles_expr}, {round(1 / rank_error)})",
    )
    per_quantile = _map_slots_to_column_names(estimates, columns).selectExpr(
        "*", f"posexplode({quantiles_expr}) AS (index, quantile)"
    )
    return per_quantile.selectExpr(
        "column_name", "quantile", "n_values", "estimates[index] AS estimate"
    )


def histograms(
    students: DataFrame, measures: Sequence[str] = PLOTTED_MEASURES, bins: int = 30
) -> DataFrame:
    """Build an equal-width histogram per measure and outcome over its own range; the last bin includes the maximum."""
    group_by = ["measure", "dropped_out"]
    values = unpivot_columns(
        students.filter("dropped_out IS NOT NULL"),
        measures,
        "measure",
        "value",
        ["dropped_out"],
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = aggregate_by(
        values, group_by, lo=f"min(value) - {padding}", hi=f"max(value) + {padding}"
    )

    bin_number = f"CAST(least(floor(try_divide(value - lo, hi - lo) * {bins}) + 1, {bins}) AS INT)"
    binned = with_columns(values.join(broadcast(ranges), group_by), bin=bin_number)
    counts = aggregate_by(binned, [*group_by, "bin"], n_students="count(*)")
    all_bins = ranges.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
    return all_bins.join(broadcast(counts), [*group_by, "bin"], "left").selectExpr(
        *group_by,
        "bin",
        f"lo + (bin - 1) * (hi - lo) / {bins} AS bin_low",
        f"lo + bin * (hi - lo) / {bins} AS bin_high",
        "coalesce(n_students, 0) AS n_students",
    )


def correlations(
    df: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, using the rows where both are non-null.

    The result is null if either column is constant. Only the upper triangle is computed and then mirrored.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    points_sql = ", ".join(
        f"named_struct('x', CAST({a} AS DOUBLE), 'y', CAST({b} AS DOUBLE))"
        for a, b in pairs
    )
    observations = df.selectExpr(
        f"posexplode(array({points_sql})) AS (slot, point)"
    ).select("slot", "point.*")
    pearson = clamp("try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))", -1, 1)
    coefficients = aggregate_by(
        observations.dropna(),
        ["slot"],
        n_pairs="count(*)",
        correlation=f"IF(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL)",
    )
    slot_by_pair = {
        (a, b): slot for slot, pair in enumerate(pairs) for a, b in (pair, pair[::-1])
    }
    entries_sql = ", ".join(
        f"struct({literal_list([a, b, slot])})" for (a, b), slot in slot_by_pair.items()
    )
    matrix = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"inline(array({entries_sql})) AS (column_a, column_b, slot)"
    )
    return matrix.join(broadcast(coefficients), "slot", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "IF(column_a = column_b, sign(correlation), correlation) AS correlation",
    )


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct values of string columns and assign them 0-based codes in code-point order."""
    values = unpivot_columns(df, columns, "column_name", "category")
    counts = aggregate_by(values, ["column_name", "category"], n_students="count(*)")
    return number_rows(counts, ["category"], within="column_name").selectExpr(
        "column_name", "category", "CAST(position - 1 AS INT) AS code", "n_students"
    )


def select_scatter_points(students: DataFrame) -> DataFrame:
    """Return one scatter plot point per student with a non-null outcome, attendance and marks."""
    columns = ["student_id", "dropped_out", *PLOTTED_MEASURES]
    return students.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    ).select(*columns)


def sample_by_outcome(
    points: DataFrame, sample_size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a stratified uniform sample of up to ``sample_size`` students per outcome, with a sampling ``weight``.

    A seeded hash maps each student id to a value between 0 and 1, and the lowest values
    are selected, so the sample does not depend on row order or partitioning.
    """
    group_sizes = aggregate_by(points, ["dropped_out"], group_size="count(*)")
    draws = with_columns(
        points.join(broadcast(group_sizes), "dropped_out"),
        _draw=seeded_uniform(seed, "student_id"),
    )
    # Pre-filter to low draws to reduce the sort. The chance that fewer than ``sample_size`` pass is below 1 in 10^80.
    candidates = draws.filter(f"_draw * group_size <= {3 * sample_size + 200}")
    return first_per_key(
        candidates, ["dropped_out"], ["_draw", "student_id"], sample_size
    ).selectExpr(
        *points.columns,
        "group_size",
        f"group_size / least(group_size, {sample_size}) AS weight",
    )
