"""Feature drift between a model's training data and the data it scores."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from cohortlens.functions.numeric import round_half_even
from cohortlens.functions.sql import literal_list, literal
from cohortlens.models.encoding import FEATURES, STANDARD_CODES
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.ranking import number_rows
from cohortlens.runtime import materialize
from cohortlens.schemas import FEATURE_TABLE, FLAG

N_BINS = 10

# Values are rounded to this many decimals so that floating-point error in a mean cannot change a row's bin.
VALUE_DIGITS = 6

# Lower bound on a bin's share, which keeps the population stability index (PSI) finite for empty bins.
MIN_SHARE = 0.0001

_TRAINING_SOURCE = "training table"
_BIN_KEYS = ["source", "period", "slot", "bin"]
_CATEGORICAL_INDICES = [
    index
    for index, name in enumerate(FEATURES)
    if name in STANDARD_CODES or FEATURE_TABLE[name].dataType == FLAG
]


def _unpivot_features(df: DataFrame, source: str, period: str = "''") -> DataFrame:
    tagged_df = df.selectExpr(
        f"{literal(source)} AS source", f"{period} AS period", "features"
    )
    values_df = tagged_df.selectExpr(
        "source", "period", "posexplode_outer(features) AS (slot, exact)"
    )
    return with_columns(values_df, value=round_half_even("exact", VALUE_DIGITS))


def _compute_deciles(values_df: DataFrame) -> list[list[float]]:
    """Return the exact minimum, nine inner deciles and maximum of each feature."""
    value_counts_df = aggregate_by(values_df, ["slot", "value"], n="count(*)")
    ranked_df = number_rows(
        value_counts_df, ["value"], within="slot", weight="n", total="total"
    )
    rank_expr = f"greatest((k * total + {N_BINS - 1}) div {N_BINS}, 1)"
    decile_indices_expr = f"filter(sequence(0, {N_BINS}), k -> {rank_expr} BETWEEN position - n + 1 AND position)"
    deciles = [[0.0] * (N_BINS + 1) for _ in FEATURES]
    for feature_index, value, decile_index in ranked_df.selectExpr(
        "slot", "value", f"explode({decile_indices_expr})"
    ).collect():
        deciles[feature_index][decile_index] = value
    return deciles


def _count_by_bin(values_df: DataFrame, deciles: list[list[float]]) -> DataFrame:
    """Count rows per bin.

    Boolean and categorical features have one bin per value. For numeric features, the bin index is the
    number of inner deciles below the value.
    """

    def decile_expr(index: int) -> str:
        return f"array({literal_list(edges[index] for edges in deciles)})[slot]"

    bin_index_expr = " + ".join(
        f"int({decile_expr(index)} < value)" for index in range(1, N_BINS)
    )
    return aggregate_by(
        with_columns(
            values_df,
            bin=f"IF(slot IN ({literal_list(_CATEGORICAL_INDICES)}), value, {bin_index_expr})",
        ),
        _BIN_KEYS,
        n="count(*)",
        total="sum(exact)",
        n_outside=f"count_if(value NOT BETWEEN {decile_expr(0)} AND {decile_expr(N_BINS)})",
    )


def _compute_bin_shares(
    training_df: DataFrame, sources: Mapping[str, DataFrame], period: str
) -> DataFrame:
    """Compute the count, total and share per source, period, feature and bin, with the baseline in ``trained``.

    Only a few hundred counts are shuffled per source and period, regardless of input size.
    """
    baseline_df = _unpivot_features(training_df, _TRAINING_SOURCE)
    values_df = reduce(
        DataFrame.union,
        (_unpivot_features(df, source, period) for source, df in sources.items()),
        baseline_df,
    )
    counts_df = materialize(_count_by_bin(values_df, _compute_deciles(baseline_df)))
    counts_df = with_columns(
        counts_df, share="n / sum(n) OVER (PARTITION BY source, period, slot)"
    )
    is_training = counts_df["source"] == _TRAINING_SOURCE
    source_bins_df = counts_df.filter(~is_training)
    baseline_bins_df = counts_df.filter(is_training).selectExpr(
        "slot", "bin", "struct(n, total, share) AS trained"
    )
    return source_bins_df.join(
        source_bins_df.select("source", "period", "slot")
        .distinct()
        .join(baseline_bins_df, "slot"),
        _BIN_KEYS,
        "full",
    )


def _psi_expr(expected_share: str) -> str:
    actual, expected = (
        f"greatest({share}, {literal(MIN_SHARE)})"
        for share in ("share", expected_share)
    )
    return f"IF(count({expected_share}) > 0, sum(({actual} - {expected}) * ln({actual} / {expected})), NULL)"


def _aggregate_by_feature(shares_df: DataFrame, **extra_aggs: str) -> DataFrame:
    return aggregate_by(
        with_columns(shares_df, feature=f"array({literal_list(FEATURES)})[slot]"),
        ["source", "period", "feature"],
        n_rows="sum(n)",
        training_mean="sum(trained.total) / sum(trained.n)",
        source_mean="sum(total) / sum(n)",
        n_outside="IF(count(trained) > 0, sum(n_outside), NULL)",
        psi=_psi_expr("trained.share"),
        **extra_aggs,
    )


def compute_feature_drift(
    training_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the training and source means, out-of-range count and PSI per non-empty source and feature.

    All inputs must have a ``features`` column. If the training data is empty, metrics that depend on it are null.
    """
    return _aggregate_by_feature(
        _compute_bin_shares(training_df, sources, period="''")
    ).drop("period")


def compute_drift_by_period(
    training_df: DataFrame, sources: Mapping[str, DataFrame], period: str
) -> DataFrame:
    """Compute the :func:`compute_feature_drift` metrics for each value of the sources' ``period`` column.

    ``period`` must name a string column that sorts chronologically. ``psi_previous`` compares each period with
    the source's previous non-empty period, using the same bins. It shows when a shift occurred, whereas ``psi``
    stays high afterwards. It is null for a source's first period.
    """
    shares_df = materialize(_compute_bin_shares(training_df, sources, period))
    next_period_expr = (
        "lead(period) OVER (PARTITION BY source ORDER BY period) AS following"
    )
    periods_df = (
        shares_df.select("source", "period")
        .distinct()
        .selectExpr("*", next_period_expr)
        .filter("following IS NOT NULL")
    )
    previous_shares_df = shares_df.join(periods_df, ["source", "period"]).selectExpr(
        "source", "following AS period", "slot", "bin", "share AS previous_share"
    )
    drift_df = _aggregate_by_feature(
        shares_df.join(previous_shares_df, _BIN_KEYS, "full"),
        psi_previous=_psi_expr("previous_share"),
    )
    return drift_df.withColumnRenamed("period", period)
