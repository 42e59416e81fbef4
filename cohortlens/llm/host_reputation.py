"""URL filtering by site reputation, estimated from labelled pages with hierarchical empirical Bayes.

A site's bad-page rate follows a beta distribution centred on its registered domain's rate, the domain's on its
suffix's, and the suffix's on the global rate. Each level's dispersion ("scatter") is estimated from the labels.

Counts are first aggregated bottom-up, with each child's effective sample size capped by its level's dispersion, so one
huge site cannot get its siblings blocked. Priors are then propagated top-down, each excluding the child's own counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when

from cohortlens.arrays import chunks, sigmoid
from cohortlens.functions.sql import literal
from cohortlens.llm import urls
from cohortlens.llm.columns import private_name, with_struct_fields
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.rule_tables import with_longest_rule
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.operators.frames import with_columns, aggregate_by

LEVELS = ("site", "domain", "suffix", "everything")

# Bounds on a level's intraclass correlation, and the default used when it cannot be estimated from the labels.
MIN_SCATTER = 0.001
MAX_SCATTER = 0.5
UNKNOWN_SCATTER = 0.1

_GRID = np.sinh(np.linspace(-1, 1, 513) * 4) / np.sinh(4)


@dataclass(frozen=True)
class ReputationPolicy:
    """Blocks a site if its bad-page rate exceeds ``max_bad_share`` at the given ``confidence`` level.

    ``suffixes`` lists additional public suffixes under which unrelated owners register, such as blog hosts.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not (0 <= self.max_bad_share <= 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_bad_share must be from 0 to 1, and confidence between them."
            )


def beta_quantile(alpha: np.ndarray, beta: np.ndarray, share: float) -> np.ndarray:
    """Approximate beta quantiles to about three decimals by integrating over the log-odds around the mode."""
    quantiles = np.empty(len(alpha))
    for batch in chunks(len(alpha), len(_GRID)):
        a, b = alpha[batch, None], beta[batch, None]
        tail_scale = np.where(_GRID < 0, 1 / a, 1 / b)
        edges = np.log(a / b) + _GRID * (8 * np.sqrt(1 / a + 1 / b) + 16 * tail_scale)
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        log_density = -a * np.logaddexp(0, -midpoints) - b * np.logaddexp(0, midpoints)
        masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
            edges
        )
        excess = masses.cumsum(axis=1) - share * masses.sum(axis=1, keepdims=True)
        bin_index = np.arange(len(a)), (excess < 0).sum(axis=1)
        quantiles[batch] = sigmoid(
            edges[:, 1:][bin_index]
            - np.diff(edges)[bin_index] * excess[bin_index] / masses[bin_index]
        )
    return quantiles


def estimate_scatter(children: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial intraclass correlation by ANOVA of ``bad`` out of ``n``, nested within parents."""
    parent_stats = aggregate_by(
        children.filter("n > 0"),
        [parent_col],
        between="sum(bad * bad / n) - pow(sum(bad), 2) / sum(n)",
        between_freedom="count(*) - 1D",
        within="sum(bad - bad * bad / n)",
        within_freedom="sum(n - 1)",
        size="sum(n) - sum(n * n) / sum(n)",
    )
    totals = parent_stats.agg(
        *(coalesce(F.sum(name), lit(0.0)) for name in parent_stats.columns[1:])
    )
    between, between_dof, within, within_dof, size = totals.first()
    if min(between_dof, within_dof) < 1 or between + within < 1e-9:
        return UNKNOWN_SCATTER
    between = between / between_dof
    within = within / within_dof
    size = size / between_dof
    dispersion = (between - within) / max(between + (size - 1) * within, 1e-12)
    return round(min(max(dispersion, MIN_SCATTER), MAX_SCATTER), 9)


def _with_prior(
    children: DataFrame, parents: DataFrame, parent_col: str, dispersion: float
) -> DataFrame:
    """Add leave-one-out ``prior_n`` and ``prior_bad``, derived from the parent's prior and its other children."""
    parent_posteriors = parents.selectExpr(
        parent_col, "prior_n + n AS known_n", "prior_bad + bad AS known_bad"
    )
    joined = salted_join(
        children, parent_posteriors, parent_col, salt=children.columns[0]
    )
    leave_one_out = with_columns(
        joined, known_n="known_n - weight * n", known_bad="known_bad - weight * bad"
    )
    # Moment-match a beta distribution to the level's dispersion combined with the uncertainty in the parent's rate.
    strength = (
        f"(1 / ({literal(dispersion)} + {literal(1 - dispersion)} / (known_n + 1)) - 1)"
    )
    return with_columns(
        leave_one_out, prior_n=strength, prior_bad=f"{strength} * known_bad / known_n"
    )


def compute_site_reputation(
    labels: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Estimate each site's bad-page rate from the ``url`` and ``is_bad`` (null if unknown) columns of ``labels``.

    Returns one row per ``site`` with its ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean
    ``bad_share`` and its ``lower_bound``. A site without labels gets its domain's prior. Every input row is one
    observation. URLs without a host are unrelated to each other and are excluded.
    """
    observations = labels.select(
        urls.normalise_host(urls.extract_host(col("url"))).alias("site"), "is_bad"
    )
    site = col("site")
    nodes = aggregate_by(
        observations,
        ["site"],
        n="double(count(is_bad))",
        bad="double(count_if(is_bad))",
    ).withColumns(
        {
            "domain": urls.extract_registered_domain(site, policy.suffixes),
            "suffix": urls.extract_public_suffix(site, policy.suffixes),
        }
    )

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - policy.confidence)
        )

    with staging_area(labels.sparkSession) as stage:
        nodes, child_levels = (
            with_columns(nodes.filter("site != ''"), everything="0"),
            [],
        )
        for level_index, (_, parent_col) in enumerate(pairwise(LEVELS)):
            nodes = stage(nodes)
            dispersion = estimate_scatter(nodes, parent_col)
            weighted = with_columns(
                nodes, weight=f"1 / (1 + greatest(n - 1, 0) * {literal(dispersion)})"
            )
            child_levels.append((weighted, parent_col, dispersion))
            ancestor_aggs = {name: f"min({name})" for name in LEVELS[level_index + 2 :]}
            nodes = aggregate_by(
                weighted,
                [parent_col],
                n="sum(weight * n)",
                bad="sum(weight * bad)",
                **ancestor_aggs,
            )

        nodes = with_columns(nodes, prior_n="2D", prior_bad="1D")
        for weighted, parent_col, dispersion in reversed(child_levels):
            nodes = _with_prior(weighted, nodes, parent_col, dispersion)
        posterior = with_columns(
            nodes, alpha="prior_bad + bad", beta="prior_n - prior_bad + (n - bad)"
        )
        return materialise(
            posterior.withColumn(
                "lower_bound", lower_bound("alpha", "beta")
            ).selectExpr(
                *LEVELS[:-1],
                "bigint(n) AS n_labelled",
                "bigint(bad) AS n_bad",
                "alpha / (alpha + beta) AS bad_share",
                "lower_bound",
            )
        )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[urls.UrlRule] | DataFrame = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``lower_bound`` to ``pages``.

    ``pages`` must have ``page_id`` and ``url``. The longest matching rule determines the verdict, falling back to the
    site reputation estimated from the ``url`` and ``is_bad`` columns of ``labels``. A null or empty URL, or one
    without ``://``, has an empty host and path and no reputation, and is allowed. With no labels, only rules can
    block. URLs are never truncated. Duplicate rows and rows without an id are evaluated like any other, and empty
    input gives an empty result.

    A list of rules is compiled into one expression, which suits up to a few hundred rules. A DataFrame of rules is
    joined instead and can be any size.
    """
    unlabelled = pages.select(
        col("url").cast("string"), lit(None).cast("boolean").alias("is_bad")
    )
    reputation = compute_site_reputation(
        unlabelled.union(labels.selectExpr("string(url)", "boolean(is_bad)")), policy
    )

    site_col, reputation_col, rule_col = map(private_name, ("site", "standing", "rule"))
    parsed = pages.withColumns(
        {"host": urls.extract_host(col("url")), "path": urls.extract_path(col("url"))}
    )
    if isinstance(rules, DataFrame):
        with_rule = with_longest_rule(parsed, rules, rule_col)
    else:
        with_rule = parsed.withColumn(
            rule_col, urls.match_longest_rule(col("host"), col("path"), rules)
        )
    site_lookup = reputation.select("site", struct("bad_share", "lower_bound")).toDF(
        site_col, reputation_col
    )
    with_site = with_rule.withColumn(site_col, urls.normalise_host(col("host")))
    with_reputation = salted_join(
        with_site, site_lookup, site_col, salt=struct("page_id", "url"), how="left"
    )

    reputation_verdict = when(
        col(reputation_col)["lower_bound"] > policy.max_bad_share, urls.BLOCK
    ).otherwise(urls.ALLOW)
    output_fields = struct(
        col(rule_col)["rule"].alias("rule"),
        coalesce(col(rule_col)["verdict"], reputation_verdict).alias("verdict"),
        *(
            col(reputation_col)[name].alias(name)
            for name in ("bad_share", "lower_bound")
        ),
    )
    return with_struct_fields(with_reputation, output_fields).drop(
        site_col, reputation_col, rule_col
    )
