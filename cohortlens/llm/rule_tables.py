"""Match URLs against a rule table, such as a blocklist with millions of entries, using only joins.

Host is too skewed to join pages and rules on: one host may have a third of the pages and most of the rules. Each URL is
instead expanded into candidate keys: every host suffix that has rules, with the path truncated to each path length in
those rules. Lookups per URL are bounded by its host label count times its length, regardless of the number of rules.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, struct, translate, when

from cohortlens.llm.columns import private_name, text_or_empty
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.llm.urls import ALLOW, BLOCK, UrlRule
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.runtime import create_small_table
from cohortlens.schemas import TEXT, build_schema

RULES_SCHEMA = build_schema(verdict=TEXT, host=TEXT, path=TEXT)


def rules_to_dataframe(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    return create_small_table(spark, [asdict(rule) for rule in rules], RULES_SCHEMA)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one ``is_allowed`` flag per ``key`` (host and path). Block takes precedence when rules conflict."""
    host = translate(
        text_or_empty("host"), string.ascii_uppercase, string.ascii_lowercase
    )
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (host != "")
    error_message = concat(
        lit(
            f"A rule needs a host and the verdict '{ALLOW}' or '{BLOCK}'; see those of: "
        ),
        host,
    )
    keyed_rules = rules.select(
        struct(host.alias("host"), text_or_empty("path").alias("path")).alias("key"),
        when(is_valid, col("verdict") == ALLOW)
        .otherwise(raise_error(error_message))
        .alias("is_allowed"),
    )
    return aggregate_by(keyed_rules, ["key"], is_allowed="bool_and(is_allowed)")


def find_candidate_rules(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each ``place`` (host and path) into every candidate ``key`` that could match one of the keyed ``rules``."""
    (max_labels,) = aggregate_by(
        rules, n_labels="coalesce(max(size(split(key.host, '[.]'))), 1)"
    ).first()
    label_counts_expr = (
        f"sequence(1, least(size(split(place.host, '[.]')), {max_labels}))"
    )
    host_suffixes = with_columns(
        locations,
        host=f"explode(transform({label_counts_expr}, n -> substring_index(place.host, '.', -n)))",
    )
    path_lengths = aggregate_by(
        rules.select("key.*"), ["host"], lengths="collect_set(length(path))"
    )
    prefix_lengths = salted_join(
        host_suffixes, path_lengths, "host", salt="place"
    ).selectExpr("place", "host", "explode(lengths) AS cut")
    return prefix_lengths.filter("cut <= length(place.path)").selectExpr(
        "place", "struct(host, left(place.path, cut) AS path) AS key"
    )


def with_longest_rule(pages: DataFrame, rules: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the longest rule matching ``host`` and ``path``, like :func:`urls.match_longest_rule`.

    ``rules`` has a ``verdict``, a case-insensitive ``host``, and a ``path`` where null is treated as empty. Duplicate
    rules are allowed. A rule with a missing host or an unknown verdict raises an error.
    """
    location_col = private_name("place")
    keyed_pages = pages.withColumn(location_col, struct("host", "path"))
    with staging_area(pages.sparkSession) as stage:
        rules = stage(_deduplicate_rules(rules))
        locations = stage(
            keyed_pages.select(col(location_col).alias("place")).distinct()
        )
        matches = salted_join(
            stage(find_candidate_rules(locations, rules)), rules, "key", salt="place"
        )
        precedence_expr = "min(struct(-length(rule) AS shortness, is_allowed, rule))"
        longest_matches = aggregate_by(
            with_columns(matches, rule="key.host || key.path"),
            ["place"],
            first=precedence_expr,
        )
        verdict_expr = f"struct(first.rule AS rule, IF(first.is_allowed, '{ALLOW}', '{BLOCK}') AS verdict)"
        verdicts = materialise(
            longest_matches.selectExpr("place", verdict_expr).toDF(
                location_col, output_col
            )
        )
    return salted_join(
        keyed_pages, verdicts, location_col, salt=struct("page_id", "url"), how="left"
    ).drop(location_col)
