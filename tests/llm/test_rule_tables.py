"""All URLs and rules in these tests are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortlens.llm import urls
from cohortlens.llm.jobs import SITE_RULES, url_verdicts
from cohortlens.llm.rule_tables import (
    RULES_SCHEMA,
    find_candidate_rules,
    rules_to_dataframe,
    with_longest_rule,
)
from cohortlens.llm.urls import UrlRule
from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_host_reputation import EDGE_CASE_URLS


def _parse_urls(spark, page_urls):
    columns = {
        "page_id": pa.nulls(len(page_urls), pa.int64()),
        "url": pa.array(page_urls, pa.string()),
    }
    parts = {
        "host": urls.extract_host(col("url")),
        "path": urls.extract_path(col("url")),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3).withColumns(parts)


def test_rule_table_lookup_matches_linear_search(spark):
    rng = random.Random(0)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ba", "net", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return "".join(
            ["/", *rng.choices("/a😀", k=max_length)][: rng.randint(0, max_length)]
        )

    rules = [
        *SITE_RULES,
        *(
            UrlRule(
                rng.choice(["allow", "block"]), "a." + random_host(2), random_path(4)
            )
            for _ in range(300)
        ),
    ]
    page_urls = [
        *EDGE_CASE_URLS * 2,
        "x://.net/",
        "x://a..net./",
        *(f"http://{random_host(4)}{random_path(6)}" for _ in range(2000)),
    ]
    pages = with_conflicting_columns(
        _parse_urls(spark, page_urls), "place", "key", "rule"
    )

    def find_longest_match(page):
        matches = (
            r
            for r in rules
            if f".{page['host']}".endswith(f".{r.host}")
            and page["path"].startswith(r.path)
        )
        rule = min(
            matches,
            key=lambda r: (-len(r.name), r.verdict == "allow", r.name),
            default=None,
        )
        return rule and {"rule": rule.name, "verdict": rule.verdict}

    expected = [
        page | {"ruling": find_longest_match(page)} for page in collect_rows(pages)
    ]
    assert 300 < sum(page["ruling"] is None for page in expected) < 1700
    assert_same_rows(
        with_longest_rule(pages, rules_to_dataframe(spark, rules), "ruling"), expected
    )


def test_pages_and_rules_on_same_host_are_not_cross_joined(spark):
    url_keys = spark.range(100_000).selectExpr(
        "struct('video.test' AS host, concat('/watch/', id) AS path) AS key"
    )
    assert find_candidate_rules(url_keys.toDF("place"), url_keys).count() <= 5 * 100_000


def test_normalises_rules_and_rejects_invalid_ones(spark):
    def match_rules(page_urls, *rules):
        matched_df = with_longest_rule(
            _parse_urls(spark, page_urls),
            spark.createDataFrame(list(rules), RULES_SCHEMA),
            "ruling",
        )
        return [row["ruling"] for row in collect_rows(matched_df)]

    unnormalised_rules = [("block", "A.Test", None), ("allow", "a.test", "")]
    assert match_rules(["http://a.test/x"], *unnormalised_rules) == [
        {"rule": "a.test", "verdict": "block"}
    ]
    assert match_rules(["http://a.test/x"]) == [None]
    assert match_rules([], *unnormalised_rules) == []
    for invalid_rule in [
        ("deny", "a.test", "/"),
        (None, "a.test", "/"),
        ("block", None, "/"),
    ]:
        with pytest.raises(Exception, match="A rule needs a host"):
            match_rules([], invalid_rule)


def test_job_returns_same_verdicts_for_inline_and_table_rules(
    spark, medium_dir, tmp_path
):
    inline_rules = SITE_RULES[:1]
    rules_path = str(tmp_path / "rules")
    rules_to_dataframe(spark, SITE_RULES[1:]).write.parquet(rules_path)
    verdicts = url_verdicts(
        spark, medium_dir, rules=inline_rules, rule_table=rules_path
    )
    assert_same_rows(verdicts, collect_rows(url_verdicts(spark, medium_dir)))
