"""All URLs and labels in these tests are synthetic."""

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cohortlens.llm import host_reputation, urls
from cohortlens.llm.host_reputation import (
    ReputationPolicy,
    beta_quantile,
    filter_urls,
    compute_site_reputation,
)
from cohortlens.llm.jobs import SITE_RULES, url_verdicts
from cohortlens.llm.urls import UrlRule
from tests.checks import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/1",
        "://",
        "http://",
        "http:///en/",
        "x://NET/",
        "http://net",
        "http://internet/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1?a=b://c#d",
        "http://example.net/EN/",
        "http://example.net?x/en/",
        "a://É.org/fr/\n",
    ),
    *(
        "http://myexample.net/en/",
        "http://example.com/de",
        "http://example.com:80/de/",
        "http://example.com/de/#/x",
    ),
    "http://" + "a." * 50_000 + "example.com/de/" + "b" * 100_000,
]


def _make_pages(spark, page_urls, ids=None):
    ids = pa.array(range(len(page_urls)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"page_id": ids, "url": pa.array(page_urls, pa.string())})
    ).repartition(3)


def _make_site_outcomes(spark, site_counts):
    """Build page outcomes from (bad, labelled) page counts per site, adding one unlabelled page to each site."""
    rows = [
        (site, page < n_bad if page < n else None)
        for site, (n_bad, n) in site_counts.items()
        for page in range(n + 1)
    ]
    columns = {
        "url": [f"https://{site}/" for site, _ in rows],
        "is_bad": [is_bad for _, is_bad in rows],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"url": pa.string(), "is_bad": pa.bool_()}))
    )


def _reference_rule_match(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return {
        "host": host,
        "path": path,
        "rule": rule and rule.name,
        "verdict": rule.verdict if rule else "allow",
    }


@pytest.mark.parametrize("share", [0.01, 0.05, 0.5, 0.95])
def test_quantiles_match_closed_forms(share):
    shapes = np.array([1e-4, 0.02, 0.5, 1, 7, 1e3, 1e9])
    assert beta_quantile(shapes, np.ones(7), share) == pytest.approx(
        share ** (1 / shapes), abs=1e-3
    )
    assert beta_quantile(np.ones(7), shapes, share) == pytest.approx(
        1 - (1 - share) ** (1 / shapes), abs=1e-3
    )
    for a, b in [(2, 3), (30, 4), (200, 600)]:
        (x,) = beta_quantile(np.array([float(a)]), np.array([float(b)]), share)
        cdf = sum(
            math.comb(a + b - 1, k) * x**k * (1 - x) ** (a + b - 1 - k)
            for k in range(a, a + b)
        )
        assert cdf == pytest.approx(share, abs=1e-3)


def test_extracts_site_registered_domain_and_public_suffix(spark):
    expected = {
        "user:pw@www.shop.example.:8080": (
            "www.shop.example",
            "shop.example",
            "example",
        ),
        "a.b.example.co.uk": ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        "www.mine.blogs.example": (
            "www.mine.blogs.example",
            "mine.blogs.example",
            "blogs.example",
        ),
        "192.0.2.7:80": ("192.0.2.7", "192.0.2.7", ""),
        "[2001:db8::1]:80": ("[2001:db8::1]", "[2001:db8::1]", ""),
        "localhost": ("localhost", "localhost", "localhost"),
    }
    site = urls.normalise_host(col("host"))
    suffixes = ["blogs.example"]
    hosts = spark.createDataFrame(pa.table({"host": list(expected)}))
    parts = hosts.select(
        "host",
        site,
        urls.extract_registered_domain(site, suffixes),
        urls.extract_public_suffix(site, suffixes),
    )
    assert {row[0]: row[1:] for row in parts.collect()} == expected


@pytest.mark.parametrize("strength", [3, 30])
def test_estimate_scatter_recovers_overdispersion(spark, strength):
    rng = np.random.default_rng(1)
    domains = np.arange(4000) % 40
    n = rng.integers(1, 60, 4000)
    means = rng.uniform(0.1, 0.6, 40)[domains]
    n_bad = rng.binomial(n, rng.beta(strength * means, strength * (1 - means)))
    sites = spark.createDataFrame(
        pa.table({"domain": domains, "n": n * 1.0, "bad": n_bad * 1.0})
    )
    assert host_reputation.estimate_scatter(sites, "domain") == pytest.approx(
        1 / (strength + 1), rel=0.12
    )


def test_posteriors_match_recursive_reference(spark, monkeypatch):
    dispersion = {3: 0.2, 2: 0.1, 1: 0.05}
    dispersion_by_parent = {
        "domain": dispersion[3],
        "suffix": dispersion[2],
        "everything": dispersion[1],
    }
    monkeypatch.setattr(
        host_reputation,
        "estimate_scatter",
        lambda members, parent: dispersion_by_parent[parent],
    )
    sites = {
        "a.x.test": (9, 10),
        "b.x.test": (1, 2),
        "c.x.test": (0, 0),
        "a.y.test": (1, 30),
        "a.z.example": (0, 4),
    }
    leaves = {
        tuple(reversed(site.split("."))): np.array(counts)
        for site, counts in sites.items()
    }

    def children(node):
        return {leaf[: len(node) + 1] for leaf in leaves if leaf[: len(node)] == node}

    def effective_counts(node):
        counts = (
            leaves[node]
            if node in leaves
            else sum(map(effective_counts, children(node)))
        )
        return counts / (1 + max(counts[1] - 1, 0) * dispersion[len(node)])

    def prior(node):
        if not node:
            return np.array([1, 2])
        n_bad, n = prior(node[:-1]) + sum(
            map(effective_counts, children(node[:-1]) - {node})
        )
        return np.array([n_bad / n, 1]) * (
            1 / (dispersion[len(node)] + (1 - dispersion[len(node)]) / (n + 1)) - 1
        )

    expected = {
        ".".join(reversed(leaf)): np.divide(*(prior(leaf) + counts))
        for leaf, counts in leaves.items()
    }
    actual = compute_site_reputation(_make_site_outcomes(spark, sites)).select(
        "site", "bad_share"
    )
    assert dict(actual.collect()) == pytest.approx(expected)


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(2)
    true_rate_by_site = {
        f"s{site}.d{domain}.test": rng.beta(20 * mean, 20 * (1 - mean))
        for domain, mean in enumerate(rng.beta(1.5, 3.5, 2000).clip(0.02, 0.98))
        for site in range(10)
    }
    observed_counts = {
        site: (rng.binomial(4, rate), 4) for site, rate in true_rate_by_site.items()
    }
    reputation = compute_site_reputation(
        _make_site_outcomes(spark, observed_counts)
    ).toPandas()
    true_rates = reputation["site"].map(true_rate_by_site)
    raw_mse, posterior_mse = (
        np.square(rates - true_rates).mean()
        for rates in (reputation["n_bad"] / 4, reputation["bad_share"])
    )
    assert posterior_mse < raw_mse / 3
    assert 0.92 < (reputation["lower_bound"] <= true_rates).mean() < 0.985


def test_sites_inherit_domain_reputation_but_one_bad_site_does_not_block_siblings(
    spark,
):
    sites = {f"s{n}.farm.test": (19, 20) for n in range(12)} | {
        f"s{n}.d{n % 9}.test": (n % 3, 20) for n in range(60)
    }
    sites |= {"huge.d0.test": (4900, 5000), "unlucky.d1.test": (1, 1)}
    expected = {
        "http://new.farm.test/": "block",
        "http://me@S1.farm.test.:8080/": "block",
        "http://s1.farm.test/pardoned/1": "allow",
        "http://huge.d0.test/": "block",
        "http://new.d0.test/": "allow",
        "http://unlucky.d1.test/": "allow",
        "http://s1.d1.test/banned": "block",
        "http://unheard.example/": "allow",
    }
    tied_rules = [UrlRule(verdict, "test", "/banned") for verdict in ("allow", "block")]
    rules = [UrlRule("allow", "farm.test", "/pardoned/"), *tied_rules]
    policy = ReputationPolicy(confidence=0.8)
    verdicts = filter_urls(
        _make_pages(spark, list(expected)),
        _make_site_outcomes(spark, sites),
        rules,
        policy,
    )
    assert dict(verdicts.select("url", "verdict").collect()) == expected


def test_edge_case_urls_match_reference_and_preserve_columns(spark):
    page_urls = EDGE_CASE_URLS * 2
    ids = [None, *range(len(EDGE_CASE_URLS) - 1)] * 2
    pages = with_conflicting_columns(
        _make_pages(spark, page_urls, ids), "host", "verdict", "site", "is_bad"
    )
    verdicts = filter_urls(
        pages, _make_site_outcomes(spark, {"": (50, 50)}), SITE_RULES
    ).drop("bad_share", "lower_bound")
    passthrough = {"site": "mine", "is_bad": "mine", "a.b c": "mine"}
    expected = [
        {"page_id": n, "url": url, **passthrough, **_reference_rule_match(url)}
        for n, url in zip(ids, page_urls, strict=True)
    ]
    assert_same_rows(verdicts, expected)


def test_empty_input_returns_empty_output(spark):
    assert filter_urls(_make_pages(spark, []), _make_site_outcomes(spark, {})).isEmpty()


def test_job_assigns_verdict_to_every_page(spark, medium_dir):
    url_by_id = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    }
    rows = collect_rows(url_verdicts(spark, medium_dir))
    assert sorted(row["page_id"] for row in rows) == sorted(url_by_id)
    assert len({row["bad_share"] for row in rows}) > 10
    for row in rows:
        expected = _reference_rule_match(url_by_id[row["page_id"]])
        if not expected["rule"] and row["lower_bound"] > 0.5:
            expected["verdict"] = "block"
        assert expected.items() <= row.items()
