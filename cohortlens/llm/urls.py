"""Column expressions for parsing URLs and matching them against allow and block rules."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Many country-code TLDs register domains under these second-level labels, as in example.co.uk.
COUNTRY_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^([0-9]+(\.[0-9]+){3}|\[.*\])\z"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host and the verdict '{ALLOW}' or '{BLOCK}', unlike {self}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _HOST_PATH_PATTERN, group
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, so they cannot be used to evade a site's reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _n_suffix_labels(host: Column, suffixes: Sequence[str]) -> Column:
    has_country_sld = host.rlike(
        rf"\.({'|'.join(COUNTRY_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}\z"
    )
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_lengths = (
        when(substring_index(host, ".", -length).isin(list(suffixes)), length)
        for length in lengths
    )
    return coalesce(*matched_lengths, when(has_country_sld, 2), lit(1))


def _last_labels(host: Column, n_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -n_labels)


def extract_public_suffix(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """Return the longest match in ``suffixes``, falling back to a country second-level domain, then the TLD.

    IP addresses have an empty suffix.
    """
    return when(host.rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        _last_labels(host, _n_suffix_labels(host, suffixes))
    )


def extract_registered_domain(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """Return the registered domain: the public suffix plus one label. IP addresses are returned unchanged."""
    return when(host.rlike(_IP_ADDRESS_PATTERN), host).otherwise(
        _last_labels(host, _n_suffix_labels(host, suffixes) + 1)
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules take priority in a tie."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
