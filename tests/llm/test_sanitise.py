"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from cohortlens.llm import jobs
from cohortlens.llm import sanitise as sanitising
from cohortlens.llm.entities import EntityType, find_mentions
from cohortlens.llm.sanitise import DisclosurePolicy, sanitise
from tests.checks import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    uses_python_worker,
    read_column_by_id,
    with_conflicting_columns,
)

UNSMOOTHED_POLICY = DisclosurePolicy(discount=0)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_mentions(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_term_spans(
    texts: list[str], policy: DisclosurePolicy
) -> list[list[tuple[str, int, int]]]:
    terms, pairs = [], []
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    texts_by_pair = defaultdict(set)
    for text in texts:
        mentions, masked = reference_mentions(text), text
        for _, start, end in mentions:
            masked = masked[:start] + " " * (end - start) + masked[end:]
        terms.append(
            [
                (match[0].lower(), *match.span())
                for match in re.finditer(r"[^\W_]+", masked)
            ]
        )
        entities = set()
        pairs.append(set())
        for kind, start, end in mentions:
            entity = kind, (
                text[start:end].lower()
                if kind in ("email", "ip")
                else extract_digits(text[start:end])
            )
            entities.add(entity)
            pairs[-1].update((entity, term) for term, *_ in terms[-1])
        term_counts.update({term for term, *_ in terms[-1]})
        entity_counts.update(entities)
        pair_counts.update(pairs[-1])
        for pair in pairs[-1]:
            texts_by_pair[pair].add(text)

    def is_disclosive(entity, term) -> bool:
        n_texts = len(texts_by_pair[entity, term])
        if n_texts < policy.min_texts or n_texts <= policy.discount:
            return False
        discounted_count = (
            pair_counts[entity, term] * (n_texts - policy.discount) / n_texts
        )
        pmi = math.log(
            len(texts) * discounted_count / entity_counts[entity] / term_counts[term]
        )
        return pmi >= policy.generalise_from * math.log(
            len(texts) / entity_counts[entity]
        )

    disclosive_terms = [
        {term for entity, term in doc_pairs if is_disclosive(entity, term)}
        for doc_pairs in pairs
    ]
    return [
        [("term", a, b) for term, a, b in doc_terms if term in flagged]
        for doc_terms, flagged in zip(terms, disclosive_terms, strict=True)
    ]


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.mark.parametrize("discount", [0, DisclosurePolicy.discount])
def test_pii_report_matches_reference(spark, medium_dir, discount):
    texts = [text for _, text in sorted(read_column_by_id(medium_dir).items())]
    term_spans = reference_term_spans(texts, DisclosurePolicy(discount=discount))
    report = jobs.personal_data(spark, medium_dir, discount=discount)
    for row, text, terms in zip(
        collect_sorted_by_id(report), texts, term_spans, strict=True
    ):
        mentions = reference_mentions(text)
        assert row["spans"] == format_spans(mentions + terms)
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(mentions).encode()).hexdigest()
        )
        assert +Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PII_PATTERNS}
        ) == Counter(kind for kind, *_ in mentions)
        assert (row["sanitised_text"] == text) == (not mentions)
    assert (any(term_spans) or discount) and not uses_python_worker(report)


def test_linear_time_patterns_match_reference_patterns(spark):
    fragments = [
        *"a1.@-+ ()9_😀\n",
        "b@c.de",
        "255.",
        "0001.",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-",
        "1.2.3.4",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)
    ] + ["a@b.c_d@e.f"]
    rows = collect_sorted_by_id(
        documents(spark, texts).select(
            "doc_id", find_mentions(col("text")).alias("mentions")
        )
    )
    assert [
        [(m["kind"], m["start"], m["end"]) for m in row["mentions"]] for row in rows
    ] == [reference_mentions(text) for text in texts]


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    texts = [
        "\ufeff😀 Ask Zyxwen of Quorbury at zq@example.org about the rent, Zyxwen knows",
        "the mail of Zyxwen in Quorbury: ZQ@example.org",
        "Quorbury has the market",
        *["only Ploverina wrote from 10.0.0.7"] * 2,
        *(f"the price of {prose(i, 3)}" for i in range(200)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "mentions", "document", "term"
    )
    rows = collect_sorted_by_id(
        sanitise(docs, DisclosurePolicy(discount=0, min_texts=2))
    )
    assert [row["text"] for row in rows] == [
        "\ufeff😀 Ask  of [NAME] at [EMAIL] about the rent,  knows",
        "the mail of  in [NAME]: [EMAIL]",
        texts[2],
        *["only Ploverina wrote from [IP]"] * 2,
        *texts[5:],
    ]
    assert rows[1]["spans"][1] == {
        "kind": "term",
        "start": 12,
        "end": 18,
        "replacement": "",
    }
    assert {row["mentions"] for row in rows} == {"mine"}


def test_redacts_name_far_from_its_email_address(spark):
    body = "the rent is due " * 50
    messages = [
        ("Zyxwen", f"{body} today", "zq@example.org"),
        ("Zyxwen", body, "zq@example.org"),
        ("Ploverina", body, "once@example.org"),
        *(
            ("Quorbury", "is" if i < 2 else body + "due " * i, "qb@example.org")
            for i in range(10)
        ),
    ]
    texts = (
        [" ".join(message) for message in messages]
        + [f"{body} today"] * 500
        + ["Quorbury"]
    )
    rows = collect_sorted_by_id(sanitise(documents(spark, texts), UNSMOOTHED_POLICY))
    assert [row["text"] for row in rows] == [
        f" {content} [EMAIL]" for _, content, _ in messages
    ] + texts[len(messages) :]


def test_redacts_all_names_in_long_contact_lists(spark):
    contact_list = "".join(f"name{i} box{i}@example.org\n" for i in range(10_000))
    rows = collect_sorted_by_id(
        sanitise(
            documents(spark, [contact_list, contact_list + "end", *["end"] * 20]),
            UNSMOOTHED_POLICY,
        )
    )
    assert [row["text"] for row in rows[:2]] == [
        " [EMAIL]\n" * 10_000 + suffix for suffix in ("", "end")
    ]


def test_redacts_recurring_names_and_preserves_rare_words(spark):
    """The corpus has 60 authors with two to five messages each, 100 authors with one, and 2,000 unrelated texts."""
    authors = [author for author in range(60) for _ in range(2 + author % 4)] + list(
        range(60, 160)
    )
    messages = [
        f"Name{author} {prose(i, 150)} p{author}@example.org"
        for i, author in enumerate(authors)
    ]
    docs = documents(spark, messages + [prose(1000 + i, 30) for i in range(2000)])

    def evaluate_redaction(policy):
        rows = collect_sorted_by_id(sanitise(docs, policy))[: len(messages)]
        starts = [
            [span["start"] for span in row["spans"] if span["kind"] == "term"]
            for row in rows
        ]
        redacted_authors = [
            author
            for author, doc_starts in zip(authors, starts, strict=True)
            if 0 in doc_starts
        ]
        return redacted_authors, (sum(map(len, starts)) - len(redacted_authors)) / (
            150 * len(messages)
        )

    redacted_authors, false_positive_rate = evaluate_redaction(DisclosurePolicy())
    assert redacted_authors == authors[:-100] and false_positive_rate < 0.001
    redacted_authors, false_positive_rate = evaluate_redaction(UNSMOOTHED_POLICY)
    assert redacted_authors == authors and false_positive_rate > 0.1


def test_contact_list_names_and_emails_are_not_cross_joined(spark, monkeypatch):
    pair_counts = []
    original_disclosures = sanitising._disclosures

    def spy_disclosures(pairs, *args):
        pair_counts.append(pairs.count())
        return original_disclosures(pairs, *args)

    monkeypatch.setattr(sanitising, "_disclosures", spy_disclosures)
    entries = [f"name{i} box{i}@example.org\n" for i in range(5000)]
    contact_list_row, *message_rows = collect_sorted_by_id(
        sanitise(
            documents(spark, ["".join(entries), *(f"ask {entry}" for entry in entries)])
        )
    )
    assert contact_list_row["text"] == "[CODE] [EMAIL]\n" * 5000
    assert {row["text"] for row in message_rows} == {
        "ask [CODE] [EMAIL]\n"
    } and pair_counts == [2 * 5000]


def test_handles_edge_cases_overlapping_mentions_and_long_texts(spark):
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1",
        "1 " * 200_000,
        "+1" + " " * 200_000,
    ]
    # Make the words next to the phone number and IP addresses below common enough not to be redacted.
    unchanged_texts += ["call é now"] * 5
    texts = [*unchanged_texts, "call +4222222222222 now", "é 1.2.3.4 " * 20_000]
    ids = [None, None, *range(len(texts) - 2)]
    results = {
        row["text"]
        for row in collect_rows(sanitise(documents(spark, texts, doc_id=ids)))
    }
    assert results == {*unchanged_texts, "call [PHONE] now", "é [IP] " * 20_000}


def test_handles_custom_entity_types_and_empty_input(spark):
    policy = DisclosurePolicy(kinds=[EntityType("student", r"STU[0-9]{5}")])
    rows = collect_sorted_by_id(
        sanitise(documents(spark, ["see STU00042 today", "see STU00042 later"]), policy)
    )
    assert [row["text"] for row in rows] == [
        "see [STUDENT] today",
        "see [STUDENT] later",
    ]
    assert collect_rows(sanitise(documents(spark, []), policy)) == []
