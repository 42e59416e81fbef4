import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import collocations, ngram_fingerprints
from cohortlens.llm.collocations import (
    BlockConfig,
    PhraseRules,
    find_frequent_phrases,
    mine_collocations,
)
from cohortlens.llm.jobs import phrase_collocations
from cohortlens.llm.jobs_sql import PHRASE_COLLOCATIONS
from cohortlens.llm.ngram_fingerprints import PolynomialPrefixHash, WordBlock
from tests.checks import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def _reference_counts(texts, langs, max_words):
    counts = Counter()
    for text, lang in zip(texts, langs, strict=True):
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                ngrams = (
                    tuple(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def _reference_collocations(texts, langs, rules, top_k):
    counts = _reference_counts(texts, langs, rules.max_words)
    rows = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    }
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        other_phrases = {
            f" {' '.join(w)} ": n
            for (ngram_lang, w), n in candidates.items()
            if ngram_lang == lang and w != words
        }
        if all(
            100 * n < rules.subsumed_percent * count
            for other, n in other_phrases.items()
            if f" {phrase} " in other
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda split: 10**6 * count * count // (split[0] * split[1]),
            )
            n_words = sum(
                n
                for (ngram_lang, w), n in counts.items()
                if ngram_lang == lang and len(w) == 1
            )
            score = 10**6 * count * count // (left * right)
            rows.append(
                {
                    "lang": lang,
                    "phrase": phrase,
                    "a": count,
                    "l": left,
                    "r": right,
                    "n": n_words,
                    "score": score,
                }
            )
    ranks = Counter()
    for row in sorted(
        rows, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
    ):
        ranks[row["lang"]] += 1
        row["rank"] = ranks[row["lang"]]
    return [row for row in rows if row["rank"] <= top_k]


def _compute_tally(texts, langs):
    rows = pa.table(
        {
            "lang": langs,
            "text": [text.encode() for text in texts],
            "copies": [1] * len(texts),
        }
    )
    block, counts = WordBlock(rows, 3), Counter()
    tally = block.tally()
    for lang, phrase, count in zip(
        *block.phrases_at(tally.pointer), tally.count, strict=True
    ):
        counts[lang.as_py(), tuple(phrase.as_py().decode().split(" "))] += count
    return counts, tally


def test_fingerprint_is_position_independent():
    prefix_hash = PolynomialPrefixHash(np.frombuffer(b"abcxabc\0", np.uint8))
    first, duplicate, longer, different = prefix_hash.of(
        np.array([0, 4, 4, 1]), np.array([3, 7, 8, 4])
    )
    assert first == duplicate and len({first, longer, different}) == 3


@given(
    st.lists(
        st.tuples(
            st.text("aAbÉ \t.,\n\x0c\x00", max_size=40), st.sampled_from(["", "a", "b"])
        ),
        min_size=1,
    )
)
def test_block_emits_one_count_per_distinct_phrase(rows):
    texts, langs = map(list, zip(*rows, strict=True))
    counts, tally = _compute_tally(texts, langs)
    assert counts == _reference_counts(texts, langs, 3)
    assert len(set(tally.fingerprint)) == len(tally.fingerprint) == len(counts)


def test_block_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(ngram_fingerprints, "mix", lambda values: values % 3)
    texts = [prose(seed, 200) for seed in range(4)]
    langs = ["a", "b", "a", "b"]
    counts, tally = _compute_tally(texts, langs)
    assert len(set(tally.fingerprint)) <= 3 and counts == _reference_counts(
        texts, langs, 3
    )


@pytest.mark.parametrize("kept_bits", [0, 6, 32])
def test_counts_are_exact_despite_fingerprint_collisions(spark, kept_bits):
    texts = [prose(seed, 150) for seed in range(60)]
    langs = ["a", "b", None] * 20
    result_df = find_frequent_phrases(
        documents(spark, texts, lang=langs),
        PhraseRules(min_count=3),
        BlockConfig(5000, kept_bits),
    )
    expected = {
        (lang, " ".join(words), n)
        for (lang, words), n in _reference_counts(texts, langs, 3).items()
        if n >= 3
    }
    assert set(map(tuple, result_df.collect())) == expected


def test_max_tasks_caps_partition_count(spark, many_partitions):
    texts = [prose(seed, 150) for seed in range(60)]
    langs = ["a", "b"] * 30
    rules = PhraseRules(min_count=3)
    docs = documents(spark, texts, lang=langs)
    block_config = BlockConfig(block_bytes=500, max_tasks=3)
    blocks, n_blocks = collocations._assign_blocks(docs, block_config)
    pointers = collocations._find_frequent_pointers(
        blocks, n_blocks, rules, block_config
    )
    assert n_blocks > 30 and pointers.rdd.getNumPartitions() == 3
    expected = {
        (lang, " ".join(words), n)
        for (lang, words), n in _reference_counts(texts, langs, 3).items()
        if n >= 3
    }
    assert (
        set(map(tuple, find_frequent_phrases(docs, rules, block_config).collect()))
        == expected
    )


def test_only_frequent_phrases_are_materialized(spark):
    texts = [f"Red wine. {i}a {i}b {i}c" for i in range(40)]
    blocks, n_blocks = collocations._assign_blocks(
        documents(spark, texts, lang=["a"] * 40), BlockConfig()
    )
    pointer_rows = collocations._find_frequent_pointers(
        blocks, n_blocks, PhraseRules(), BlockConfig()
    ).collect()
    assert (
        sum(len(row.pointers) // 4 for row in pointer_rows)
        == 3 * blocks.select("block").distinct().count()
    )


@pytest.mark.parametrize(
    "rules", [PhraseRules(min_count=3), PhraseRules(4, 4, 80), PhraseRules(2, 5)]
)
def test_edge_case_rows_match_reference(spark, many_partitions, rules):
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *["New York City; new  York\ttimes"] * 12,
        "ha " * 100_000,
        *["\uff21 z, 😀 z. É é"] * 10,
    ]
    texts += [prose(seed, 60).replace("sk ", "sk, ") for seed in range(30)]
    langs = [(None, "und", "x", "x", "")[i % 5] for i in range(len(texts))]
    ids = [None if i % 3 else i % 2 for i in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=langs, doc_id=ids),
        "key",
        "block",
        "phrase",
        "count",
        "rank",
    )
    assert_same_rows(
        mine_collocations(docs, rules, top=6),
        _reference_collocations(texts, langs, rules, 6),
    )


def test_multi_stage_top_k_preserves_tie_order(spark, many_partitions):
    texts = [f"{i}a {i}b. " * (2 + i % 2) for i in range(300)]
    langs = ["x", "x", "y"] * 100
    rules = PhraseRules(min_count=2)
    result_df = mine_collocations(
        documents(spark, texts, lang=langs), rules, 7, BlockConfig(fan_in=3)
    )
    assert_same_rows(result_df, _reference_collocations(texts, langs, rules, 7))


@given(st.integers(0, 10**12), st.integers(1, 5000), st.integers(2, 64))
def test_top_k_bucket_size_is_bounded_for_any_candidate_count(
    n_candidates, top_k, fan_in
):
    bucket_counts = collocations.plan_top_k_buckets(n_candidates, top_k, fan_in)
    input_sizes = [
        n_candidates,
        *(n_buckets * top_k for n_buckets in bucket_counts[:-1]),
    ]
    assert bucket_counts[-1] == 1 and all(
        n <= n_buckets * fan_in * top_k
        for n, n_buckets in zip(input_sizes, bucket_counts, strict=True)
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_corpus_without_words_returns_empty_result(spark, texts):
    result_df = mine_collocations(documents(spark, texts, lang=["a"] * len(texts)))
    assert (
        result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        and result_df.isEmpty()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**15
    left = 3 * 10**15 + 1
    right = 9 * 10**15
    rows = [
        ("x", "p q", count),
        ("x", "p", left),
        ("x", "q", right),
        ("x", "p p", count),
    ]
    counts_df = spark.createDataFrame(rows, "lang string, phrase string, count long")
    scored_df = collocations._score_candidates(
        collocations._drop_subsumed(counts_df, PhraseRules()), counts_df
    )
    assert dict(scored_df.select("phrase", "score").collect()) == {
        "p q": 10**6 * count * count // (left * right),
        "p p": 999_999,
    }


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        phrase_collocations(spark, medium_dir), run_sql(medium_dir, PHRASE_COLLOCATIONS)
    )
