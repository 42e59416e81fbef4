import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import jobs
from cohortlens.llm.token_counts import CountCache, TokenizerFile, count_tokens
from tests.checks import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    path, texts = jobs.resolve_tokenizer_path(name), [text or "" for text in texts]
    if name.endswith(".model"):
        return [
            len(ids)
            for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(
                texts
            )
        ]
    return [
        len(encoded)
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def run_token_count(
    spark, texts, cache_dir, name=WORD_TOKENIZER, **columns
) -> list[int]:
    docs = with_conflicting_columns(
        documents(spark, texts, **columns), "content", "n_tokens"
    )
    result = count_tokens(
        docs, TokenizerFile.read(jobs.resolve_tokenizer_path(name)), str(cache_dir)
    )
    return [row["n_tokens"] for row in collect_sorted_by_id(result)]


def test_token_counts_match_reference_tokenizer(spark, small_dir):
    texts = [text for _, text in sorted(read_column_by_id(small_dir).items())]
    rows = collect_sorted_by_id(jobs.token_counts(spark, small_dir))
    assert [(row["n_bytes"], row["n_tokens"], row["over_limit"]) for row in rows] == [
        (len(text.encode()), n, n > 2048)
        for text, n in zip(
            texts, reference_token_counts(WORD_TOKENIZER, texts), strict=True
        )
    ]


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_and_long_texts_match_reference_tokenizer(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|startoftext|>b <|ENDOFTEXT|>",
        "ΟΔΟΣ \u0301a J\u030c\x1cb\x85c",
    ]
    texts += [prose(1, 50_000), "ab" * 9000, "x^ ^ ^^ 2^8"]
    assert run_token_count(spark, texts, tmp_path, name) == reference_token_counts(
        name, texts
    )
    assert TokenizerFile.read(jobs.resolve_tokenizer_path(name)).ignores_spacing == (
        name == WORD_TOKENIZER
    )


def test_cache_appends_only_distinct_misses_per_tokenizer_version(spark, tmp_path):
    def count_cached_rows() -> int:
        return spark.read.parquet(str(tmp_path)).count()

    texts = ["one two", "one two", " one\n\ttwo ", "three"]
    assert (
        run_token_count(spark, texts, tmp_path, doc_id=[None, 1, 1, 2]) == [2, 2, 2, 1]
        and count_cached_rows() == 2
    )
    assert (
        run_token_count(spark, ["three", "four five six"], tmp_path) == [1, 3]
        and count_cached_rows() == 3
    )
    assert (
        run_token_count(spark, ["three"], tmp_path, "byte_bpe_50k.json") == [1]
        and count_cached_rows() == 4
    )


def test_cache_hit_skips_tokenization(spark, tmp_path):
    cache = CountCache(
        spark,
        str(tmp_path),
        TokenizerFile.read(jobs.resolve_tokenizer_path(WORD_TOKENIZER)),
    )
    # Seed the cache with a deliberately wrong count, duplicated to simulate concurrent runs.
    cache.append(
        spark.range(2).selectExpr(
            "unhex(sha2('one two', 256)) AS content", "99L AS n_tokens"
        )
    )
    assert run_token_count(spark, ["one  two"], tmp_path) == [99]


def test_empty_input_returns_no_rows(spark, tmp_path):
    tokenizer = TokenizerFile.read(jobs.resolve_tokenizer_path(WORD_TOKENIZER))
    assert (
        collect_rows(count_tokens(documents(spark, []), tokenizer, str(tmp_path))) == []
    )
