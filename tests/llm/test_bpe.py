import hashlib
import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import bpe, jobs
from cohortlens.llm.rank_queue import BucketQueue
from tests.checks import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)


def reference_token_ids(
    vocabulary: bpe.Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_encoding_matches_reference(
    vocabulary: bpe.Vocabulary, texts: list[str]
) -> None:
    token_ids = bpe.encode_texts([text.encode() for text in texts], vocabulary)
    assert token_ids.to_pylist() == reference_token_ids(vocabulary, texts)
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(jobs.resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_job_matches_tiktoken_and_round_trips(spark, medium_dir, vocabulary):
    ids, texts = zip(*sorted(read_column_by_id(medium_dir).items()), strict=True)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(jobs.token_round_trip(spark, medium_dir))
    ] == [
        (doc_id, len(tokens), digest(" ".join(map(str, tokens))), digest(text))
        for doc_id, text, tokens in zip(
            ids, texts, reference_token_ids(vocabulary, texts), strict=True
        )
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encodes_unicode_scripts_and_long_pre_tokens(name):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    unicode_text = "".join(
        f"a{c}1 {c}{c}  " for c in assigned_chars[:3000] + assigned_chars[3000::23]
    )
    long_pre_tokens = [
        "a" * 100_001,
        " " * 20_000 + "x",
        "0" * 30_000,
        "=-" * 9000,
        prose(1, 20_000).replace(" ", ""),
    ]
    assert_encoding_matches_reference(
        bpe.Vocabulary.read(jobs.resolve_tokenizer_path(name)),
        [unicode_text, "", *long_pre_tokens],
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.integers(0, 99),
)
def test_handles_merges_ranked_before_their_parts(merges, seed):
    tokens = [bytes([value]) for value in range(256)] + [
        merge.encode() for merge in merges
    ]
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aaabb ", k=rng.randint(0, 60))) for _ in range(20)]
    assert_encoding_matches_reference(
        bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)}), texts
    )


def test_bucket_queue_pops_in_rank_order_across_all_levels():
    queue = BucketQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64]), np.arange(4))
    assert sorted(queue.pop()[1]) == [1, 3]
    queue.push(np.array([0, 63]), np.arange(2))
    assert [queue.pop()[0] for _ in range(4)] == [0, 63, 4096, 299_999] and not queue


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, doc_id=[None, 1] * len(EDGE_CASE_TEXTS)
    )
    rows = collect_rows(
        bpe.decode(
            bpe.encode(
                with_conflicting_columns(docs, "token_ids", "decoded"), vocabulary
            ),
            vocabulary,
        )
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert [row["token_ids"] for row in rows] == reference_token_ids(
        vocabulary, [row["text"] for row in rows]
    )
    assert all(row["decoded"] == (row["text"] or "").encode() for row in rows)
    assert (
        collect_rows(bpe.encode(documents(spark, []), vocabulary, round_trip=True))
        == []
    )
    assert (
        collect_rows(bpe.encode(documents(spark, [None]), vocabulary, round_trip=True))[
            0
        ]["decoded"]
        == b""
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    input_rows = [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([50_256],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(input_rows, "token_ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [row["decoded"] for row in collect_rows(decoded_df)] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]
