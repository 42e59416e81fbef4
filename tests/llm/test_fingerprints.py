import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm.fingerprints import (
    GEAR_TABLE,
    ChunkSizes,
    containment,
    split_chunks,
    with_fingerprints,
)
from tests.checks import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
)


def reference_chunks(data: bytes, sizes: ChunkSizes) -> list[bytes]:
    """Chunk ``data`` one byte at a time, resetting the rolling hash at each chunk boundary."""
    chunks = []
    start = 0
    rolling_hash = 0
    gear = GEAR_TABLE.tolist()
    for end, value in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[value]) % 2**32
        length = end - start
        is_boundary = length >= sizes.least and not rolling_hash & sizes.mask(
            strict=length <= sizes.typical
        )
        if is_boundary or length == sizes.greatest or end == len(data):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def compute_containment(spark, pairs):
    docs = with_conflicting_columns(
        documents(spark, [a for a, _ in pairs], other=[b for _, b in pairs]), "part"
    )
    fingerprinted_df = with_fingerprints(docs, part="text", whole="other")
    return [
        row["share"]
        for row in collect_sorted_by_id(
            fingerprinted_df.select(
                "doc_id", containment("part", "whole").alias("share")
            )
        )
    ]


@given(
    st.lists(st.binary(max_size=600), max_size=5),
    st.sampled_from([ChunkSizes(), ChunkSizes(12, 20, 40)]),
)
def test_batch_chunking_matches_bytewise_reference(texts, sizes):
    assert list(split_chunks(texts, sizes)) == [
        reference_chunks(text, sizes) for text in texts
    ]


@pytest.mark.parametrize("sizes", [ChunkSizes(), ChunkSizes(64, 256, 2048)])
def test_mean_chunk_size_is_near_target_for_long_texts(sizes):
    texts = [prose(1, 25_000).encode(), b"a" * 5000]
    chunked = list(split_chunks(texts, sizes))
    assert chunked == [reference_chunks(text, sizes) for text in texts]
    assert (
        sizes.typical
        < np.mean([len(chunk) for chunk in chunked[0]])
        < 1.6 * sizes.typical
    )


def test_containment_is_length_weighted_over_distinct_chunks_and_shift_resistant(spark):
    text, other = prose(2, 2000), prose(3, 2000)
    pairs = [
        (text, f"{other} {text} end"),
        (text + other, text),
        (text, other),
        (text * 50, text),
    ]

    def reference_containment(part: str, whole: str) -> float:
        part_chunks, whole_chunks = (
            set(reference_chunks(side.encode(), ChunkSizes())) for side in (part, whole)
        )
        return sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))

    scores = compute_containment(spark, pairs)
    assert scores == pytest.approx([reference_containment(*pair) for pair in pairs])
    assert scores == pytest.approx([1, 0.5, 0, 1], abs=0.03)


def test_containment_of_identical_and_empty_texts(spark):
    pairs = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        (None, ""),
        ("", "word"),
        ("word", None),
    ]
    assert compute_containment(spark, pairs) == [1] * len(EDGE_CASE_TEXTS) + [1, 0, 0]


def test_handles_duplicate_rows_and_empty_input(spark):
    rows = collect_rows(
        with_fingerprints(documents(spark, ["same"] * 3, doc_id=[1, 1, None]))
    )
    assert len(rows) == 3 and len({row["fingerprint"] for row in rows}) == 1
    assert rows[0]["fingerprint"].endswith("0004")
    assert collect_rows(with_fingerprints(documents(spark, []))) == []
