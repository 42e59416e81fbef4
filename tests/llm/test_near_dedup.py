import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from cohortlens.llm import jobs, near_dedup
from cohortlens.llm.components import connected_components
from cohortlens.llm.jobs_sql import NEAR_DUPLICATES
from cohortlens.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from cohortlens.llm.set_sketch import estimate_jaccard, merge, sketch_sets
from cohortlens.llm.similar_pairs import SimilarityConfig
from cohortlens.llm.staging import staging_area
from tests.checks import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    documents,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
    words,
)


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = np.arange(n_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingles = [
        set(zip(*(text.split()[i:] for i in range(5)), strict=False)) for text in texts
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(len(shingles), edges)


def apply_random_edits(
    base_words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(base_words)), n_edits))
    return [
        f"new{rng.random()}" if i in positions else word
        for i, word in enumerate(base_words)
    ]


def test_groups_match_all_pairs_sql_reference(spark, medium_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, medium_dir), run_sql(medium_dir, NEAR_DUPLICATES)
    )


def test_dense_clusters_and_chains_near_threshold_match_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 8000)
    rng = random.Random(1)
    near_identical = [apply_random_edits(words(1, 150), 1, rng) for _ in range(200)]
    borderline = [
        apply_random_edits(words(2, 120), rng.choice([2, 2, 3]), rng)
        for _ in range(200)
    ]
    chain = [words(3, 900)[start : start + 100] for start in range(0, 800, 10)]
    shared_prefix = [
        words(4, 100) + words(100 + i, rng.randint(5, 60)) for i in range(100)
    ]
    texts = [
        " ".join(text)
        for text in near_identical + borderline + chain + shared_prefix + chain[:9]
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    assert [
        row["component_id"]
        for row in collect_sorted_by_id(
            find_near_duplicate_groups(documents(spark, texts))
        )
    ] == expected
    assert 50 < len(set(expected)) < 300


@pytest.mark.parametrize("own_words", [range(45, 46), range(8, 46)])
def test_tile_rows_scale_linearly_for_documents_sharing_a_passage(
    spark, monkeypatch, own_words
):
    """Each text is a shared 136-shingle passage plus unique words; two match if their unique words total at most 34."""
    tile_row_counts = []
    original_links_in = near_dedup._links_in

    def spy_links_in(tiles, *args):
        tile_row_counts[-1] += tiles.count()
        return original_links_in(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_in", spy_links_in)
    for n_documents in (1500, 6000):
        sizes = [own_words[i % len(own_words)] for i in range(n_documents)]
        texts = [
            " ".join([prose(1, 140), *(f"{i}x{j}" for j in range(size))])
            for i, size in enumerate(sizes)
        ]
        expected = [0 if size + sizes[0] <= 34 else i for i, size in enumerate(sizes)]
        tile_row_counts.append(0)
        groups = find_near_duplicate_groups(
            documents(spark, [*texts, texts[37] + " more"])
        )
        assert [row["component_id"] for row in collect_sorted_by_id(groups)] == [
            *expected,
            37,
        ]
    assert (
        tile_row_counts[1] < 5 * tile_row_counts[0]
        and tile_row_counts[1] < SimilarityConfig().n_bands * 6000
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    long_text = prose(5, 300_000)
    ten_shingle_words = [f"w{i}" for i in range(13)]
    cases = [
        (None, "a b", 1, None),
        (0, None, 0, 0),
        (1, " \t", 0, 1),
        (2, " \t", 0, 2),
        (3, "A\x0bb", 1, 3),
        (4, " a  B ", 1, 3),
        (4, " a  B ", 1, 3),
        (5, "É b", 1, 5),
        (6, "é b", 1, 6),
        (7, " ".join(ten_shingle_words), 10, 7),
        (8, " ".join(ten_shingle_words[:11]), 8, 7),
        (9, " ".join(ten_shingle_words[3:]), 7, 9),
        (10, "x x x x x x x", 1, 10),
        (11, long_text, pytest.approx(300_000, rel=0.01), 11),
        (12, prose(6, 20_000) + " " + long_text, pytest.approx(320_000, rel=0.01), 11),
        (
            13,
            long_text[:900_000] + prose(7, 200_000),
            pytest.approx(310_000, rel=0.1),
            13,
        ),
    ]
    docs = documents(
        spark, [case[1] for case in cases], doc_id=[case[0] for case in cases]
    )
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(
            with_conflicting_columns(docs, "kept", "text_hash"),
            SimilarityConfig(shingle_words=4),
        )
    )
    assert [tuple(row.values()) for row in rows] == [
        (i, size, group, i == group) for i, _, size, group in cases
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 100)
    docs = with_conflicting_columns(
        documents(spark, [text, text, text + " more", None], doc_id=[2, 2, 3, 4]),
        "kept",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row["doc_id"], row["kept"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(2, "mine"), (4, "mine")]
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(600), 600)
    edges = [
        *pairwise(nodes[:200]),
        *((max(nodes[200:500]), node) for node in nodes[200:500]),
        *pairwise(nodes[590:]),
    ]
    with staging_area(spark) as stage:
        component_by_node = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), stage
            ).collect()
        )
    assert [
        component_by_node.get(node, node) for node in range(600)
    ] == reference_connected_components(600, edges)


@pytest.mark.parametrize("size", [1, 10, 3000])
def test_merged_sketches_equal_sketch_of_union(size):
    a, b = np.random.default_rng(size).integers(2**64, size=(2, size), dtype=np.uint64)
    sketch_a, sketch_b, union_sketch, empty_sketch = sketch_sets(
        [a, b, np.union1d(a, b), a[:0]], 160
    )
    assert (merge(sketch_a, sketch_b) == union_sketch).all() and (
        merge(sketch_a, empty_sketch) == sketch_a
    ).all()


@pytest.mark.parametrize(
    ("shared", "own", "other"),
    [(8, 1, 1), (80, 0, 20), (800, 100, 100), (500, 250, 250)],
)
def test_jaccard_estimate_is_unbiased_and_threshold_statistic_is_calibrated(
    shared, own, other
):
    rng = np.random.default_rng(0)
    true_jaccard = shared / (shared + own + other)
    results = []
    for _ in range(150):
        elements = rng.integers(2**64, size=own + shared + other, dtype=np.uint64)
        a, b = sketch_sets([elements[: own + shared], elements[own:]], 160)
        estimate, statistic = estimate_jaccard(
            a, own + shared, b[None], np.array([shared + other]), 0.8
        )
        results.append((estimate[0], statistic[0], (a == b).mean()))
    estimates, statistics, match_rates = np.array(results).T
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.015)
        and match_rates.mean() > true_jaccard - 0.01
    )
    assert statistics.max() < 4 if true_jaccard == 0.8 else statistics.min() > 5
