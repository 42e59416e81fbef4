from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cohortlens.llm import jobs, mixing
from cohortlens.llm.columns import seeded_uniform
from cohortlens.llm.mixing import mix_sources, explode_copies
from tests.checks import collect_rows
from tests.llm.corpus import (
    documents,
    collect_sorted_by_id,
    uses_python_worker,
    read_column_by_id,
    with_conflicting_columns,
)


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def make_weight_table(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_each_source_is_within_half_a_document_of_target(spark, medium_dir):
    texts = read_column_by_id(medium_dir)
    mixed_df = jobs.source_mix(spark, medium_dir)
    rows = collect_rows(mixed_df)
    assert {row["doc_id"]: row["size"] for row in rows} == {
        i: len(text.encode().split()) for i, text in texts.items()
    }
    rows_by_source = group_by_source(rows)
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(rows_by_source))}
    words_per_weight = sum(row["size"] for row in rows) / sum(weights.values())
    for source, source_rows in rows_by_source.items():
        sizes, target = [
            row["size"] for row in source_rows
        ], words_per_weight * weights[source]
        assert all(
            (row["source_size"], row["target"]) == (sum(sizes), pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(sizes) / 2
        assert {row["copies"] - int(target / sum(sizes)) for row in source_rows} <= {
            0,
            1,
        }
    assert not uses_python_worker(mixed_df)


def test_sample_is_prefix_of_pareto_sampling_order(spark, many_partitions):
    sizes = np.random.default_rng(0).pareto(1.2, 3000).astype(int) + 1
    docs = documents(
        spark, ["w " * size for size in sizes], source=["hot", "hot", "cold"] * 1000
    )
    mixed_df = mix_sources(
        docs, make_weight_table(spark, {"hot": 1, "cold": 1}), budget_share=0.9, seed=4
    )
    for rows in group_by_source(
        collect_rows(
            mixed_df.withColumn("draw", seeded_uniform("doc_id", "text", seed=4))
        )
    ).values():
        size, p, u, copies = np.array(
            [(r["size"], r["inclusion"], r["draw"], r["copies"]) for r in rows]
        ).T
        full_copies, quota = divmod(rows[0]["target"], rows[0]["source_size"])
        assert p @ size == pytest.approx(quota)
        assert (p == 1).any() and np.ptp(np.log(p / size)[p < 1]) < 0.1

        order = np.argsort(u / (1 - u) * (1 - p) / p)
        n_sampled = np.abs(np.cumsum([0, *size[order]]) - quota).argmin()
        assert (copies[order] == full_copies + (np.arange(len(rows)) < n_sampled)).all()


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # "c" is capped at 3 of the 120 words, and redistributing its excess pushes "b" over its cap of 45.
    sizes = {"a": 74, "b": 15, "c": 1, None: 30}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = documents(spark, ["word"] * len(sources), source=sources)
    rows_by_source = group_by_source(
        collect_rows(mix_sources(docs, jobs.assign_source_weights(docs, (1, 2, 3))))
    )
    expected = {"a": 36, "b": 45, "c": 3, None: 36}
    assert {
        source: rows[0]["target"] for source, rows in rows_by_source.items()
    } == expected
    assert {
        source: sum(row["copies"] for row in rows)
        for source, rows in rows_by_source.items()
    } == expected


def test_edge_case_copy_counts_are_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    texts = [
        None,
        "",
        " \x0b\n",
        "a\u00a0b c",
        "a b",
        "a b",
        "x " * 100_000,
        "left out",
        None,
    ]
    sources = ["", "", "", "", None, None, "long", "unweighted", "blank"]
    docs = documents(
        spark, texts, doc_id=[None, 1, 2, 3, 4, 4, 6, 7, 8], source=sources
    )
    docs = with_conflicting_columns(docs, "size", "copies", "unit", "plan")
    weights = make_weight_table(spark, {"": 1, None: 1, "long": 1})
    preference = when(col("doc_id") == 6, -1)
    rows = collect_sorted_by_id(mix_sources(docs, weights, preference=preference))
    assert [row["size"] for row in rows] == [0, 0, 0, 2, 2, 2, 100_000, 2, 0]
    assert [row["copies"] for row in rows] == [0, 0, 0, 3, 3, 3, 1, 0, 0]

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    shuffle_join_df = mix_sources(docs.repartition(5), weights, preference=preference)
    assert collect_sorted_by_id(shuffle_join_df) == rows
    assert [
        row["doc_id"] for row in collect_sorted_by_id(explode_copies(shuffle_join_df))
    ] == [3] * 3 + [4] * 6 + [6]


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [], source=[])
    assert (
        collect_rows(
            mix_sources(empty_df, jobs.assign_source_weights(empty_df, (1, 2)))
        )
        == []
    )
