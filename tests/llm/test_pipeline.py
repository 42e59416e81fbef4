from pathlib import Path

import pytest

import corpus_pipeline
from cohortlens.llm.staging import materialise
from tests.checks import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
)


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    languages = ["north", "south"] * 30
    clean_texts = [prose(i, 40, language) for i, language in enumerate(languages)]
    passage = prose(100, 60)
    injected_texts = {
        60: None,
        61: "12 345 !!",
        62: "αυτό είναι ένα άλλο αλφάβητο",
        63: f"{prose(101, 10)}\n{passage}",
        64: f"{prose(102, 10)}\n{passage}",
        65: f"{prose(101, 10)}\n{passage}",
        66: clean_texts[0] + " hus",
        67: prose(103, 50_000),
    }
    docs = documents(
        spark,
        [*clean_texts, *injected_texts.values(), clean_texts[1]],
        doc_id=[*range(68), 1],
        lang=[*languages, *[None] * 8, "south"],
        source=["a", "a", "b", None] * 17 + ["a"],
    )
    docs = with_conflicting_columns(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "score",
        "copies",
        "removed_lines",
    )

    outputs, current_df = [], docs
    for _, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = materialise(stage(spark, current_df, "unused"))
        outputs.append(collect_sorted_by_id(current_df))
    language_filtered, line_deduped, near_deduped, mixed, encoded = outputs

    def ids(rows) -> list[int]:
        return [row["doc_id"] for row in rows]

    assert ids(language_filtered) == [0, 1, *range(1, 60), 63, 64, 65, 66, 67]
    assert ids(line_deduped) == [0, 1, *range(1, 60), 63, 64, 66, 67]
    assert (line_deduped[-3]["text"], line_deduped[-3]["n_chars"]) == (
        prose(102, 10),
        len(prose(102, 10)),
    )
    assert ids(near_deduped) == [*range(60), 63, 64, 67]
    assert ids(mixed).count(0) == ids(mixed).count(2) == 3 and all(
        row in near_deduped for row in mixed
    )
    assert {row["score"] + row["copies"] + row["removed_lines"] for row in mixed} == {
        "mine" * 3
    }
    assert ids(encoded) == ids(mixed)
    assert all(
        row["round_trip_ok"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in encoded
    )


@pytest.mark.parametrize("n_documents", [0, 200])
def test_run_encodes_documents_from_input_directory(
    spark, small_dir, tmp_path, n_documents
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs.limit(n_documents).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert n_documents / 2 <= len(rows) <= 3 * n_documents
    assert all(row["round_trip_ok"] for row in rows)


@pytest.mark.parametrize(
    "name", ["line_dedup", "near_dedup", "source_mixing", "bpe_encoding"]
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), "twice", "twice"]
    ids = [None, *range(7), 7, 7]
    docs = documents(spark, texts, doc_id=ids, lang=[None] * 10, source=[None] * 10)
    docs = with_conflicting_columns(
        docs.selectExpr("*", "bigint(NULL) AS n_chars"),
        "kept",
        "size",
        "token_ids",
        "removed_lines",
    )
    rows = collect_sorted_by_id(
        dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    )
    input_rows = collect_sorted_by_id(docs)
    if name == "bpe_encoding":
        assert [row["doc_id"] for row in rows] == ids and all(
            row["round_trip_ok"] for row in rows
        )
        assert [row["n_tokens"] > 0 for row in rows] == list(map(bool, texts))
    elif name == "source_mixing":
        assert [row for row in rows if (row["text"] or "").strip()] == input_rows[
            3:
        ] and all(row in input_rows for row in rows)
    else:
        assert rows == (input_rows[:-1] if name == "near_dedup" else input_rows)


def test_run_retains_one_intermediate_output_at_a_time_and_cleans_up(
    spark, small_dir, tmp_path, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("cohortlens-*"))
    staging_dir_counts = []

    def copy_stage(spark, docs, sf_dir):
        staging_dir_counts.append(
            len(set(checkpoint_dir.glob("cohortlens-*")) - existing_dirs)
        )
        return materialise(docs) if len(staging_dir_counts) < 4 else docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 4)
    result = corpus_pipeline.run(spark, small_dir, str(tmp_path / "result"))
    assert (
        staging_dir_counts == [0, 1, 1, 1]
        and set(checkpoint_dir.glob("cohortlens-*")) == existing_dirs
    )
    assert result.count() == spark.read.parquet(str(tmp_path / "result")).count() > 0
