import math
from itertools import pairwise

import numpy as np
import pytest
import zstandard

from cohortlens.llm import jobs
from cohortlens.llm.examples import SampleLimits, sample_examples
from cohortlens.llm.quality import (
    COMPRESSION_LEVEL,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.checks import pairwise_auc, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)


def junk(seed: int, n_words: int) -> str:
    # Deliberately corrupt the prose to simulate low-quality text.
    return prose(seed, n_words).upper().replace(" ", "!!! $$ ")


def make_label_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(prose if i % 3 else junk)(i, 150) for i in range(90)] + [None, ""]
    )
    labels = [(i, int(i % 3 > 0)) for i in range(92)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs, "label", "quality", "position"),
        make_label_table(spark, labels),
    )


def test_held_out_scores_have_high_auc_and_are_calibrated(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "quality", "labels")
    rows = collect_rows(jobs.quality_scores(spark, medium_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        read_column_by_id(medium_dir)
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)

    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_labels, scores = np.array(
        [(labels[row["doc_id"]], row["score"]) for row in held_out_rows]
    ).T
    assert pairwise_auc(true_labels, scores) > 0.95
    assert np.mean((scores >= 0.3) == true_labels) > 0.93
    assert np.mean((scores - true_labels) ** 2) < 0.5 * true_labels.var()


def test_edge_case_texts_are_scored_and_duplicates_score_equally(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(500, 80), prose(500, 80), junk(501, 80)]
    rows = collect_sorted_by_id(
        score_quality(
            with_conflicting_columns(documents(spark, texts), "score", "margin"), model
        )
    )
    assert [row["text"] for row in rows] == texts
    assert all(0 <= row["score"] <= 1 and row["a.b c"] == "mine" for row in rows)
    assert rows[0]["margin"] == rows[1]["margin"] == 0
    assert rows[-3]["score"] == rows[-2]["score"] > 0.9 > 0.1 > rows[-1]["score"]


def test_long_text_is_not_truncated(spark, model):
    good_text = prose(7, 60_000)
    rows = collect_sorted_by_id(
        score_quality(
            documents(spark, [good_text, good_text + junk(8, 400_000)]), model
        )
    )
    assert rows[0]["margin"] > rows[1]["margin"]
    assert rows[0]["score"] > 0.9 > 0.1 > rows[1]["score"]


def test_score_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark):
    docs = documents(spark, [prose(i, 30) for i in range(3)])
    single_class_model = fit_quality_model(
        docs, make_label_table(spark, [(0, 1), (1, 1)])
    )
    assert {
        row["score"] for row in collect_rows(score_quality(docs, single_class_model))
    } == {0.75}

    empty_df = documents(spark, [])
    assert (
        collect_rows(
            score_quality(
                empty_df, fit_quality_model(empty_df, make_label_table(spark, []))
            )
        )
        == []
    )


def test_sample_respects_limits_and_retains_rare_labels(spark):
    docs = documents(spark, [prose(i, 40) for i in range(400)])
    labels = docs.selectExpr("doc_id", "IF(doc_id < 8, 'rare', 'common') AS label")
    sample = sample_examples(docs, labels, SampleLimits(max_examples=40))
    sizes = {
        label: (len(examples.texts), examples.n_rows)
        for label, examples in sample.items()
    }
    assert sizes == {"rare": (8, 8), "common": (32, 392)}

    byte_limited_sample = sample_examples(
        docs, labels, SampleLimits(max_examples=40, max_bytes=5000)
    )
    texts = [
        text for examples in byte_limited_sample.values() for text in examples.texts
    ]
    assert len(byte_limited_sample) == 2 and 4600 < sum(map(len, texts)) <= 5000
    assert set(texts) < {prose(i, 40).encode() for i in range(400)}
    with pytest.raises(ValueError, match="max_labels"):
        sample_examples(docs, labels, SampleLimits(max_labels=1))


def test_margins_and_scores_match_reference(spark, model):
    def compressed_size(text: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        )
        chunk_offsets = (
            np.linspace(0, len(text), math.ceil(len(text) / 1024) + 1)
            .round(6)
            .astype(int)
        )
        return sum(
            len(compressor.compress(text[start:end]))
            for start, end in pairwise(chunk_offsets)
        )

    texts = ["ø", prose(600, 30), junk(601, 900), prose(602, 700) + junk(603, 300)]
    for row in collect_rows(score_quality(documents(spark, texts), model)):
        text = row["text"].encode()
        bytes_saved = [
            compressed_size(text, bad) - compressed_size(text, good)
            for bad, good in model.dictionaries
        ]
        margin = sum(bytes_saved) / len(bytes_saved) / len(text)
        odds = math.exp(np.interp(margin, model.curve_margins, model.curve_log_odds))
        assert (row["margin"], row["score"]) == pytest.approx(
            (margin, odds / (1 + odds))
        )


def test_isotonic_curve_pools_adjacent_violators():
    margins, targets, weights = np.array(
        [[3, 1, 2, 4], [0, 0, 1, 1], [3, 1, 1, 1]], float
    )
    assert fit_isotonic_curve(margins, targets, weights) == (
        [1, 2, 3, 4],
        [0, 0.25, 0.25, 1],
    )
