import re
import zlib

import numpy as np
import pytest

from cohortlens.llm import jobs
from cohortlens.llm.examples import LabelExamples
from cohortlens.llm.language import (
    Training,
    fit_from_examples,
    fit_language_model,
    identify_language,
)
from tests.checks import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    collect_sorted_by_id,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 30
    texts = [prose(i, 100, language) for i, language in enumerate(languages)]
    docs = documents(
        spark,
        [*texts, None, "", "123", texts[0]],
        lang=[*languages, "north", "east", "south", None],
    )
    return fit_language_model(
        with_conflicting_columns(docs, "label", "position"),
        training=Training(n_steps=400),
    )


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, medium_dir
):
    labels = read_column_by_id(medium_dir, "lang")
    rows = collect_rows(jobs.document_languages(spark, medium_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 5 == 0 for i in labels
    }
    held_out_rows = [row for row in rows if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in held_out_rows]) < 0.02


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n", "12 + 3 😀", prose(900, 20, "east")]),
        "score",
        "rejected",
    )
    rows = collect_sorted_by_id(identify_language(docs, model))
    predictions = [
        (row["lang_pred"], round(row["score"], 2), row["rejected"]) for row in rows
    ]
    assert predictions == [("und", 0, True)] * 4 + [("east", 1, False)]


def test_unknown_script_is_rejected_but_still_gets_a_prediction(model):
    predictions, _, rejected = model.identify(
        ["αυτό είναι ένα άλλο αλφάβητο " * 50, "中文文本" * 50], min_score=0.65
    )
    assert set(predictions) <= set(SYLLABLES) and rejected.all()


def test_long_text_is_not_truncated_and_logits_ignore_batch_position(model):
    long_text = prose(1, 20_000, "north") + " " + prose(2, 200_000, "south")
    texts = ["sk", long_text, "x" * 100_000, "sk", long_text]
    logits, *_ = model.evidence(texts)
    assert model.identify(texts, min_score=0.65)[0][1] == "south"
    assert (logits[0] == logits[3]).all() and (logits[1] == logits[4]).all()


def test_scores_are_calibrated_under_label_noise(spark):
    # One label in five is deliberately flipped, so calibrated scores should be close to 0.8.
    true_labels = ["north", "south"] * 300
    noisy_labels = [
        true_labels[i - 1] if i % 5 == 0 else language
        for i, language in enumerate(true_labels)
    ]
    docs = documents(
        spark,
        [prose(i, 40, language) for i, language in enumerate(true_labels)],
        lang=noisy_labels,
    )
    noisy_model = fit_language_model(docs, training=Training(n_steps=400))
    predictions, scores, _ = noisy_model.identify(
        [prose(1000 + i, 20, language) for i, language in enumerate(true_labels)], 0.5
    )
    assert list(predictions) == true_labels
    assert scores.mean() == pytest.approx(0.8, abs=0.08)


def test_empty_training_set_rejects_every_text(spark):
    empty_df = documents(spark, [], lang=[])
    untrained_model = fit_language_model(empty_df)
    assert collect_rows(identify_language(empty_df, untrained_model)) == []
    [row] = collect_rows(
        identify_language(documents(spark, ["word"], doc_id=[None]), untrained_model)
    )
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def reference_buckets(text: str, bits: int = 18) -> list[int]:
    """Return the hash bucket of every character n-gram (n = 1 to 4) in each word, padded with boundary markers."""
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        code_points = [0, *map(ord, word), 0]
        for subword in (
            code_points[i : i + n]
            for n in range(1, 5)
            for i in range(len(code_points) - n + 1)
        ):
            hash_value = 1
            for code_point in subword:
                hash_value = (hash_value + code_point) * 0x9E3779B1 % 2**32
            buckets += [hash_value >> (32 - bits)] if any(subword) else []
    return buckets


def test_logits_match_reference_mean_of_subword_embeddings(model):
    texts = ["Vin, 12 hus_øy!", prose(5, 9000, "south") + " αυτό", "я да"]
    for text, logits, n_known, n_subwords in zip(
        texts, *model.evidence(texts), strict=True
    ):
        embeddings = model.embeddings[reference_buckets(text)].astype(float)
        known_embeddings = embeddings[embeddings[:, -1] == 1, :-1]
        assert (n_subwords, n_known) == (len(embeddings), len(known_embeddings))
        assert logits == pytest.approx(
            known_embeddings.mean(axis=0) @ model.output_weights, abs=1e-3
        )


def test_training_matches_sgd_with_numerical_gradients():
    texts, seed = ["vin", "la ñe"], 4
    training = Training(bucket_bits=18, dimensions=2, n_steps=6, batch_size=1)
    examples = {
        name: LabelExamples([text.encode()], 1)
        for name, text in zip("ab", texts, strict=True)
    }

    rng = np.random.default_rng(seed)
    used_buckets = sorted({*reference_buckets(" ".join(texts))})
    parameters = np.vstack(
        [rng.normal(0, 2**-0.5, (2, 2)), np.zeros((len(used_buckets), 2))]
    )

    def logits(weights, label):
        return (
            weights[
                [
                    2 + used_buckets.index(bucket)
                    for bucket in reference_buckets(texts[label])
                ]
            ].mean(axis=0)
            @ weights[:2]
        )

    def loss(weights, label):
        return np.logaddexp(*logits(weights, label)) - logits(weights, label)[label]

    for step in range(6):
        # Keep the RNG in sync: each step also samples a length, a text and an offset, irrelevant for texts this short.
        (label,), _ = rng.integers(2, size=1), rng.random(3)
        deltas = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
        gradients = [
            (loss(parameters + delta, label) - loss(parameters - delta, label)) / 2e-6
            for delta in deltas
        ]
        parameters = parameters - (1 - step / 6) * np.reshape(
            gradients, parameters.shape
        )
    actual, *_ = fit_from_examples(examples, training, seed).evidence(texts)
    assert (
        actual
        == pytest.approx(
            np.array([logits(parameters, 0), logits(parameters, 1)]), abs=1e-6
        )
        and actual.any()
    )


def test_training_includes_end_of_long_labelled_text(spark):
    texts = [
        prose(1, 150_000, "north") + " " + prose(2, 8000, "east"),
        prose(3, 100, "south"),
    ]
    fitted_model = fit_language_model(
        documents(spark, texts, lang=["mixed", "south"]), training=Training(n_steps=400)
    )
    predictions, _, rejected = fitted_model.identify(
        [prose(4, 30, "north"), prose(5, 30, "east")], min_score=0.65
    )
    assert list(predictions) == ["mixed", "mixed"] and not rejected.any()
