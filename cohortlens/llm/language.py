"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear
softmax. Averaging discards the amount of evidence, so a temperature that depends on the number of
subwords is calibrated on held-out examples. A text is rejected if its calibrated probability is
low, or if its share of known subwords (those seen in training) is far lower than in those examples.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.llm.batches import map_texts
from cohortlens.llm.examples import LabelExamples, SampleLimits, sample_examples

UNDETERMINED = "und"
LONGEST_SUBWORD = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARACTERS = 2**15
_CALIBRATION_SNIPPETS = 4000
_OUTPUTS = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class Training:
    """Model size and SGD hyperparameters. The learning rate decays linearly to zero.

    Each step trains on snippets with a length within ``snippet_characters``, sampled from anywhere in the full texts.
    """

    bucket_bits: int = 18
    dimensions: int = 16
    n_steps: int = 1500
    batch_size: int = 16
    learning_rate: float = 1.0
    snippet_characters: Sequence[int] = (6, 400)


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercase code points and start offsets. Each text is zero-padded and non-letters map to 0."""
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer(
        ("".join(padded) + " " * (LONGEST_SUBWORD - 1)).encode("utf-32-le"), "<u4"
    )
    alphabet = np.arange(codes.max() + 1, dtype=np.uint32)
    alphabet[~np.strings.isalpha(alphabet.view("U1"))] = 0
    return alphabet.take(codes), np.cumsum([0, *map(len, padded)])


def _subword_buckets(codes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket for each subword length (rows) and position (columns), or 0 where there is no subword.

    A subword may begin or end with a word boundary, but cannot span one.
    """
    n_positions = len(codes) - LONGEST_SUBWORD + 1
    shifted = [
        codes[offset : offset + n_positions] for offset in range(LONGEST_SUBWORD)
    ]
    is_subword = [shifted[0] > 0, (shifted[0] | shifted[1]) > 0, shifted[1] > 0]
    for inner in shifted[2:-1]:
        is_subword.append(is_subword[-1] & (inner > 0))
    hashes = np.ones(n_positions, np.uint32)
    buckets = []
    for code, mask in zip(shifted, is_subword, strict=True):
        hashes = (hashes + code) * _HASH_MULTIPLIER
        buckets.append((hashes >> (32 - bucket_bits)) * mask)
    return np.array(buckets, np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier. The last column of ``embeddings`` is 1 for buckets seen during training."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output_weights: np.ndarray
    log_priors: np.ndarray
    sharpness: float = 1.0
    evidence_exponent: float = 0.0
    min_familiar_share: float = 0.0

    def evidence(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, known subword count and total subword count."""
        codes, starts = _to_code_points(texts)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        n_subwords = np.zeros(len(texts))
        bucket_bits = len(self.embeddings).bit_length() - 1
        # Split each text by its own length only, so that its sums do not depend on other texts in the batch.
        splits = np.concatenate(
            [
                np.arange(a, b, _BLOCK_CHARACTERS)
                for a, b in zip(starts, starts[1:], strict=False)
            ]
        )
        ends = np.append(splits[1:], starts[-1])
        text_ids = np.searchsorted(starts, splits, "right") - 1
        for block in np.split(
            np.arange(len(splits)),
            np.flatnonzero(np.diff(splits // _BLOCK_CHARACTERS)) + 1,
        ):
            block_start = splits[block[0]]
            offsets = splits[block] - splits[block[0]]
            buckets = _subword_buckets(
                codes[block_start : ends[block[-1]] + LONGEST_SUBWORD - 1], bucket_bits
            )
            position_sums = sum(self.embeddings.take(row, axis=0) for row in buckets)
            np.add.at(sums, text_ids[block], np.add.reduceat(position_sums, offsets))
            np.add.at(
                n_subwords,
                text_ids[block],
                np.add.reduceat((buckets > 0).sum(axis=0), offsets),
            )
        n_known = sums[:, -1]
        means = sums[:, :-1] / np.maximum(n_known, 1)[:, None]
        return np.einsum("td,dl->tl", means, self.output_weights), n_known, n_subwords

    def probabilities(self, logits: np.ndarray, n_known: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * n_known**self.evidence_exponent)[:, None]
            + self.log_priors
        )

    def identify(
        self, texts: Sequence[str], min_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether the text is rejected."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        logits, n_known, n_subwords = self.evidence(texts)
        probabilities = self.probabilities(logits, n_known)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predicted = np.where(
            has_letter,
            np.array(self.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = probabilities.max(axis=1) * has_letter
        return (
            predicted,
            scores,
            ~has_letter
            | (scores < min_score)
            | (n_known <= self.min_familiar_share * n_subwords),
        )


def _sample_snippets(
    texts: Sequence[Sequence[str]],
    labels: np.ndarray,
    training: Training,
    rng: np.random.Generator,
) -> list[str]:
    """Sample a snippet of a random text for each label. Lengths are log-uniform, so short texts are covered too."""
    lengths = np.exp(
        rng.uniform(*np.log(training.snippet_characters), len(labels))
    ).astype(int)
    snippets = []
    for label, length, (text_draw, start_draw) in zip(
        labels, lengths, rng.random((len(labels), 2)), strict=True
    ):
        text = texts[label][int(text_draw * len(texts[label]))]
        start = int(start_draw * max(len(text) - length, 0))
        snippets.append(text[start : start + length])
    return snippets


def _train_sgd(
    texts: Sequence[Sequence[str]], training: Training, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy over uniformly sampled languages; return the embeddings and the output weights."""
    embeddings = np.zeros((2**training.bucket_bits, training.dimensions), np.float32)
    seen = np.zeros(len(embeddings), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, len(texts))
    ).astype(np.float32)
    rows = np.arange(training.batch_size)
    for learning_rate in np.linspace(
        training.learning_rate, 0, training.n_steps, endpoint=False, dtype=np.float32
    ):
        labels = rng.integers(len(texts), size=len(rows))
        codes, starts = _to_code_points(_sample_snippets(texts, labels, training, rng))
        buckets = _subword_buckets(codes, training.bucket_bits)
        row_ids = np.broadcast_to(np.repeat(rows, np.diff(starts)), buckets.shape)[
            buckets > 0
        ]
        active, columns = np.unique(buckets[buckets > 0], return_inverse=True)
        counts = np.bincount(
            row_ids * len(active) + columns, minlength=len(rows) * len(active)
        ).reshape(len(rows), -1)
        frequencies = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)

        means = frequencies @ embeddings[active]
        errors = _softmax(means @ weights)
        errors[rows, labels] -= 1
        embeddings[active] -= learning_rate * (frequencies.T @ (errors @ weights.T))
        weights -= learning_rate / len(rows) * (means.T @ errors)
        seen[active] = 1
    # Only the span of the output weights affects the logits. With few languages, projecting onto it saves dimensions.
    basis, reduced_weights = np.linalg.qr(weights)
    return np.column_stack([embeddings @ basis, seen]), reduced_weights


def _calibrate(
    model: LanguageModel,
    texts: Sequence[Sequence[str]],
    training: Training,
    rng: np.random.Generator,
) -> LanguageModel:
    """Return the model with its maximum-likelihood temperature and known-subword threshold fit on held-out snippets."""
    labels = rng.choice(
        len(texts), _CALIBRATION_SNIPPETS, p=_softmax(model.log_priors[None])[0]
    )
    logits, n_known, n_subwords = model.evidence(
        _sample_snippets(texts, labels, training, rng)
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(logits, n_known)[np.arange(len(labels)), labels]
            + 1e-6
        ).sum()

    grid = product(np.geomspace(0.01, 10, 31).tolist(), np.linspace(0, 1, 6).tolist())
    best = max(
        (replace(model, sharpness=a, evidence_exponent=b) for a, b in grid),
        key=log_likelihood,
    )
    known_shares = (n_known + 1) / (n_subwords + 1)
    return replace(
        best, min_familiar_share=float(np.quantile(known_shares, 0.01)) * 2 / 3
    )


def fit_from_examples(
    examples: Mapping[str, LabelExamples], training: Training, seed: int
) -> LanguageModel:
    """Train on 80% of each language's examples and calibrate on the rest, or on all if there are too few to split."""
    if not examples:
        return LanguageModel((), np.zeros((1, 1)), np.zeros((0, 0)), np.zeros(0))
    languages = tuple(sorted(examples))
    rng = np.random.default_rng(seed)
    texts = [
        [text.decode(errors="ignore") for text in examples[language].texts]
        for language in languages
    ]
    embeddings, weights = _train_sgd(
        [samples[len(samples) // 5 :] for samples in texts], training, rng
    )
    model = LanguageModel(
        languages,
        embeddings,
        weights,
        np.log([examples[name].n_rows for name in languages]),
    )
    return _calibrate(
        model,
        [samples[: len(samples) // 5] or samples for samples in texts],
        training,
        rng,
    )


def fit_language_model(
    docs: DataFrame,
    *,
    bounds: SampleLimits = SampleLimits(),
    training: Training = Training(),
) -> LanguageModel:
    """Fit a model on a sample, limited by ``bounds``, of the documents that have an id, a text and a ``lang``."""
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return fit_from_examples(
        sample_examples(docs, labels, bounds), training, bounds.seed
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    column: str = "text",
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability as ``score``, and a ``rejected`` flag.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as are all texts if
    the model had no training data. Any other text gets one of the model's languages even if it is rejected;
    ties go to the first in sort order. Identical texts get identical results, and empty input gives empty output.
    No shuffle is needed.
    """

    def predict_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return model.identify(
            [text.decode(errors="replace") for text in texts], min_score
        )

    return map_texts(docs, column, _OUTPUTS, lambda: predict_batch)
