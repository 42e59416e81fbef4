"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.arrays import sigmoid
from cohortlens.llm.batches import TextKernel, map_texts
from cohortlens.llm.examples import LabelExamples, SampleLimits, sample_examples

COMPRESSION_LEVEL = 3

# Compress in chunks of at most this size; in a long text, the text's own history would outweigh the dictionary.
_CHUNK_BYTES = 1024

# Fraction of the score that strictly increases with the margin, so that scores preserve the ranking by margin.
_TIE_BREAK_SLOPE = 0.01

_OUTPUTS = pa.schema({"margin": pa.float64(), "score": pa.float64()})


@dataclass(frozen=True)
class QualityModel:
    """Pairs of (bad, good) zstandard dictionaries, and the calibration curve mapping their mean margin to log-odds."""

    dictionaries: tuple[tuple[bytes, bytes], ...]
    curve_margins: tuple[float, ...]
    curve_log_odds: tuple[float, ...]


def _split_chunks(text: bytes) -> list[bytes]:
    """Split the text into the fewest evenly sized chunks of at most ``_CHUNK_BYTES``."""
    n_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw texts if there is too little training data."""
    samples = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        trained = zstandard.train_dictionary(
            size, samples, k=200, d=6, f=18, level=COMPRESSION_LEVEL, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"\n".join(texts).rjust(8)
    return trained.as_bytes()


def _make_margin_function(
    dictionaries: Sequence[tuple[bytes, bytes]],
) -> Callable[[Sequence[bytes]], np.ndarray]:
    """Build a function that computes margins: the mean bytes saved by good over bad dictionaries, per input byte."""

    def make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        ).compress

    compressor_pairs = [
        (make_compressor(bad), make_compressor(good)) for bad, good in dictionaries
    ]

    def compute_margins(texts: Sequence[bytes]) -> np.ndarray:
        bytes_saved = np.zeros(len(texts))
        chunked_texts = [_split_chunks(text) for text in texts]
        for compress_bad, compress_good in compressor_pairs:
            bytes_saved += [
                sum(len(compress_bad(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
            bytes_saved -= [
                sum(len(compress_good(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
        return bytes_saved / np.maximum(
            [len(text) * len(compressor_pairs) for text in texts], 1
        )

    return compute_margins


def fit_isotonic_curve(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit a weighted isotonic regression by pooling adjacent violators, and return its knots and their values."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    totals = [
        np.bincount(inverse, weights * targets),
        np.bincount(inverse, weights),
        np.ones(len(unique_margins)),
    ]
    pools: list[np.ndarray] = []
    for pool in np.column_stack(totals):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1] - 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    target_sums, weight_sums, pool_sizes = np.array(pools).T
    ends = np.cumsum(pool_sizes)
    knot_indices = np.union1d(ends - pool_sizes, ends - 1).astype(int)
    return (
        unique_margins[knot_indices].tolist(),
        np.repeat(target_sums / weight_sums, pool_sizes.astype(int))[
            knot_indices
        ].tolist(),
    )


def fit_from_examples(
    bad: LabelExamples, good: LabelExamples, n_folds: int, dictionary_bytes: int
) -> QualityModel:
    """Train one dictionary pair per cross-validation fold, and calibrate on the out-of-fold margins."""
    n_folds = min(n_folds, len(bad.texts), len(good.texts))
    if n_folds < 2:
        return QualityModel(
            (), (0.0,), (math.log((good.n_rows + 1) / (bad.n_rows + 1)),)
        )

    dictionaries = []
    margins = []
    targets = []
    weights = []
    for fold in range(n_folds):
        train_sets = (
            [text for i, text in enumerate(examples.texts) if i % n_folds != fold]
            for examples in (bad, good)
        )
        dictionaries.append(
            tuple(_build_dictionary(texts, dictionary_bytes) for texts in train_sets)
        )
        compute_margins = _make_margin_function(dictionaries[-1:])
        # Platt's smoothed targets: a finite sample never justifies a probability of 0 or 1.
        for examples, target in (
            (bad, 1 / (len(bad.texts) + 2)),
            (good, 1 - 1 / (len(good.texts) + 2)),
        ):
            held_out = examples.texts[fold::n_folds]
            margins += compute_margins(held_out).tolist()
            targets += [target] * len(held_out)
            weights += [examples.n_rows / len(examples.texts)] * len(held_out)

    knots, probabilities = fit_isotonic_curve(
        np.array(margins), np.array(targets), np.array(weights)
    )
    scores = (1 - _TIE_BREAK_SLOPE) * np.pad(probabilities, 1, "edge") + np.linspace(
        0, _TIE_BREAK_SLOPE, len(probabilities) + 2
    )
    log_odds = np.log(scores / (1 - scores))
    return QualityModel(
        tuple(dictionaries),
        (knots[0] - 1, *knots, knots[-1] + 1),
        tuple(log_odds.tolist()),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    bounds: SampleLimits = SampleLimits(),
    n_folds: int = 4,
    dictionary_bytes: int = 65_536,
) -> QualityModel:
    """Fit a model on a sample, limited by ``bounds``, of the documents whose ``quality`` in ``labels`` is 1 or 0.

    Null and other labels are ignored. If either class has fewer than two distinct texts,
    the model scores every text with the smoothed fraction of good labels.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    examples = sample_examples(
        docs, valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), bounds
    )
    bad, good = (examples.get(label, LabelExamples([], 0)) for label in (0, 1))
    return fit_from_examples(bad, good, n_folds, dictionary_bytes)


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "text"
) -> DataFrame:
    """Add each full text's compression ``margin`` and its ``score``, the probability that it is good.

    Null texts are treated as empty, and empty texts have margin 0. Identical texts get identical scores, and
    empty input produces an empty result. No shuffle is required.
    """

    def make_kernel() -> TextKernel:
        compute_margins = _make_margin_function(model.dictionaries)

        def score_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            margins = compute_margins(texts)
            return margins, sigmoid(
                np.interp(margins, model.curve_margins, model.curve_log_odds)
            )

        return score_batch

    return map_texts(docs, column, _OUTPUTS, make_kernel)
