"""Bounded, deterministic sampling of labelled texts for training the text classifiers."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    xxhash64,
)

from cohortlens.functions.sql import literal_list, lookup
from cohortlens.llm.columns import seeded_uniform
from cohortlens.llm.staging import staging_area


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``max_examples`` texts and ``max_bytes`` in total.

    A text that exceeds the remaining budget is skipped, not truncated. More than ``max_labels`` distinct labels
    raises an error, as it suggests the wrong column was used.
    """

    max_examples: int = 4000
    max_bytes: int = 64 * 2**20
    max_labels: int = 1000
    seed: int = 0


@dataclass(frozen=True)
class LabelExamples:
    """The distinct sampled texts for a label, in random order, and the total number of rows with that label."""

    texts: list[bytes]
    n_rows: int


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def _limit_to_budget(sampled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Greedily select the texts that fit within ``limits``, in ``position`` order."""
    sizes = (
        sampled.select("position", "key", length("text"))
        .orderBy("position", "key")
        .take(limits.max_examples)
    )
    keys, remaining_bytes = [], limits.max_bytes
    for _, key, n_bytes in sizes:
        if n_bytes <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= n_bytes
    return sampled.filter(f"key IN ({literal_list(keys or [None])})")


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> dict[Any, LabelExamples]:
    """Draw a roughly class-balanced sample of non-empty texts, given (``doc_id``, ``label``) rows in ``labels``.

    Sampling uses only the ids, so only the selected texts are shuffled. Null ids and labels are skipped.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(labels.groupBy("label").count().take(limits.max_labels + 1))
    if len(label_counts) > limits.max_labels:
        raise ValueError(
            f"There are more than {limits.max_labels} labels; if that is right, raise max_labels."
        )
    if not label_counts:
        return {}

    # A row's expected position in a random ordering of the rows with its label.
    position = seeded_uniform("doc_id", seed=limits.seed) * expr(
        lookup("label", label_counts)
    )
    candidates = labels.withColumn("position", position).filter(
        col("position") <= 2 * limits.max_examples
    )
    sampled_ids = (
        candidates.distinct()
        .orderBy("position", "doc_id", "label")
        .limit(limits.max_examples)
    )

    texts = docs.select("doc_id", col("text").cast("binary").alias("text")).filter(
        "length(text) > 0"
    )
    sampled = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("label", "text")
        .agg(F.min("position").alias("position"))
    )
    by_label: dict[Any, LabelExamples] = {}
    with staging_area(docs.sparkSession) as stage:
        examples = _limit_to_budget(
            stage(sampled.withColumn("key", xxhash64("label", "text"))), limits
        )
        with_sort_key = examples.select(
            "label", seeded_uniform("text", seed=limits.seed), "text"
        )
        for label, _, text in sorted(with_sort_key.collect()):
            by_label.setdefault(
                label, LabelExamples([], label_counts[label])
            ).texts.append(bytes(text))
    return by_label
