"""Collocation mining using Rabin-Karp fingerprints of all n-grams.

1. Texts are partitioned into blocks of bounded size. Each block counts its n-grams as (fingerprint, count, pointer).
2. The partial counts are shuffled by fingerprint as packed arrays and summed. A collision can only raise a total,
   so every frequent phrase has a frequent fingerprint.
3. The pointers of frequent fingerprints are shuffled back to their blocks and resolved to phrases. Re-aggregating
   by phrase separates collisions, so all counts are exact without materialising the text of rare phrases.

A phrase produces one entry per block however often it occurs there, so no word or passage becomes a hot key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from cohortlens.llm.batches import pack_arrays, unpack_arrays, to_utf8_bytes
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.ngram_fingerprints import WordBlock, argsort_fingerprints
from cohortlens.llm.staging import Stage, staging_area, materialise
from cohortlens.operators.frames import with_columns, aggregate_by

UNKNOWN_LANGUAGE = "und"

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for candidate phrases: 2 to ``max_words`` words and at least ``min_count`` occurrences in a language.

    A candidate is dropped if a longer candidate containing it accounts for ``subsumed_percent`` of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("max_words must be at least 2 and min_count at least 1.")


@dataclass(frozen=True)
class BlockConfig:
    """Partitioning settings. They never affect the result.

    A task holds about ``block_bytes`` of text at a time, or the n-gram counts for that much text. The high bits of a
    fingerprint select its bucket, and only the low ``kept_bits`` are shuffled. Each round of the top-k ranking keeps
    one phrase in ``fan_in``. With more blocks than ``max_tasks``, each task processes several sequentially, which
    keeps the number of shuffle partitions within what a cluster can track.
    """

    block_bytes: int = 8 * 2**20
    kept_bits: int = 32
    fan_in: int = 8
    max_tasks: int = 100_000

    def __post_init__(self) -> None:
        if (
            min(self.block_bytes, self.max_tasks) < 1
            or not 0 <= self.kept_bits <= 32
            or self.fan_in < 2
        ):
            raise ValueError(
                "block_bytes and max_tasks must be positive, kept_bits 0 to 32 and fan_in at least 2."
            )

    def grouped(self, df: DataFrame, key: str, n_groups: int) -> GroupedData:
        """Group by an integer key, spreading the groups evenly across tasks. Hash partitioning would be uneven."""
        return df.repartitionById(min(n_groups, self.max_tasks), key).groupBy(key)


def _assign_blocks(docs: DataFrame, config: BlockConfig) -> tuple[DataFrame, int]:
    """Return the non-empty texts with their ``block``, and the block count. Duplicates are merged into ``copies``."""
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        xxhash64("doc_id", "text"), language, to_utf8_bytes("text")
    ).toDF("key", "lang", "text")
    texts = texts.filter("length(text) > 0")
    sizes = aggregate_by(
        texts, ["key", "lang"], copies="count(*)", n_bytes="max(length(text))"
    )
    n_bytes, max_copies = aggregate_by(
        sizes, n_bytes="coalesce(sum(n_bytes), 1)", copies="max(copies)"
    ).first()
    # Skip the deduplication shuffle unless the corpus has duplicate rows.
    texts = (
        with_columns(texts, copies="1L")
        if max_copies == 1
        else aggregate_by(texts, texts.columns, copies="count(*)")
    )
    n_blocks = max(
        math.ceil(n_bytes / config.block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return with_columns(texts, block=f"int(pmod(key, {n_blocks}))"), n_blocks


def _sort_block(texts: pa.Table) -> pa.Table:
    """Sort a block deterministically, so that pointers stay valid whenever and wherever it is rebuilt."""
    return texts.sort_by([(name, "ascending") for name in ("key", "lang", "text")])


def _pack_by_key(key: str, key_values: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per distinct value in ``key_values``, with its entries from each column packed into bytes."""
    order = np.argsort(
        key_values.astype(np.min_scalar_type(key_values.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(key_values)
    distinct_keys = np.flatnonzero(sizes)
    lengths = sizes[sizes > 0]
    packed = {
        name: pack_arrays(column[order], lengths) for name, column in columns.items()
    }
    return pa.table({key: distinct_keys.astype(np.int32), **packed})


def _find_frequent_pointers(
    texts: DataFrame, n_blocks: int, rules: PhraseRules, config: BlockConfig
) -> DataFrame:
    """Return the packed ``pointers`` and ``counts`` of the n-grams with a frequent fingerprint, by ``block``."""

    def count_ngrams(table: pa.Table) -> pa.Table:
        fingerprints, pointers, counts = WordBlock(
            _sort_block(table), rules.max_words
        ).tally()
        buckets = ((fingerprints >> 32) * n_blocks >> 32).astype(np.uint32)
        low_bits = fingerprints.astype(np.uint32) & (2**config.kept_bits - 1)
        packed = _pack_by_key(
            "bucket", buckets, fingerprints=low_bits, pointers=pointers, counts=counts
        )
        return packed.append_column("block", pa.repeat(table["block"][0], len(packed)))

    def filter_frequent(packed: pa.Table) -> pa.Table:
        fingerprints, lengths = unpack_arrays(packed["fingerprints"], np.uint32)
        (pointers, _), (counts, _) = unpack_arrays(
            packed["pointers"], np.uint32
        ), unpack_arrays(packed["counts"], np.int64)
        order = argsort_fingerprints(fingerprints.astype(np.uint64) << 32)
        is_frequent = np.empty(len(counts), bool)
        group_ids = np.cumsum(np.diff(fingerprints[order], prepend=0) != 0)
        is_frequent[order] = (np.bincount(group_ids, counts[order]) >= rules.min_count)[
            group_ids
        ]
        blocks = np.repeat(packed["block"].to_numpy(), lengths)[is_frequent]
        return _pack_by_key(
            "block", blocks, pointers=pointers[is_frequent], counts=counts[is_frequent]
        )

    entry_schema = "pointers binary, counts binary"
    partial_counts = config.grouped(texts, "block", n_blocks).applyInArrow(
        count_ngrams, f"bucket int, fingerprints binary, {entry_schema}, block int"
    )
    return config.grouped(partial_counts, "bucket", n_blocks).applyInArrow(
        filter_frequent, f"block int, {entry_schema}"
    )


def _count_phrases(
    docs: DataFrame, rules: PhraseRules, config: BlockConfig, stage: Stage
) -> DataFrame:
    """Count frequent words and phrases as ``lang``, ``phrase``, ``count``. The empty phrase holds the word total."""

    def resolve_phrases(table: pa.Table, packed: pa.Table) -> pa.Table:
        table = _sort_block(table)
        block = WordBlock(table, rules.max_words)
        languages, phrases = block.phrases_at(
            unpack_arrays(packed["pointers"], np.uint32)[0]
        )
        frequent = {
            "lang": languages,
            "phrase": phrases,
            "count": unpack_arrays(packed["counts"], np.int64)[0],
        }
        sizes = pa.table(
            {
                "lang": table["lang"],
                "n_words": block.words_per_row * table["copies"].to_numpy(),
            }
        )
        sizes = sizes.group_by("lang", use_threads=False).aggregate(
            [("n_words", "sum")]
        )
        totals = {
            "lang": sizes["lang"],
            "phrase": pa.repeat(b"", len(sizes)),
            "count": sizes["n_words_sum"],
        }
        return pa.concat_tables([pa.table(frequent), pa.table(totals)])

    texts, n_blocks = _assign_blocks(docs, config)
    pointers = stage(_find_frequent_pointers(texts, n_blocks, rules, config))
    blocks = config.grouped(texts, "block", n_blocks).cogroup(
        config.grouped(pointers, "block", n_blocks)
    )
    block_counts = blocks.applyInArrow(
        resolve_phrases, "lang string, phrase binary, count long"
    )
    # Repartition first: phrases are unique within a block, so map-side aggregation would not reduce anything.
    by_phrase = with_columns(block_counts, phrase="string(phrase)").repartition(
        "lang", "phrase"
    )
    phrase_counts = aggregate_by(by_phrase, ["lang", "phrase"], count="sum(count)")
    return phrase_counts.filter(f"count >= {rules.min_count} OR phrase = ''")


def find_frequent_phrases(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Find the words and phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and the exact ``count``. Input rows are handled as in :func:`mine_collocations`.
    """
    with staging_area(docs.sparkSession) as stage:
        return materialise(
            _count_phrases(docs, rules, config, stage).filter("phrase != ''")
        )


def _subphrase(start: int | str, n_words: int | str) -> str:
    return f"array_join(slice(words, {start} + 1, {n_words}), ' ')"


def _drop_subsumed(counts: DataFrame, rules: PhraseRules) -> DataFrame:
    """Return the candidates that are not subsumed by a longer candidate, with their ``words``."""
    candidates = with_columns(
        counts.filter("contains(phrase, ' ')"), words="split(phrase, ' ')"
    )
    subphrase_exprs = [
        f"IF(size(words) > {max(n_words, start + n_words - 1)}, {_subphrase(start, n_words)}, NULL)"
        for n_words in range(2, rules.max_words)
        for start in range(rules.max_words - n_words + 1)
    ]
    if not subphrase_exprs:
        return candidates
    subphrases = candidates.selectExpr(
        "lang",
        f"explode(array_compact(array({', '.join(subphrase_exprs)}))) AS phrase",
        "count",
    )
    longer_counts = aggregate_by(subphrases, ["lang", "phrase"], longer="max(count)")
    is_subsumed = f"100 * longer >= {rules.subsumed_percent} * count"
    return (
        candidates.join(longer_counts, ["lang", "phrase"], "left")
        .filter(f"({is_subsumed}) IS NOT TRUE")
        .drop("longer")
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's count ``a`` with the ``l``, ``r`` and ``score`` of its lowest-scoring split."""
    sides = f"""array(named_struct('cut', cut, 'is_left', true, 'part', {_subphrase(0, "cut")}),
                      named_struct('cut', cut, 'is_left', false, 'part', {_subphrase("cut", "size(words)")}))"""
    parts = candidates.selectExpr(
        "lang",
        "phrase",
        "count AS a",
        f"inline(flatten(transform(sequence(1, size(words) - 1), cut -> {sides})))",
    )
    # Salt the join: common words appear in many candidates, which skews the join key.
    part_counts = salted_join(
        with_columns(parts, part="struct(lang, part AS phrase)"),
        counts.selectExpr("struct(lang, phrase) AS part", "count"),
        "part",
        salt="phrase",
    )
    phrase_keys = ["lang", "phrase", "a"]
    splits = aggregate_by(
        part_counts.repartition(*phrase_keys),
        [*phrase_keys, "cut"],
        l="max(IF(is_left, count, 0))",
        r="max(IF(is_left, 0, count))",
    )
    a, left, right = (f"CAST({name} AS DECIMAL(16, 0))" for name in "alr")
    scored = with_columns(
        splits, score=f"({MAX_SCORE} * {a} * {a}) div ({left} * {right})"
    )
    weakest = aggregate_by(scored, phrase_keys, weakest="min(struct(score, cut, l, r))")
    return weakest.select(*phrase_keys, "weakest.l", "weakest.r", "weakest.score")


def plan_top_k_buckets(n_candidates: int, top: int, fan_in: int) -> list[int]:
    """Return the bucket count for each top-k round, so that no bucket exceeds about ``fan_in * top`` rows."""
    bucket_counts = [max(math.ceil(n_candidates / (fan_in * max(top, 1))), 1)]
    while bucket_counts[-1] > 1:
        bucket_counts.append(math.ceil(bucket_counts[-1] / fan_in))
    return bucket_counts


def _top_k_per_language(
    scored: DataFrame, bucket_counts: Sequence[int], top: int
) -> DataFrame:
    """Return each language's ``top`` phrases with their ``rank``.

    An overall top phrase is also a top phrase of its bucket, so no task has to rank a whole language.
    """
    for n_buckets in bucket_counts:
        window_spec = f"PARTITION BY lang, pmod(xxhash64(phrase), {n_buckets}) ORDER BY score DESC, a DESC, phrase"
        scored = with_columns(scored, rank=f"row_number() OVER ({window_spec})").filter(
            f"rank <= {top}"
        )
    return scored


def mine_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    top: int = 2000,
    config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the ``top`` collocations of each ``lang``.

    The other columns are ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``a`` is the phrase
    count, including overlapping occurrences, and ``n`` is the language's word count. A split into parts that occur
    ``l`` and ``r`` times scores exactly ``floor(1000000 * a * a / (l * r))``. The lowest-scoring split is used, with
    ties going to the first. Phrases are ranked by score, then by ``a``, then by their UTF-8 bytes.

    A null language becomes ``und``. Null and empty texts have no words, and long texts are never truncated. Every
    row is counted, including duplicates and rows without an id. Other input columns are ignored. Languages without
    candidates are omitted, so empty input gives an empty result.
    """
    with staging_area(docs.sparkSession) as stage:
        counts = stage(_count_phrases(docs, rules, config, stage))
        candidates = stage(_drop_subsumed(counts, rules))
        bucket_counts = plan_top_k_buckets(candidates.count(), top, config.fan_in)
        totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
        top_phrases = _top_k_per_language(
            _score_candidates(candidates, counts), bucket_counts, top
        ).join(totals, "lang")
        return materialise(
            top_phrases.selectExpr(
                "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
            )
        )
