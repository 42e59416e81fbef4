"""Count tokens using a cache keyed by content hash, so the same content is not re-encoded for the same tokenizer.

The cache is an append-only Parquet table of (``tokenizer``, ``content``, ``n_tokens``). The first two columns are
digests, and ``tokenizer`` is the partition column. Concurrent runs may write duplicate counts, which is harmless.
"""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib import metadata
from itertools import chain, repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from cohortlens.llm.batches import TextKernel, map_texts
from cohortlens.llm.columns import text_or_empty
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.sources.filesystem import FileSystem

# Sample text with every kind of ASCII whitespace between and around different kinds of words.
_WHITESPACE_PROBE = (
    " Two  words,\tit's\n12 345 .\r\n\nÉtat ! ?\x0b a\x0cb   中 文 \u0301 "
)

# Each Python worker clears its word cache once it exceeds this size.
_MAX_CACHE_BYTES = 160 * 2**20
_BYTES_PER_ENTRY = 90

_WORDS_PER_TEXT = 128
_SEPARATOR = "^"

Encoder = Callable[[list[str]], list[list[int]]]


class _WordCountCache:
    """In-memory cache of per-word token counts for a whitespace-insensitive tokenizer."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._separator_ids = encode([_SEPARATOR])[0]
        self._known: dict[str, int] = {}
        self._n_bytes = 0

    def _count_each(self, words: list[str]) -> np.ndarray:
        """Return the token count of each word.

        Encoding the words as one delimited text is much cheaper. Falls back to encoding them separately
        if the separator is not a single token or a word also produces that token.
        """
        if len(self._separator_ids) == 1:
            (ids,) = self._encode([f" {_SEPARATOR} ".join([*words, ""])])
            separator_positions = np.flatnonzero(
                np.array(ids) == self._separator_ids[0]
            )
            if len(separator_positions) == len(words):
                return np.diff(separator_positions, prepend=-1) - 1
        return np.array([len(ids) for ids in self._encode(words)])

    def count_texts(self, texts: list[str]) -> np.ndarray:
        if self._n_bytes > _MAX_CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        word_lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64)
        misses = np.flatnonzero(counts < 0)
        for start in range(0, len(misses), _WORDS_PER_TEXT):
            batch = misses[start : start + _WORDS_PER_TEXT]
            counts[batch] = self._count_each(words[batch].tolist())
        self._known.update(zip(words[misses], counts[misses].tolist(), strict=True))
        self._n_bytes += sum(map(len, words[misses])) + _BYTES_PER_ENTRY * len(misses)

        cumulative_counts = np.append(
            0, counts[dict_encoded.indices.to_numpy()].cumsum()
        )
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()])


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a tokenizer file on the driver. Its contents are shipped to executors with their tasks."""
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        return cls(libraries[Path(path).suffix], Path(path).read_bytes())

    def _parsed_json(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self, specials_as_text: bool = False) -> Encoder:
        """Return a function that encodes whole texts without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        tokenizer = self._parsed_json()
        tokenizer.encode_special_tokens = specials_as_text
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @cached_property
    def ignores_spacing(self) -> bool:
        """Whether whitespace only separates words, so that a text can be tokenized word by word."""
        if self.library != "tokenizers":
            return False
        added_tokens = [
            token.content
            for token in self._parsed_json().get_added_tokens_decoder().values()
        ]
        probe = _WHITESPACE_PROBE + " ".join(added_tokens)
        probe_ids, *ids_per_word = self.encoder()([probe, *probe.split()])
        return probe_ids == list(chain.from_iterable(ids_per_word))

    @cached_property
    def version(self) -> str:
        """A digest of everything other than the text that affects a token count."""
        header = (
            f"{self.library} {metadata.version(self.library)} {self.ignores_spacing}\n"
        )
        return hashlib.sha256(header.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise whitespace if it cannot affect the token count, which improves the cache hit rate."""
        return (
            trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))
            if self.ignores_spacing
            else text
        )

    def counter(self) -> TextKernel:
        """Return a kernel that counts tokens in normalised texts, caching per-word counts if ``ignores_spacing``."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = self.encoder()

        def count_uncached(texts: list[str]) -> list[int]:
            return [len(encode([text])[0]) for text in texts]

        count = (
            _WordCountCache(encode).count_texts
            if self.ignores_spacing
            else count_uncached
        )
        return lambda texts: [count([text.decode(errors="replace") for text in texts])]


class CountCache:
    """The partition of the token count cache for one tokenizer version."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._path = f"{folder}/tokenizer={tokenizer.version}"

    def counts(self) -> DataFrame:
        """Return the cached ``content`` and ``n_tokens``, deduplicated to one row per digest."""
        if not FileSystem(self._spark, self._path).exists(self._path):
            return self._spark.sql("SELECT X'' AS content, 0L AS n_tokens WHERE false")
        entries_df = self._spark.read.schema("content binary, n_tokens bigint").parquet(
            self._path
        )
        return entries_df.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, counts_df: DataFrame) -> None:
        counts_df.select("content", "n_tokens").write.mode("append").parquet(self._path)


def _with_token_counts(misses_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    # Each Python worker reuses its copy of a broadcast across tasks, which preserves the counter's word cache.
    worker_state = misses_df.sparkSession.sparkContext.broadcast([])

    def get_or_create_counter() -> TextKernel:
        if not worker_state.value:
            worker_state.value.append(tokenizer.counter())
        return worker_state.value[0]

    return map_texts(
        misses_df, "text", pa.schema({"n_tokens": pa.int64()}), get_or_create_counter
    )


def count_tokens(
    docs_df: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, appending new counts to ``cache_dir``.

    Null text is treated as empty, and texts are never truncated. Ids may be null or duplicated,
    and other columns are ignored. Text is shuffled only if there are cache misses, and is deduplicated
    first; when there are few misses, Spark broadcasts their digests and shuffles only their text.
    Empty input returns an empty DataFrame.
    """
    cache = CountCache(docs_df.sparkSession, cache_dir, tokenizer)
    texts_df = docs_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        tokenizer.normalised(text_or_empty()).alias("text"),
    )
    # Make the digest non-nullable, or Spark would recompute it just for the null check on the join key below.
    texts_df = texts_df.withColumn(
        "content", coalesce(unhex(sha2("text", 256)), lit(b""))
    )
    digests_df = materialise(texts_df.drop("text"))

    with staging_area(docs_df.sparkSession) as stage:
        misses_df = stage(
            digests_df.select("content")
            .distinct()
            .join(cache.counts(), "content", "left_anti")
        )
        if not misses_df.isEmpty():
            deduped_df = texts_df.groupBy("content").agg(first("text").alias("text"))
            cache.append(
                _with_token_counts(
                    deduped_df.join(misses_df, "content", "left_semi"), tokenizer
                )
            )
    return salted_join(digests_df, cache.counts(), "content", salt="doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )
