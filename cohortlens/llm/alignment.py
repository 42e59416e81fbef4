"""Token alignment between two tokenizers, for cross-tokenizer distillation and vocabulary transfer.

Texts are encoded once into a table of packed token ids. Token byte lengths come from the vocabularies, so
later passes align that table without rereading the texts, and only counts per id pair are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer

from cohortlens.arrays import to_list_array
from cohortlens.llm.batches import (
    get_bytes_and_offsets,
    map_texts,
    pack_arrays,
    slice_rows_by_bytes,
    segment_sums,
    unpack_arrays,
)
from cohortlens.llm.galloping import Alignment
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.spelling import TokenBatch, CachingEncoder, load_token_bytes
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.llm.token_counts import TokenizerFile
from cohortlens.operators.frames import with_columns, aggregate_by

# Broadcast the counts for up to this many id pairs (17 bytes each). Above that, join them to the links instead.
MAX_BROADCAST_PAIRS = 4_000_000

# An id pair is packed into one 64-bit integer, with A's id in the high bits.
_ID_BITS = 32

_TEXT_SLICE_BYTES = 4 * 2**20
_ID_SLICE_BYTES = 2**19

_ALIGNED_COLUMNS = ", ".join(
    f"{name} array<int>" for name in ("a_ids", "b_ids", *Alignment._fields)
)


class _AlignedTexts(NamedTuple):
    """Tokens and alignment for a batch of texts. Alignment indices are relative to the whole batch."""

    a: TokenBatch
    b: TokenBatch
    alignment: Alignment

    def groups_per_text(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(self.alignment.a_cuts, self.a.counts.cumsum(), "right"),
            prepend=0,
        )

    def links_per_text(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(self.alignment.a_links, self.a.counts.cumsum()), prepend=0
        )

    def linked_pairs(self) -> np.ndarray:
        return (
            self.a.ids[self.alignment.a_links].astype(np.int64) << _ID_BITS
            | self.b.ids[self.alignment.b_links]
        )

    def lists(self) -> dict[str, pa.Array]:
        """Return ids, group boundaries and links as list columns, with indices relative to each text."""
        columns = {"a_ids": self.a, "b_ids": self.b}
        lengths = [self.groups_per_text()] * 2 + [self.links_per_text()] * 2
        for name, indices, side, sizes in zip(
            Alignment._fields, self.alignment, self[:2] * 2, lengths, strict=True
        ):
            columns[name] = (
                indices - np.repeat(side.counts.cumsum() - side.counts, sizes),
                sizes,
            )
        return {
            name: to_list_array(values.astype(np.int32), sizes)
            for name, (values, sizes) in columns.items()
        }

    def written_groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialise each text's groups as ``a1,a2|b1;a3|b2,b3``. ``id_strings`` holds four suffix variants per id."""
        a_cuts, b_cuts = self.alignment[:2]
        sizes = np.diff(np.column_stack([a_cuts, b_cuts]), axis=0, prepend=0).ravel()
        is_a = np.repeat(np.tile([True, False], len(a_cuts)), sizes)
        last_positions = sizes.cumsum() - 1
        lookup_indices = np.empty(len(is_a), np.int32)
        lookup_indices[is_a], lookup_indices[~is_a] = self.a.ids, self.b.ids
        lookup_indices *= 4
        lookup_indices[last_positions[0::2]] += 1
        lookup_indices[last_positions[1::2]] += 2
        text_ends = np.cumsum(self.a.counts + self.b.counts)
        lookup_indices[text_ends[self.a.counts > 0] - 1] += 1
        serialised, offsets = get_bytes_and_offsets(id_strings.take(lookup_indices))
        return pack_arrays(serialised, np.diff(offsets[text_ends], prepend=0)).view(
            pa.string()
        )


@dataclass(frozen=True)
class _TokenByteLengths:
    """Token byte lengths for both vocabularies, indexed by token id."""

    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @property
    def n_ids(self) -> int:
        return max(len(self.a_sizes), len(self.b_sizes))

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_ids - 1)

    def align(self, a_ids: pa.Array, b_ids: pa.Array) -> Iterator[_AlignedTexts]:
        for row_slice in slice_rows_by_bytes(a_ids, _ID_SLICE_BYTES):
            a, b = (
                TokenBatch(*unpack_arrays(ids[row_slice], self.id_type))
                for ids in (a_ids, b_ids)
            )
            yield _AlignedTexts(
                a,
                b,
                Alignment.of(
                    self.a_sizes[a.ids].cumsum(), self.b_sizes[b.ids].cumsum()
                ),
            )

    def per_text(
        self, schema: str, compute_fields: Callable[[_AlignedTexts], dict]
    ) -> Column:
        """Align the packed ``a_ids`` and ``b_ids`` and return the output of ``compute_fields`` as a struct column."""

        @arrow_udf(schema)
        def align_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for a_ids, b_ids in batches:
                for texts in self.align(a_ids, b_ids):
                    yield pa.record_batch(compute_fields(texts)).to_struct_array()

        return align_udf("a_ids", "b_ids")


@dataclass(frozen=True)
class AlignedCorpus:
    """Documents encoded by two tokenizers, A and B, with a leading space and no special tokens.

    A text that is null, empty or not encoded losslessly by both tokenizers has no tokens: its lists are empty
    and its counts are 0. Texts are never truncated. Every row is counted and returned, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """

    tokens: DataFrame
    vocabularies: _TokenByteLengths

    @classmethod
    def encode(
        cls,
        docs: DataFrame,
        a: TokenizerFile,
        b: TokenizerFile,
        folder: str | None = None,
    ) -> Self:
        """Encode ``text`` and materialise the result in ``folder`` (default: a new folder under the shared folder)."""
        vocabularies = _TokenByteLengths(
            *(
                np.fromiter(map(len, load_token_bytes(file)), np.int32)
                for file in (a, b)
            )
        )

        # Python workers reuse their copy of a broadcast across tasks, so the encoder's word cache is reused too.
        encoder_cache = docs.sparkSession.sparkContext.broadcast([])

        def encode_both(texts: list[bytes]) -> list[pa.Array]:
            if not encoder_cache.value:
                encoder_cache.value.append(CachingEncoder(a, b))
            a_tokens, b_tokens = encoder_cache.value[0].encode(texts)
            sides = a_tokens.only(b_tokens.counts > 0), b_tokens.only(
                a_tokens.counts > 0
            )
            return [
                pack_arrays(side.ids.astype(vocabularies.id_type), side.counts)
                for side in sides
            ]

        schema = pa.schema({"a_ids": pa.binary(), "b_ids": pa.binary()})
        encoded = map_texts(
            docs.select("doc_id", "text"),
            "text",
            schema,
            lambda: encode_both,
            _TEXT_SLICE_BYTES,
        )
        return cls(materialise(encoded.drop("text"), folder), vocabularies)

    def link_counts(self) -> DataFrame:
        """Count links per (``a_id``, ``b_id``). ``is_best`` flags the highest ``count`` per ``b_id``, ties included."""
        vocabularies = self.vocabularies

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in vocabularies.align(*batch.columns):
                    yield pa.record_batch(
                        list(np.unique(texts.linked_pairs(), return_counts=True)),
                        ["pair", "count"],
                    )

        partial_counts = self.tokens.select("a_ids", "b_ids").mapInArrow(
            count_pairs, "pair long, count long"
        )
        counts = aggregate_by(partial_counts, ["pair"], count="sum(count)").selectExpr(
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair % {2**_ID_BITS}) AS b_id",
            "count",
        )
        # Each window partition is bounded: it has at most one row per token in A's vocabulary.
        return with_columns(
            counts, is_best="count = max(count) OVER (PARTITION BY b_id)"
        )

    def _aligned(
        self,
        tokens: DataFrame,
        extra_ddl: str = "",
        extra_fields: Callable = lambda texts: {},
    ) -> DataFrame:
        suffixes = (",", "|", ";", "")
        id_strings = [
            f"{token_id}{suffix}"
            for token_id in range(self.vocabularies.n_ids)
            for suffix in suffixes
        ]
        id_strings_bc = tokens.sparkSession.sparkContext.broadcast(
            pa.array(id_strings, pa.large_string())
        )

        def compute_fields(texts: _AlignedTexts) -> dict:
            return {
                **texts.lists(),
                "groups": texts.written_groups(id_strings_bc.value),
                **extra_fields(texts),
            }

        aligned = self.vocabularies.per_text(
            f"{_ALIGNED_COLUMNS}, groups string{extra_ddl}", compute_fields
        )
        return tokens.withColumn("aligned", aligned).select(
            "doc_id", "aligned.*", *tokens.columns[3:]
        )

    def alignments(self) -> DataFrame:
        """Return each row's ``doc_id``, ``a_ids``, ``b_ids``, :class:`Alignment` fields and serialised ``groups``."""
        return self._aligned(self.tokens)

    def _with_broadcast_support(self, counts: DataFrame) -> DataFrame:
        table = counts.toArrow().sort_by("pair")
        counts_bc = counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )

        def compute_support(texts: _AlignedTexts) -> dict:
            pairs, count, is_best = counts_bc.value
            links = pa.array(texts.linked_pairs()).dictionary_encode()
            n_links = texts.links_per_text()
            rows = np.searchsorted(pairs, links.dictionary.to_numpy())[
                links.indices.to_numpy()
            ]
            return {
                "n_best": segment_sums(is_best[rows], n_links),
                "count_sum": segment_sums(count[rows], n_links),
            }

        return self._aligned(
            self.tokens, ", n_best long, count_sum long", compute_support
        )

    def _joined_support(self, keyed: DataFrame, counts: DataFrame) -> DataFrame:
        def count_pairs_per_text(texts: _AlignedTexts) -> dict:
            text_indices = np.repeat(
                np.arange(len(texts.a.counts)), texts.links_per_text()
            )
            links = pa.table({"owner": text_indices, "pair": texts.linked_pairs()})
            pair_counts = links.group_by(
                links.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            text_index, pair, frequency = (
                column.to_numpy() for column in pair_counts.sort_by("owner").columns
            )
            pair_structs = pa.record_batch(
                {"pair": pair, "uses": frequency}
            ).to_struct_array()
            return {
                "pairs": to_list_array(
                    pair_structs, np.bincount(text_index, minlength=len(texts.a.counts))
                )
            }

        pairs = self.vocabularies.per_text(
            "pairs array<struct<pair: long, uses: long>>", count_pairs_per_text
        )["pairs"]
        exploded = keyed.dropDuplicates(["content"]).select(
            "content", inline_outer(pairs)
        )
        joined = salted_join(exploded, counts, "pair", salt="content")
        return aggregate_by(
            joined,
            ["content"],
            n_best="sum(IF(is_best, uses, 0))",
            count_sum="sum(uses * count)",
        )

    def supported_alignments(
        self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
    ) -> DataFrame:
        """Return :meth:`alignments` with corpus-wide frequency statistics for each row's links.

        ``n_best`` counts the links whose pair is the most frequent for its B id. ``count_sum`` is the sum
        of the corpus-wide counts of all the row's links.
        """
        with staging_area(self.tokens.sparkSession) as stage:
            pair_expr = f"(bigint(a_id) << {_ID_BITS}) + b_id AS pair"
            counts = stage(self.link_counts().selectExpr(pair_expr, "count", "is_best"))
            if counts.count() <= max_broadcast_pairs:
                return self._with_broadcast_support(counts)
            # Use a hash of a_ids as the join key: they determine the text, so equal a_ids imply equal links.
            keyed = with_columns(self.tokens, content="unhex(sha2(a_ids, 256))")
            support = materialise(self._joined_support(keyed, counts))
        joined = salted_join(
            keyed, support, "content", salt="doc_id", how="left"
        ).fillna(0, ["n_best", "count_sum"])
        return self._aligned(joined.drop("content"))
