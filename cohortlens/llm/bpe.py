"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

The distinct pre-tokens in a batch of texts are stored in one linked list, and each adjacent pair is
pushed to a :class:`BucketQueue` keyed by its merge rank. Each step pops the lowest rank, skips
entries invalidated by earlier merges, and applies the remaining merges in bulk. Pre-tokens are never
rescanned, so a million-byte pre-token costs about the same as a million bytes of short ones.
"""

import base64
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortlens.arrays import chunks
from cohortlens.llm.batches import map_texts
from cohortlens.llm.rank_queue import BucketQueue

# The published pre-tokenisation pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches repeat fewer merges. Encoding a batch of this size uses about 150 MB of memory.
_BATCH_BYTES = 8 * 2**20


class Vocabulary:
    """A BPE vocabulary and its merge table. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for every byte."
            )
        self.ranks = dict(ranks)
        self.split_pattern = split_pattern
        self.no_token = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = sorted(
            (ranks[a], ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        left, right, self._merged = np.array(
            [*merges, [self.no_token] * 3], np.int32
        ).T.copy()
        self._pairs = self._pair_keys(left, right)
        # Tokens that can merge into a token with a lower rank than their own.
        self.can_jump_queue = frozenset(
            [*left[self._merged < left].tolist(), *right[self._merged < right].tolist()]
        )

        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.no_token)], pa.binary()
        )

    @classmethod
    def read(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file of ``<base64 token> <rank>`` lines on the driver. Executors receive it in the task closure."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.no_token + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``no_token`` if the pair cannot be merged."""
        keys = self._pair_keys(left, right)
        indices = np.searchsorted(self._pairs, keys)
        return np.where(
            self._pairs[indices] == keys, self._merged[indices], np.int32(self.no_token)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. The result is null if the list is null or has a null or unknown id."""
        ids = token_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.no_token)), ids, None
        )
        offsets = np.cumsum(
            [0, *token_ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self.tokens.take(valid_ids), mask=token_ids.is_null()
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.binary()))


class _TokenLinkedList:
    """A doubly linked list of tokens. ``no_token`` terminates each pre-token and marks nodes removed by a merge."""

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        self.tokens, self._vocabulary = tokens, vocabulary
        nodes = np.arange(len(tokens), dtype=np.int32)
        self._next = np.roll(nodes, -1)
        self._previous = np.roll(nodes, 1)
        self._pair_ranks = np.empty_like(tokens)
        self._queue = BucketQueue(vocabulary.no_token)
        for chunk in chunks(len(nodes), row_size=1):
            self._enqueue(nodes[chunk])

    def _enqueue(self, nodes: np.ndarray) -> None:
        ranks = self._vocabulary.merged(
            self.tokens[nodes], self.tokens[self._next[nodes]]
        )
        self._pair_ranks[nodes] = ranks
        can_merge = ranks != self._vocabulary.no_token
        self._queue.push(ranks[can_merge], nodes[can_merge])

    def _leftmost_disjoint(self, nodes: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in a run of one repeated token, by keeping every other pair from the left."""
        overlaps = self._next[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        indices = np.arange(len(nodes))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return nodes[(indices - run_starts) % 2 == 0]

    def _n_before_lower_rank(self, nodes: np.ndarray, rank: int) -> int:
        """Count merges from the left, up to and including the first that creates a pair with a lower rank."""
        if rank not in self._vocabulary.can_jump_queue:
            return len(nodes)
        prev_nodes = self._previous[nodes]
        merged = np.full(len(nodes), rank)
        follows_merge = np.append(False, prev_nodes[1:] == self._next[nodes[:-1]])
        left_ranks = self._vocabulary.merged(
            np.where(follows_merge, rank, self.tokens[prev_nodes]), merged
        )
        right_ranks = self._vocabulary.merged(
            merged, self.tokens[self._next[self._next[nodes]]]
        )
        lower_rank_indices = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        return lower_rank_indices[0] + 1 if len(lower_rank_indices) else len(nodes)

    def merge_all(self) -> None:
        """Apply all merges. The result is equivalent to repeatedly merging the leftmost pair with the lowest rank."""
        while self._queue:
            rank, queued = self._queue.pop()
            candidates = np.sort(queued[self._pair_ranks[queued] == rank])
            if not len(candidates):
                continue
            nodes = self._leftmost_disjoint(candidates)
            n_merges = self._n_before_lower_rank(nodes, rank)
            if n_merges < len(nodes):
                self._queue.push(np.full(len(candidates), rank), candidates)
                nodes = nodes[:n_merges]

            removed = self._next[nodes]
            self.tokens[nodes] = rank
            self.tokens[removed] = self._pair_ranks[removed] = self._vocabulary.no_token
            self._next[nodes] = next_nodes = self._next[removed]
            self._previous[next_nodes] = nodes
            prev_nodes = self._previous[nodes]
            self._enqueue(
                np.concatenate(
                    [
                        nodes,
                        prev_nodes[:1],
                        prev_nodes[1:][prev_nodes[1:] != nodes[:-1]],
                    ]
                )
            )


def _encode_pre_tokens(
    pre_tokens: pa.BinaryArray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Encode each pre-token to ids. A pre-token already in the vocabulary is not split and uses a single node."""
    vocab_ids = pc.index_in(pre_tokens, vocabulary.tokens).fill_null(-1).to_numpy()
    delimited = pc.binary_join_element_wise(
        pc.if_else(vocab_ids < 0, pre_tokens, b"?"), b"", b" "
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(delimited).to_numpy()))
    tokens = vocabulary.byte_tokens.take(
        np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1])
    )
    tokens[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
    tokens[offsets[1:] - 1] = vocabulary.no_token

    token_list = _TokenLinkedList(tokens, vocabulary)
    token_list.merge_all()
    remaining = np.flatnonzero(token_list.tokens != vocabulary.no_token)
    return pa.ListArray.from_arrays(
        np.searchsorted(remaining, offsets).astype(np.int32),
        token_list.tokens[remaining],
    )


def _pre_tokenise(
    texts: list[bytes], pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of all texts in order, and each text's offset into them."""
    split = regex.compile(pattern).findall
    by_text = [
        pa.array(split(text.decode(errors="replace"), concurrent=False), pa.binary())
        for text in texts
    ]
    return pa.concat_arrays(by_text).dictionary_encode(), np.cumsum(
        [0, *map(len, by_text)]
    )


def encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each UTF-8 text to a list of token ids."""
    pre_tokens, text_offsets = _pre_tokenise(texts, vocabulary.split_pattern)
    encoded = _encode_pre_tokens(pre_tokens.dictionary, vocabulary).take(
        pre_tokens.indices
    )
    return pa.ListArray.from_arrays(encoded.offsets.take(text_offsets), encoded.values)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    column: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation. With ``round_trip``, also add the ``decoded`` bytes.

    Null or empty texts produce an empty list. Special tokens are treated as ordinary text. Encoding is
    deterministic and requires no shuffle. Empty input produces empty output.
    """

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        token_ids = encode_texts(texts, vocabulary)
        return [token_ids, vocabulary.decode(token_ids)] if round_trip else [token_ids]

    output_fields = {"token_ids": pa.list_(pa.int32())} | (
        {"decoded": pa.binary()} if round_trip else {}
    )
    return map_texts(
        docs, column, pa.schema(output_fields), lambda: encode_batch, _BATCH_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, column: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` bytes for each list of ids, or null if the list is null or has a null or unknown id."""

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    return df.withColumn("decoded", decode_batch(column))
