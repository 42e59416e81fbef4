"""Lossless encoding with tokenizers that round-trip byte for byte: byte-level BPE and sentencepiece with byte fallback.

Both encode the text with a leading space. Sentencepiece adds that space itself.
"""

import json
import os
import re
from collections.abc import Sequence
from itertools import accumulate, chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from cohortlens.llm.batches import concatenated_ranges, pack_arrays, segment_sums
from cohortlens.llm.token_counts import TokenizerFile

# Sample text covering each kind of word and whitespace separator.
_PROBE = b"Two  words,\tit's\n12 345 .\r\n\n \xc3\x89tat ! ?\x0b a 's b   \xe4\xb8\xad of the \xcc\x81 x "

_WORDS_PER_CALL = 64

# The word cache is cleared once its words and tokens exceed this many bytes.
MAX_REMEMBERED_BYTES = 96 * 2**20


class WordBatch(NamedTuple):
    """Texts split into words, each with its leading whitespace, and dictionary-encoded against ``distinct``."""

    distinct: pa.Array
    ends_a_text: np.ndarray
    numbers: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], cut: bool = True) -> Self:
        """Build a batch, prefixing each non-empty text with a space. If ``cut`` is false, each is a single word."""
        prefixed = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        offsets = np.array([0, *accumulate(map(len, prefixed))])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if cut:
            spaces = np.flatnonzero(data == ord(" "))
            last, second_last, third_last = (
                data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3)
            )
            # All non-ASCII whitespace and sentencepiece's word boundary marker start with byte C2 or E1 to E3.
            follows_word = (
                (last > ord(" "))
                & (second_last != 0xC2)
                & ((third_last < 0xE1) | (third_last > 0xE3))
            )
            is_start[spaces[follows_word & ~is_start[spaces + 1]]] = True
        starts = np.flatnonzero(is_start)
        encoded = pack_arrays(data, np.diff(starts)).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_offsets = np.searchsorted(starts, offsets)
        is_last_word = np.zeros(len(encoded.dictionary), bool)
        is_last_word[word_ids[word_offsets[word_offsets > 0] - 1]] = True
        return cls(encoded.dictionary, is_last_word, word_ids, np.diff(word_offsets))


class TokenBatch(NamedTuple):
    """The concatenated token ``ids`` of several texts, and the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray

    def only(self, mask: np.ndarray) -> Self:
        """Keep the tokens of the texts selected by ``mask``. The other texts get a count of 0."""
        return (
            self
            if mask.all()
            else type(self)(self.ids[np.repeat(mask, self.counts)], self.counts * mask)
        )

    def joined(self, word_ids: np.ndarray, words_per_text: np.ndarray) -> Self:
        """Concatenate per-word tokens into per-text tokens. A text gets no tokens if any of its words has none."""
        lengths = self.counts[word_ids]
        ids = self.ids[
            concatenated_ranges(self.counts.cumsum()[word_ids] - lengths, lengths)
        ]
        return type(self)(ids, segment_sums(lengths, words_per_text)).only(
            segment_sums(lengths == 0, words_per_text) == 0
        )


def _byte_level_token_bytes(content: bytes) -> list[bytes]:
    """Decode a byte-level vocabulary, where printable Latin-1 bytes map to themselves and the rest to U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)).difference(printable))
    to_latin = {0x100 + i: value for i, value in enumerate(non_printable)}
    config = json.loads(content)
    entries = config["model"]["vocab"].items()
    token_bytes = {
        token_id: entry.translate(to_latin).encode("latin-1", "replace")
        for entry, token_id in entries
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]


def _sentencepiece_token_bytes(content: bytes) -> list[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.vocab_size()))
        )
    ]


def load_token_bytes(file: TokenizerFile) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    return (
        _sentencepiece_token_bytes
        if file.library == "sentencepiece"
        else _byte_level_token_bytes
    )(file.content)


class ValidatingEncoder:
    """Encodes texts with the tokenizer's library and validates that the tokens decode back to the input.

    If ``respects_words`` is true, tokens do not cross word boundaries, so each distinct word needs encoding only once.
    Special token strings are treated as plain text.
    """

    def __init__(self, file: TokenizerFile):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._spellings = load_token_bytes(file)
        self._library = file.encoder(specials_as_text=True)
        self._added_spaces = int(file.library == "sentencepiece")
        self._sizes = np.array([len(token_bytes) for token_bytes in self._spellings])
        self._id_type = np.min_scalar_type(len(self._spellings) - 1)
        self.respects_words = not any(
            map(re.compile(rb"[!-~] ").search, self._spellings)
        ) and np.array_equal(
            *(self.encode(WordBatch.of([_PROBE], cut)).ids for cut in (False, True))
        )

    def _spell(self, prefixed_text: bytes) -> list[int] | None:
        (ids,) = self._library(
            [prefixed_text[self._added_spaces :].decode(errors="replace")]
        )
        return (
            ids
            if b"".join(map(self._spellings.__getitem__, ids)) == prefixed_text
            else None
        )

    def encode_words(
        self, distinct_words: pa.Array, is_last_word: np.ndarray
    ) -> TokenBatch:
        """Encode words, concatenating many per library call. A word that does not round-trip gets no tokens."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        id_chunks = []
        sizes = np.fromiter(map(len, words), np.int64)
        # Only a text's last word can end in whitespace. End the chunk there so it cannot merge with the next word.
        boundaries = np.union1d(
            np.flatnonzero(is_last_word) + 1,
            [*range(0, len(words), _WORDS_PER_CALL), len(words)],
        )
        for start, end in pairwise(boundaries.tolist()):
            ids = self._spell(b"".join(words[start:end]))
            if ids is None:
                ids_per_word = [self._spell(word) for word in words[start:end]]
                sizes[start:end] *= [
                    token_ids is not None for token_ids in ids_per_word
                ]
                ids = list(chain.from_iterable(filter(None, ids_per_word)))
            id_chunks.append(np.array(ids, self._id_type))
        ids = np.concatenate([np.zeros(0, self._id_type), *id_chunks])
        ends = np.searchsorted(self._sizes[ids].cumsum(), sizes.cumsum(), "right")
        return TokenBatch(ids, np.diff(ends, prepend=0).astype(np.int32))

    def encode(self, words: WordBatch) -> TokenBatch:
        """Return the tokens of each text. A text that does not round-trip gets no tokens."""
        return self.encode_words(words.distinct, words.ends_a_text).joined(
            words.numbers, words.per_text
        )


class CachingEncoder:
    """Encodes successive batches with several tokenizers, calling their libraries only for uncached words."""

    def __init__(self, *files: TokenizerFile):
        self._spellers = [ValidatingEncoder(file) for file in files]
        self._words = pa.array([], pa.binary())
        self._tokens = []

    def _learn(self, words: WordBatch) -> np.ndarray:
        """Add new words to the cache and return the cache index of each distinct word."""
        if (
            self._words.nbytes
            + sum(array.nbytes for batch in self._tokens for array in batch)
            > MAX_REMEMBERED_BYTES
        ):
            self._words, self._tokens = pa.array([], pa.binary()), []
        batch_indices = pc.index_in(self._words, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new], new_words = len(self._words) + np.arange(
            is_new.sum()
        ), words.distinct.filter(is_new)
        tokens = [
            encoder.encode_words(new_words, words.ends_a_text[is_new])
            for encoder in self._spellers
        ]
        for i, cached in enumerate(self._tokens):
            tokens[i] = TokenBatch(
                *map(np.concatenate, zip(cached, tokens[i], strict=True))
            )
        self._words, self._tokens = pa.concat_arrays([self._words, new_words]), tokens
        return cache_indices

    def encode(self, texts: Sequence[bytes]) -> list[TokenBatch]:
        """Return one batch per tokenizer, matching the output of :meth:`ValidatingEncoder.encode`."""
        words = WordBatch.of(
            texts, cut=all(encoder.respects_words for encoder in self._spellers)
        )
        cache_indices = self._learn(words)[words.numbers]
        return [cached.joined(cache_indices, words.per_text) for cached in self._tokens]
