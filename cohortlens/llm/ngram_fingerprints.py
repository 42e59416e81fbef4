"""Rabin-Karp fingerprints of the word n-grams in a block of texts, with pointers to recover the original words.

Texts are split into segments at ``. , ; : ! ?`` and line breaks, and segments into words at spaces and tabs. N-grams
never cross a segment boundary. ASCII letters are lowercased; all other bytes are unchanged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.arrays import to_list_array
from cohortlens.llm.batches import get_bytes_and_offsets, concatenated_ranges
from cohortlens.llm.set_sketch import mix

# Segment delimiters, and delimiters that only separate words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"

# Polynomials are evaluated modulo 2**64, where an odd base has a multiplicative inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


class PolynomialPrefixHash:
    """Polynomial hashes of every prefix of a sequence, used to hash any range in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(_BASE, len(values)) * values, out=self._prefixes[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each range. It depends only on the range's values, not on its position."""
        hashes = (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]
        return mix(hashes + (ends - starts).astype(np.uint64))

    def of_length(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the same fingerprints as :meth:`of` for many ranges of equal length, in a single pass."""
        hashes = self._prefixes[length:] - self._prefixes[:-length]
        hashes *= self._shifts[:-length]
        hashes += np.uint64(length)
        return mix(hashes.take(starts))


def argsort_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Argsort by at least the top 32 bits. Indices are packed into the low bits because sort is faster than argsort."""
    index_mask = np.uint64(2 ** len(fingerprints).bit_length() - 1)
    keys = fingerprints & ~index_mask | np.arange(len(fingerprints), dtype=np.uint64)
    keys.sort()
    return (keys & index_mask).view(np.int64)


def _dictionary_encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct strings, and each input string's dictionary index and fingerprint."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        indices,
        PolynomialPrefixHash(data).of(offsets[:-1], offsets[1:])[indices],
    )


def _downcast(array: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits, to keep random access cache-friendly."""
    return array.astype(np.min_scalar_type(array.max(initial=0)))


def _byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )


class NgramCounts(NamedTuple):
    """N-grams with the ``count`` of occurrences verified to exactly match the n-gram at ``pointer``."""

    fingerprint: np.ndarray
    pointer: np.ndarray
    count: np.ndarray


class _HashedWords(NamedTuple):
    """Each word's vocabulary, language and segment ids and its row's copy count, plus a prefix hash over all words."""

    word: np.ndarray
    language: np.ndarray
    piece: np.ndarray
    copies: np.ndarray
    polynomial: PolynomialPrefixHash

    def tally(self, n_words: int, max_words: int) -> NgramCounts:
        last_word_segments = self.piece[n_words - 1 :]
        starts = np.flatnonzero(
            self.piece[: len(last_word_segments)] == last_word_segments
        )
        fingerprints = self.polynomial.of_length(starts, n_words)
        order = argsort_fingerprints(fingerprints)
        starts = starts[order]

        # Sorting groups equal fingerprints, but the words are compared too so that hash collisions are not merged.
        is_run_start = np.zeros(len(starts), bool)
        is_run_start[:1] = True
        for column in (
            self.language.take(starts),
            *(self.word[offset:].take(starts) for offset in range(n_words)),
        ):
            is_run_start[1:] |= column[1:] != column[:-1]
        run_starts = np.flatnonzero(is_run_start)
        pointers = (starts[run_starts] * max_words + n_words - 1).astype(np.uint32)
        counts = np.add.reduceat(self.copies.take(starts), run_starts, dtype=np.int64)
        return NgramCounts(fingerprints[order[run_starts]], pointers, counts)


class WordBlock:
    """A tokenised block of rows with non-null ``lang``, binary ``text`` and ``copies`` columns.

    A pointer encodes a word offset and an n-gram length. It is valid for any block with the same rows in the same order.
    Words are only hashed in :meth:`tally`, so resolving pointers costs little more than tokenising the texts.
    """

    def __init__(self, rows: pa.Table, max_words: int):
        self._rows, self._max_words = rows, max_words
        self._data = data = b"\n".join([b"", *rows["text"].to_pylist(), b""]).lower()
        is_delimiter = _byte_membership_mask(data, PIECE_ENDS + WORD_ENDS)
        self._starts, ends = (
            (np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1).reshape(-1, 2).T
        )

        buffers = (
            np.append(0, np.cumsum(ends - self._starts)),
            data.translate(None, PIECE_ENDS + WORD_ENDS),
        )
        self._words = pa.Array.from_buffers(
            pa.large_binary(), len(ends), [None, *map(pa.py_buffer, buffers)]
        )
        self._languages, language_ids, self._language_prints = _dictionary_encode(
            rows["lang"].combine_chunks()
        )

        text_ends = np.cumsum(
            pc.binary_length(rows["text"]).to_numpy() + 1, dtype=np.int64
        )
        self.words_per_row = self._words_between(text_ends)
        self._language = np.repeat(_downcast(language_ids), self.words_per_row)

    def _words_between(self, ends: np.ndarray) -> np.ndarray:
        """Count the words between each of the ascending byte offsets and the previous one."""
        return np.diff(np.searchsorted(self._starts, ends), prepend=0)

    def _hashed(self) -> _HashedWords:
        _, word_ids, word_fingerprints = _dictionary_encode(self._words)
        segment_sizes = self._words_between(
            np.flatnonzero(_byte_membership_mask(self._data, PIECE_ENDS))
        )
        segment_ids = np.repeat(
            np.arange(len(segment_sizes), dtype=np.int32), segment_sizes
        )
        copies = np.repeat(
            _downcast(self._rows["copies"].to_numpy()), self.words_per_row
        )
        values = word_fingerprints ^ np.repeat(
            mix(self._language_prints), self.words_per_row
        )
        return _HashedWords(
            word_ids, self._language, segment_ids, copies, PolynomialPrefixHash(values)
        )

    def tally(self) -> NgramCounts:
        """Count all n-grams of up to ``max_words`` words. A phrase has multiple entries only after a hash collision."""
        if len(self._words) * self._max_words >= 2**32:
            raise ValueError(
                "A text has too many words for pointers of 32 bits; split it at its line breaks."
            )
        hashed = self._hashed()
        counts_by_length = [
            hashed.tally(n_words, self._max_words)
            for n_words in range(1, self._max_words + 1)
        ]
        return NgramCounts(*map(np.concatenate, zip(*counts_by_length, strict=True)))

    def phrases_at(self, pointers: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Resolve each pointer to its language and space-joined phrase."""
        starts, n_extra_words = np.divmod(pointers.astype(np.int64), self._max_words)
        words = self._words.take(concatenated_ranges(starts, n_extra_words + 1))
        phrases = pc.binary_join(
            to_list_array(words, n_extra_words + 1), pa.scalar(b" ", pa.large_binary())
        )
        return self._languages.cast(pa.string()).take(
            self._language[starts]
        ), phrases.cast(pa.binary())
