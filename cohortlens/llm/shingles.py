"""Build sets of word shingles from texts.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than
the shingle width yields a single shingle of all its words, and a text without words yields none.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cohortlens.llm.set_sketch import mix


def _shingle_columns(
    text: bytes, width: int, word_to_id: Callable[[bytes], int]
) -> list[np.ndarray]:
    """Return one array of word ids per position in the shingle. Short texts are padded with 0."""
    words = text.lower().split()
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    word_ids = np.zeros(n_shingles + width - 1, np.uint64)
    word_ids[: len(words)] = np.fromiter(map(word_to_id, words), np.uint64, len(words))
    return [word_ids[offset : offset + n_shingles] for offset in range(width)]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def hashed_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    hashes, *remaining_columns = _shingle_columns(text, width, xxh3_64_intdigest)
    for word_hashes in remaining_columns:
        hashes = mix(hashes) + word_hashes
    return _sorted_unique(hashes)


def encode_shingles(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Dictionary-encode each text's distinct shingles as small, collision-free integer ids."""
    vocabulary = defaultdict(count(1).__next__)
    tables = [
        np.column_stack(_shingle_columns(text, width, vocabulary.__getitem__))
        for text in texts
    ]
    rows = np.concatenate(tables, dtype=np.uint32, casting="unsafe")
    as_bytes = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(4 * width), len(rows), [None, pa.py_buffer(rows)]
    )
    shingle_ids = as_bytes.dictionary_encode().indices.to_numpy()
    return [
        _sorted_unique(ids)
        for ids in np.split(
            shingle_ids, np.cumsum([len(table) for table in tables])[:-1]
        )
    ]
