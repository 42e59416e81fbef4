"""Document fingerprints by content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash of the last few bytes determines chunk boundaries, so an edit changes only the
chunks it touches. A fingerprint is the sorted set of a text's chunks, each encoded as 16 hexadecimal
digits: a 48-bit digest followed by the chunk's length in bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from cohortlens.llm.batches import iter_text_batches, to_utf8_bytes

GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([value])) for value in range(256)], dtype=np.uint32
)

_LENGTH_BITS = 16
_LENGTH_MASK = 2**_LENGTH_BITS - 1
_BLOCK_BYTES = 2**16


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes. Only a text's last chunk may be below the minimum."""

    least: int = 16
    typical: int = 32
    greatest: int = 256

    def __post_init__(self) -> None:
        if not 8 <= self.least < self.typical < self.greatest <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must rise, from at least 8 to at most {_LENGTH_MASK}."
            )
        if self.typical.bit_length() > self.window:
            raise ValueError("The least chunk size is too small for the typical one.")

    @property
    def window(self) -> int:
        """The rolling hash window in bytes. At a boundary, it lies entirely within the chunk that ends there."""
        return min(self.least, 32)

    def mask(self, strict: bool) -> int:
        """Return the mask of hash bits that must be zero at a boundary.

        The strict mask, used before the target size, has two more bits than the loose one. This normalises chunk sizes.
        """
        n_bits = self.typical.bit_length() - (0 if strict else 2)
        return (2**n_bits - 1) << (self.window - n_bits)


def _boundary_flags(data: bytes, sizes: ChunkSizes) -> tuple[bytearray, bytearray]:
    """Flag the bytes at which a chunk may end, under the strict mask and under the loose mask."""
    values = np.frombuffer(data, np.uint8)
    strict = bytearray()
    loose = bytearray()
    for start in range(0, len(values), _BLOCK_BYTES):
        overlap = min(start, sizes.window)
        hashes = GEAR_TABLE.take(values[start - overlap : start + _BLOCK_BYTES])
        width = 1
        # Vectorise the recurrence hash = 2 * hash + GEAR_TABLE[byte] by doubling the window width on each pass.
        while width < sizes.window:
            hashes[width:] += hashes[:-width] << width
            width *= 2
        strict += (hashes[overlap:] & sizes.mask(strict=True) == 0).tobytes()
        loose += (hashes[overlap:] & sizes.mask(strict=False) == 0).tobytes()
    return strict, loose


def split_chunks(texts: list[bytes], sizes: ChunkSizes) -> Iterator[list[bytes]]:
    """Yield the chunks of each text, in order."""
    data, start = b"".join(texts), 0
    strict, loose = _boundary_flags(data, sizes)
    min_size = sizes.least
    target_size = sizes.typical
    max_size = sizes.greatest
    for text in texts:
        chunks, text_end = [], start + len(text)
        while start < text_end:
            end = strict.find(1, start + min_size - 1, start + target_size) + 1
            end = min(
                end
                or loose.find(1, start + target_size, start + max_size) + 1
                or start + max_size,
                text_end,
            )
            chunks.append(data[start:end])
            start = end
        yield chunks


def _encode_fingerprint(chunks: list[bytes]) -> str:
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
    lengths = np.fromiter(map(len, chunks), np.uint64, len(chunks))
    return (
        np.sort(np.unique(digests << _LENGTH_BITS | lengths))
        .astype(">u8")
        .tobytes()
        .hex()
    )


def _containment_ratio(part: str | None, whole: str | None) -> float | None:
    if part is None or whole is None:
        return None
    if not part:
        return float(not whole)
    part_chunks, whole_chunks = (
        np.frombuffer(bytes.fromhex(encoded), ">u8").astype(np.uint64)
        for encoded in (part, whole)
    )
    shared_chunks = np.intersect1d(part_chunks, whole_chunks, assume_unique=True)
    return float(
        (shared_chunks & _LENGTH_MASK).sum() / (part_chunks & _LENGTH_MASK).sum()
    )


def fingerprint(column: str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Fingerprint each full text. Equal texts get equal fingerprints, and null or empty texts get an empty one."""

    @arrow_udf("string")
    def chunk_digests(texts: pa.Array) -> pa.Array:
        chunked = (
            chunks
            for batch in iter_text_batches(texts, 2**20)
            for chunks in split_chunks(batch, sizes)
        )
        return pa.array(map(_encode_fingerprint, chunked), pa.string(), size=len(texts))

    return chunk_digests(to_utf8_bytes(column))


def with_fingerprints(
    docs: DataFrame, sizes: ChunkSizes = ChunkSizes(), **text_columns: str
) -> DataFrame:
    """Add a fingerprint column for each ``output_name="text_column"`` argument; by default ``fingerprint="text"``.

    Texts are never truncated, nulls are treated as empty, and empty input gives an empty result.
    """
    column_mapping = text_columns or {"fingerprint": "text"}
    return docs.withColumns(
        {name: fingerprint(column, sizes) for name, column in column_mapping.items()}
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the length-weighted fraction (0 to 1) of the distinct chunks in ``part`` that are also in ``whole``.

    An empty text is contained only in an empty text. The result is null if either fingerprint is null.
    """

    @arrow_udf("double")
    def compute_containment(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        ratios = [
            _containment_ratio(a.as_py(), b.as_py())
            for a, b in zip(parts, wholes, strict=True)
        ]
        return pa.array(ratios, pa.float64())

    return compute_containment(part, whole)
