"""Helpers for processing batches of fixed-length vectors and converting them between Arrow and NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`to_matrix`."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to the row indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:]), strict=True))


def first_duplicate_indices(points: np.ndarray) -> np.ndarray:
    """Return the index of each row's first occurrence. On a hash collision, it may be a later identical row."""
    bits = np.ascontiguousarray(points, np.float64).view(np.uint64)
    multipliers = np.full(points.shape[1], _HASH_BASE, np.uint64).cumprod()
    order = np.argsort((bits ^ (bits >> 32)) @ multipliers, kind="stable")
    sorted_bits = bits.take(order, 0)
    is_group_start = np.append(True, (sorted_bits[1:] != sorted_bits[:-1]).any(axis=1))
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][is_group_start.cumsum() - 1]
    return first_indices


def chunks(n_rows: int, row_size: int, chunk_size: int = 2**18) -> list[slice]:
    """Return row slices of about ``chunk_size`` elements, at ``row_size`` per row, so working arrays fit in cache."""
    step = max(1, chunk_size // max(row_size, 1))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be shorter, but is never empty."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: n_rows - n_buffered])
            batch = batch[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == n_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product. Rounding can give small negative values."""
    distances = points @ (-2 * other_points.T)
    distances += np.einsum("ij,ij->i", other_points, other_points)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    return distances


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))
