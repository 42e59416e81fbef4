"""Helpers for running NumPy kernels over Arrow batches of texts or sorted groups with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.llm.columns import text_or_empty, with_struct_fields

# Takes UTF-8 texts and returns one sequence of values per output column.
TextKernel = Callable[[list[bytes]], Sequence[Iterable]]


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def get_bytes_and_offsets(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and zero-based value offsets. The column must not contain nulls."""
    column = strings.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_arrays(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive segments of ``values`` into binary values, avoiding per-element serialisation in Spark."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_arrays`, returning the flat values and segment lengths."""
    data, offsets = get_bytes_and_offsets(packed)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of an integer array. Empty segments sum to 0."""
    return np.diff(
        np.append(0, np.cumsum(values, dtype=np.int64))[
            np.append(0, np.cumsum(lengths))
        ]
    )


def _find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(values)])) if len(values) else []


def slice_rows_by_bytes(values: pa.Array, slice_bytes: int) -> list[slice]:
    """Split a binary array into row slices of about ``slice_bytes``. Every row, even if empty, has a fixed overhead."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + 256
    return [
        slice(*bounds)
        for bounds in _find_run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
    ]


def iter_text_batches(texts: pa.Array, slice_bytes: int) -> Iterator[list[bytes]]:
    """Yield consecutive batches of about ``slice_bytes`` without splitting any text."""
    return (
        texts[row_slice].to_pylist()
        for row_slice in slice_rows_by_bytes(texts, slice_bytes)
    )


def map_texts(
    df: DataFrame,
    column: str,
    schema: pa.Schema,
    make_kernel: Callable[[], TextKernel],
    slice_bytes: int = 2**20,
) -> DataFrame:
    """Add a kernel's output columns to every row. The kernel is created once per task and receives nulls as empty."""

    @arrow_udf(from_arrow_schema(schema))
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for texts in iter_text_batches(batch, slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(texts), schema, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(schema))

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark rerunning it to filter on its outputs.
    return with_struct_fields(
        df, apply_kernel.asNondeterministic()(to_utf8_bytes(column))
    )


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``key`` and apply a kernel to each group. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[pa.RecordBatch] = []
        for batch in batches:
            results = []
            for start, end in _find_run_bounds(batch[key].to_numpy()):
                if group and group[0][key][0] != batch[key][start]:
                    results.append(kernel(pa.concat_batches(group)))
                    group = []
                group.append(batch[start:end])
            if results:
                yield pa.concat_batches(results)
        if group:
            yield kernel(pa.concat_batches(group))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(apply_kernel, schema)
    )
