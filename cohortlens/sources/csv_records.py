"""Parallel record boundary detection for large CSV files whose quoted fields may contain line breaks.

A line break ends a record if and only if an even number of quotes precedes it in the file. A first pass counts the
quotes in each input split to determine whether the split starts inside a quoted field. Each task then assembles
its lines into records, so only records that span split boundaries are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortlens.arrays import to_list_array
from cohortlens.operators.frames import aggregate_by
from cohortlens.runtime import materialize

# An input split, identified by (file path hash, start offset).
Split = tuple[int, int]

_QUOTED_TEXT = '(?:[^"]|"")*'
_CELL = f'(?:"{_QUOTED_TEXT}"|[^",\r]*)'
_CELLS = f'(?:{_CELL},)*(?:{_CELL}\r?|"{_QUOTED_TEXT})'

# Match lines whose quotes only enclose fields or are escaped by doubling, starting (outside, inside) a quoted field.
_WELL_FORMED_LINE_PATTERNS = (f"^{_CELLS}$", f'^{_QUOTED_TEXT}(?:"\r?|",{_CELLS})?$')


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file`` and ``split``. Carriage returns are preserved."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's lines by split, yielding each split with an iterator over its line batches."""

    def slice_batches() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["file"], batch["split"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start].tolist()), batch["line"][start:end].cast(
                    pa.binary()
                )

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(slice_batches(), itemgetter(0))
    )


def _has_odd_quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy() % 2


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split, count lines with an odd number of quotes and validate the quoting for both start states."""
    for (file, split), line_batches in _group_by_split(batches):
        n_odd = 0
        has_carriage_return = False
        is_well_formed = [True, True]
        for lines in line_batches:
            is_odd = _has_odd_quotes(lines)
            matches = np.array(
                [
                    pc.match_substring_regex(lines, pattern)
                    for pattern in _WELL_FORMED_LINE_PATTERNS
                ]
            )
            for starts_in_quotes in (0, 1):
                in_quotes = (starts_in_quotes + n_odd + is_odd.cumsum() - is_odd) % 2
                is_well_formed[starts_in_quotes] &= bool(
                    matches[in_quotes, np.arange(len(lines))].all()
                )
            n_odd += int(is_odd.sum())
            has_carriage_return |= pc.any(
                pc.match_substring_regex(lines, "\r.")
            ).as_py()
        row = {
            "file": file,
            "split": split,
            "n_odd": n_odd,
            "has_return": has_carriage_return,
            "is_regular": is_well_formed,
        }
        yield pa.RecordBatch.from_pylist([row])


@dataclass(frozen=True)
class QuoteAnalysis:
    """Quoting summary for a set of CSV files. Quote counts are only reliable if ``is_regular`` (well-formed) is true.

    ``straddling`` is the sorted list of (first split, last split) for each record that spans multiple splits.
    """

    is_regular: bool
    has_line_breaks: bool
    straddling: list[tuple[Split, Split]]

    @classmethod
    def of(cls, lines_df: DataFrame) -> Self:
        """Analyze only the lines that contain a quote, collecting one small row per split to the driver."""
        schema = "file long, split long, n_odd long, has_return boolean, is_regular array<boolean>"
        split_stats = sorted(
            lines_df.filter("contains(line, '\"')")
            .mapInArrow(_count_quotes, schema)
            .collect()
        )
        is_well_formed, record_spans = True, []
        for _, file_stats in groupby(split_stats, itemgetter("file")):
            start_split = None
            for stats in file_stats:
                is_well_formed &= stats.is_regular[start_split is not None]
                if stats.n_odd:
                    record_spans += (
                        [] if start_split is None else [(start_split, stats[:2])]
                    )
                    start_split = (
                        stats[:2]
                        if (stats.n_odd + (start_split is not None)) % 2
                        else None
                    )
            is_well_formed &= start_split is None
        has_line_breaks = any(stats.n_odd or stats.has_return for stats in split_stats)
        return cls(is_well_formed, has_line_breaks, record_spans)

    def began_in(self, split: Split) -> int | None:
        """If ``split`` starts mid-record, return the offset of the split where that record begins, else ``None``."""
        index = bisect_left(self.straddling, split, key=itemgetter(1))
        return next(
            (
                start_split[1]
                for start_split, _ in self.straddling[index : index + 1]
                if start_split < split
            ),
            None,
        )


def _assemble_records(
    split: Split, line_batches: Iterator[pa.Array], start_offset: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield a split's records, many per row. For a partial record, ``seam`` is the offset of its first split."""

    def build_batch(
        texts: pa.Array, merge_key: int | None = None, is_header: bool = False
    ) -> pa.RecordBatch:
        metadata = {
            "file": split[:1],
            "split": split[1:],
            "seam": pa.array([merge_key], pa.int64()),
            "is_header": [is_header],
        }
        return pa.record_batch(metadata | {"texts": to_list_array(texts, [len(texts)])})

    pending = pa.array([], pa.binary())
    in_quotes = start_offset is not None
    is_first_record = split[1] == 0
    for lines in line_batches:
        ends_in_quotes = (in_quotes + _has_odd_quotes(lines).cumsum()) % 2
        record_ends = len(pending) + np.flatnonzero(ends_in_quotes == 0) + 1
        pending = pa.concat_arrays([pending, lines])
        in_quotes = ends_in_quotes[-1]
        if len(record_ends):
            records = pc.binary_join(
                to_list_array(pending, np.diff(record_ends, prepend=0)), b"\n"
            )
            yield build_batch(records[:1], start_offset, is_first_record)
            yield build_batch(records[1:])
            pending = pending[record_ends[-1] :]
            start_offset = None
            is_first_record = False
    if len(pending):
        yield build_batch(
            pa.array([b"\n".join(pending.to_pylist())]),
            split[1] if start_offset is None else start_offset,
            is_first_record,
        )


def reassemble_records(lines_df: DataFrame, quote_analysis: QuoteAnalysis) -> DataFrame:
    """Return each non-empty ``record`` without its line terminator, along with an ``is_header`` flag.

    The input splits must match those used for ``quote_analysis``. Records are eagerly checkpointed to the shared
    directory.
    """

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, line_batches in _group_by_split(batches):
            yield from _assemble_records(
                split, line_batches, quote_analysis.began_in(split)
            )

    schema = "file long, split long, seam long, is_header boolean, texts array<binary>"
    segments_df = materialize(
        lines_df.mapInArrow(assemble_partition, schema)
    ).selectExpr("*", "explode(texts) AS text")
    merged_df = aggregate_by(
        segments_df.filter("seam IS NOT NULL"),
        ["file", "seam"],
        is_header="bool_or(is_header)",
        text="array_join(sort_array(collect_list(struct(split, string(text) AS text))).text, '\\n')",
    )
    complete_df = segments_df.filter("seam IS NULL").selectExpr(
        "is_header", "string(text) AS text"
    )
    records_df = complete_df.union(merged_df.select(*complete_df.columns))
    return records_df.selectExpr(
        "is_header", "trim(TRAILING '\\r' FROM text) AS record"
    ).filter("record <> ''")
