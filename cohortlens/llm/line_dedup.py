"""Corpus-wide deduplication of repeated runs of lines, using only DataFrame functions.

Documents are split by content-defined chunking: a chunk ends at each local minimum of a rolling hash over the
line hashes. Boundaries depend only on nearby lines, so a shared block is split the same way wherever it appears.
The first pass removes duplicate chunks, but misses short blocks and the edges of long ones. A second pass finds
those in the remaining text, using sliding windows of lines whose digests are derived from the rolling hash.

Only digests are shuffled to find candidate duplicates. The few candidates are then compared byte by
byte, and every occurrence except the first is removed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from cohortlens.llm.columns import (
    document_key,
    let,
    private_name,
    prefix_scan,
    with_struct_fields,
)
from cohortlens.llm.hot_keys import find_duplicate_rows
from cohortlens.llm.staging import staging_area, materialise

# A line range (the ``place`` column) is packed into one long: first_line * _LINE_RANGE_BASE + n_lines.
_LINE_RANGE_BASE = 2**32


@dataclass(frozen=True)
class LineChunking:
    """Settings for splitting documents into chunks of lines.

    The rolling hash covers ``window`` lines. Chunks have at least ``min_lines`` lines and on average
    ``2 * min_lines - 1``; a run without a natural boundary, such as a single repeated line, is split every
    ``max_lines``. Chunks under ``min_bytes`` can repeat by chance and are ignored, so a sliding
    window has ``min_lines`` lines, extended as needed to reach ``min_bytes``.

    Unwrapped prose has a whole passage on one line, so a line of more than ``passage_words``
    space-separated words is also a chunk by itself; ``None`` disables this.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 8
    min_bytes: int = 32
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if not (1 <= self.window < 64 and 2 <= self.min_lines <= self.max_lines):
            raise ValueError(
                "The window must be 1 to 63 lines, and min_lines from 2 to max_lines."
            )


def _split_lines() -> Column:
    return split("text", "\n")


def _place(first_line: Column, n_lines: Column) -> Column:
    return first_line.cast("long") * _LINE_RANGE_BASE + n_lines


def _first_line(line_range: Column) -> Column:
    return shiftright(line_range, 32).cast("int")


def _n_lines(line_range: Column) -> Column:
    return (line_range % _LINE_RANGE_BASE).cast("int")


def _end_line(line_range: Column) -> Column:
    return _first_line(line_range) + _n_lines(line_range)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the window of line hashes ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return coalesce(
            shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits)),
            lit(0),
        )

    def hash_window(line_hash: Column, i: Column) -> Column:
        preceding = (rotate_left(get(hashes, i - lag), lag) for lag in range(1, window))
        return reduce(lambda acc, term: acc.bitwiseXOR(term), preceding, line_hash)

    return transform(hashes, hash_window)


def _rolling_line_hashes(lines: Column, window: int) -> Column:
    return let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window),
    )


def _map_intervals(
    starts: Column, end: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of consecutive starts, pairing the last start with ``end``."""
    return let(
        starts,
        lambda arr: transform(
            arr, lambda start, i: func(start, coalesce(get(arr, i + 1), end))
        ),
    )


def chunk_ranges(lines: Column, chunking: LineChunking) -> Column:
    """Split an array of lines into chunks and return their packed line ranges."""
    n_lines = size(lines)
    min_lines = chunking.min_lines

    def find_natural_starts(rolling_hashes: Column) -> Column:
        def start_after_minimum(value: Column, i: Column) -> Column:
            neighbours = [
                get(rolling_hashes, i + step)
                for step in range(1 - min_lines, min_lines)
                if step
            ]
            return when(
                (i + 1).between(min_lines, n_lines - min_lines)
                & (value < least(*neighbours)),
                i + 1,
            )

        return array_prepend(
            array_compact(transform(rolling_hashes, start_after_minimum)), 0
        )

    def split_at_max_lines(start: Column, end: Column) -> Column:
        return sequence(
            start, greatest(start, end - min_lines), lit(chunking.max_lines)
        )

    def multi_line_range(start: Column, end: Column) -> Column:
        return when(end - start >= min_lines, _place(start, end - start))

    def passage_range(line: Column, i: Column) -> Column:
        return when(
            substring_index(trim(line), " ", chunking.passage_words) != trim(line),
            _place(i, lit(1)),
        )

    starts = let(_rolling_line_hashes(lines, chunking.window), find_natural_starts)
    ranges = _map_intervals(
        flatten(_map_intervals(starts, n_lines, split_at_max_lines)),
        n_lines,
        multi_line_range,
    )
    return array_compact(
        concat(ranges, transform(lines, passage_range))
        if chunking.passage_words
        else ranges
    )


def _window_ranges(lines: Column, chunking: LineChunking) -> Column:
    """Return the shortest line ranges of at least ``min_lines`` and ``min_bytes`` that start or end at each line.

    Any run of at least that size is covered by the windows inside it, regardless of the surrounding lines.
    """
    min_lines = lit(chunking.min_lines)
    # Each extra line adds at least a line feed, which bounds the window length.
    extended_lengths = sequence(
        min_lines + 1, lit(max(chunking.min_lines, chunking.min_bytes) + 1)
    )

    def extend_window(has_min_bytes: Callable[[Column], Column]) -> Column:
        return when(
            ~has_min_bytes(min_lines),
            array_min(F.filter(extended_lengths, has_min_bytes)),
        )

    def build_windows(offsets: Column) -> Column:
        def windows_at(offset: Column, i: Column) -> Column:
            def has_bytes_after(n_lines: Column) -> Column:
                return get(offsets, i + n_lines) - offset > chunking.min_bytes

            def has_bytes_before(n_lines: Column) -> Column:
                return offset - get(offsets, i - n_lines) > chunking.min_bytes

            forward = _place(
                i,
                when(has_bytes_after(min_lines), min_lines).otherwise(
                    extend_window(has_bytes_after)
                ),
            )
            # A backward window of exactly ``min_lines`` is already emitted as the forward window of its first line.
            backward = let(
                extend_window(has_bytes_before),
                lambda n_lines: _place(i - n_lines, n_lines),
            )
            return array(forward, backward)

        return array_compact(flatten(transform(offsets, windows_at)))

    end_offsets = prefix_scan(
        transform(lines, lambda line: octet_length(line) + 1), lambda a, b: a + b
    )
    return let(array_prepend(end_offsets, 0), build_windows)


def _extract_chunks(lines: Column, ranges: Column) -> Column:
    """Pair each line range with its text. Slicing before exploding avoids copying the document once per chunk."""

    def with_content(line_range: Column) -> Column:
        content = concat_ws(
            "\n", F.slice(lines, _first_line(line_range) + 1, _n_lines(line_range))
        )
        return struct(
            line_range.alias("place"), content.cast("binary").alias("content")
        )

    return transform(ranges, with_content)


def _collect_ranges_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("document").agg(collect_set("place").alias("places"))


def _digest_struct(line_range: Column, content: Column) -> Column:
    return struct(line_range.alias("place"), xxhash64(content).alias("digest"))


def _chunk_digests(lines: Column, chunking: LineChunking) -> Column:
    chunks = _extract_chunks(lines, chunk_ranges(lines, chunking))
    eligible_chunks = F.filter(
        chunks, lambda chunk: length(chunk["content"]) >= chunking.min_bytes
    )
    return transform(
        eligible_chunks, lambda chunk: _digest_struct(chunk["place"], chunk["content"])
    )


def _window_digests(lines: Column, chunking: LineChunking) -> Column:
    """Compute each window's digest from the rolling hashes inside it, which avoids concatenating its text."""
    min_lines = chunking.min_lines

    def hash_windows(hashes: Column) -> Column:
        def hash_window(window: Column) -> Column:
            return _digest_struct(
                window,
                F.slice(
                    hashes,
                    _first_line(window) + min_lines,
                    _n_lines(window) - min_lines + 1,
                ),
            )

        return transform(array_distinct(_window_ranges(lines, chunking)), hash_window)

    return let(_rolling_line_hashes(lines, min_lines), hash_windows)


def _filter_uncovered_windows(windows: Column, removed_chunks: Column) -> Column:
    """Drop windows contained in a removed chunk, since they also appear in that chunk's first occurrence."""

    def map_lines_to_chunks(sorted_ranges: Column) -> Column:
        def expand_range(line_range: Column, i: Column) -> Column:
            gap = _first_line(line_range) - coalesce(
                _end_line(get(sorted_ranges, i - 1)), lit(0)
            )
            return concat(
                array_repeat(lit(None).cast("int"), gap),
                array_repeat(i, _n_lines(line_range)),
            )

        return flatten(transform(sorted_ranges, expand_range))

    def drop_covered(chunk_by_line: Column) -> Column:
        def is_uncovered(window: Column) -> Column:
            first = _first_line(window["place"])
            last = _end_line(window["place"]) - 1
            return coalesce(
                get(chunk_by_line, first) != get(chunk_by_line, last), lit(True)
            )

        return F.filter(windows, is_uncovered)

    multi_line_chunks = sort_array(
        F.filter(removed_chunks, lambda line_range: _n_lines(line_range) > 1)
    )
    return when(removed_chunks.isNull(), windows).otherwise(
        let(let(multi_line_chunks, map_lines_to_chunks), drop_covered)
    )


def _find_duplicate_occurrences(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the ``document`` and ``place`` of each ``digests`` row whose content duplicates an earlier row's."""
    candidates = find_duplicate_rows(
        digests, ["digest"], struct("document", "place")
    ).select("document", "place")
    candidate_contents = texts.join(
        _collect_ranges_by_document(candidates), "document"
    ).select(
        "document",
        inline(
            let(_split_lines(), lambda lines: _extract_chunks(lines, col("places")))
        ),
    )
    first_occurrences = candidate_contents.groupBy("content").agg(
        F.min(struct("document", "place")).alias("first")
    )
    return candidates.join(
        first_occurrences.select("first.*"), ["document", "place"], "left_anti"
    )


def find_repeated_ranges(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> tuple[DataFrame, DataFrame]:
    """Return (``document``, ``place``) rows for the duplicate chunks and for the duplicate windows they don't cover."""
    texts = docs.select(document_key().alias("document"), "text")

    def compute_digests(lines: Column) -> Column:
        chunks = _chunk_digests(lines, chunking)
        windows = _window_digests(lines, chunking)
        return array(struct(chunks.alias("chunks"), windows.alias("windows")))

    with staging_area(docs.sparkSession) as stage:
        digests = stage(
            texts.select("document", inline(let(_split_lines(), compute_digests)))
        )
        chunks = materialise(
            _find_duplicate_occurrences(
                texts, digests.select("document", inline("chunks"))
            )
        )
        joined = digests.join(_collect_ranges_by_document(chunks), "document", "left")
        windows = stage(
            joined.select(
                "document",
                inline(_filter_uncovered_windows(col("windows"), col("places"))),
            )
        )
        return chunks, materialise(_find_duplicate_occurrences(texts, windows))


def remove_repeated_lines(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and list their zero-based line numbers in ``removed_lines``.

    Every repeated run of at least ``min_lines`` lines and ``min_bytes`` bytes is removed in full.
    Occurrences are ordered by ``doc_id`` (nulls first), then by line, and the first occurrence of any line is kept.
    Lines are split on line feeds and compared byte for byte. Null and empty texts are unchanged, and a text
    that loses all its lines becomes empty. Rows with the same id and text count as one document and get the same
    result. Texts are never truncated, and run time grows with their line count. Empty input gives empty output.
    """
    key_col = private_name("document")
    ranges_col = private_name("places")
    keyed = docs.withColumn(key_col, document_key())
    duplicates = DataFrame.union(*find_repeated_ranges(docs, chunking))

    def to_line_numbers(line_range: Column) -> Column:
        return sequence(_first_line(line_range), _end_line(line_range) - 1)

    def rebuild_text(lines: Column) -> Column:
        retained_lines = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return concat_ws("\n", transform(retained_lines, lambda i: lines[i]))

    removed_lines = sort_array(
        array_distinct(flatten(transform(ranges_col, to_line_numbers)))
    )
    cleaned = struct(
        # Read doc_id from the join key, so that a table of ids and texts is shuffled only once for both joins.
        col(key_col)["doc_id"].alias("doc_id"),
        when(col(ranges_col).isNull(), col("text"))
        .otherwise(let(_split_lines(), rebuild_text))
        .alias("text"),
        coalesce(removed_lines, array().cast("array<int>")).alias("removed_lines"),
    )
    joined = keyed.join(
        _collect_ranges_by_document(duplicates).toDF(key_col, ranges_col),
        key_col,
        "left",
    )
    return with_struct_fields(joined, cleaned).drop(key_col, ranges_col)
