"""Finding and rewriting stretches of text with DataFrame functions. Offsets count code points; ends are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cohortlens.llm.columns import let, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_spans(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, which must not be empty."""

    def as_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), match.alias("value")
        )

    def with_offsets(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(matches, prefix_scan(strides, lambda a, b: a + b), as_span)

    return let(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def with_fast_substring(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` cuts ``text`` in time proportional to the piece.

    ``substring`` walks UTF-8 from the beginning each time, which is quadratic for a long text with many spans.
    """

    def cutting(fixed_width: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            piece = substring(
                fixed_width, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        return body(excerpt)

    return let(encode(text, "UTF-32"), cutting)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """``text`` with ``replacement(span, width)`` in place of each span.

    Where spans overlap, ``width`` is what no earlier one covers, and a span that adds nothing is skipped.
    """

    def rewrite(
        ordered: Column, reaches: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        def up_to_end_of(span: Column, i: Column) -> Column:
            covered = coalesce(get(reaches, i - 1), lit(0))
            width = span["end"] - greatest(span["start"], covered)
            return when(
                width > 0,
                concat(excerpt(covered, span["start"]), replacement(span, width)),
            )

        return concat_ws(
            "",
            transform(ordered, up_to_end_of),
            excerpt(element_at(reaches, -1), length(text)),
        )

    def in_order(ordered: Column) -> Column:
        reaches = prefix_scan(transform(ordered, lambda span: span["end"]), greatest)
        return let(
            reaches,
            lambda bound: with_fast_substring(
                text, lambda excerpt: rewrite(ordered, bound, excerpt)
            ),
        )

    def earlier_or_longer_first(a: Column, b: Column) -> Column:
        return when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        )

    return when(
        size(spans) > 0, let(array_sort(spans, earlier_or_longer_first), in_order)
    ).otherwise(text)
