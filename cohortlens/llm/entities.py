"""PII entity types and detection of their mentions in text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.columns import let
from cohortlens.llm.spans import find_spans


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_digits(value), passes_luhn_check)


@dataclass(frozen=True)
class EntityType:
    """A type of PII, detected as matches of the Java regex ``pattern`` that pass ``is_valid``.

    Matches with the same ``identity`` refer to the same entity. ``hint`` is a cheaper prefilter pattern that every
    match contains; texts without it are not searched.
    """

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time linear
# and stack depth constant on very long runs of letters or digits.
DEFAULT_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ip_address,
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _digits),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda v: length(_digits(v)).between(9, 15),
        _digits,
    ),
)


def find_mentions(
    text: Column, entity_types: Sequence[EntityType] = DEFAULT_ENTITY_TYPES
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``entity`` of each mention in a non-null text.

    Mentions are ordered by entity type, then by start. Each type is searched independently, so mentions of
    different types may overlap. A match that fails validation is dropped entirely. ``entity`` is a hash, which keeps
    raw values out of intermediate tables.
    """

    def find_mentions_of_type(entity_type: EntityType) -> Column:
        def to_mention(match: Column) -> Column:
            return struct(
                lit(entity_type.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.hex(
                    xxhash64(
                        lit(entity_type.name), entity_type.identity(match["value"])
                    )
                ).alias("entity"),
            )

        prefiltered = when(text.rlike(entity_type.hint), text).otherwise("")
        matches = let(prefiltered, lambda x: find_spans(x, entity_type.pattern))
        return transform(
            F.filter(matches, lambda match: entity_type.is_valid(match["value"])),
            to_mention,
        )

    return concat(*map(find_mentions_of_type, entity_types))
