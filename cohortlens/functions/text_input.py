"""SQL expressions for parsing scalars, JSON objects and CSV lines. Malformed input returns null and never raises."""

from collections.abc import Sequence

from pyspark.sql.types import DataType

from cohortlens.functions.sql import literal_list
from cohortlens.schemas import DOUBLE, FLAG, INT, TEXT

# Accepted boolean strings (case-insensitive).
TRUE_WORDS = ("true", "1", "yes", "y", "t", "on")
FALSE_WORDS = ("false", "0", "no", "n", "f", "off")

# Stricter than a cast, which also accepts NaN, Infinity, 5d and hexadecimal.
_DECIMAL_NUMBER = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Matches a quoted field (inner quotes doubled), an unquoted field, or an empty field.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def to_flag(text: str) -> str:
    normalised = f"lower(trim({text}))"
    return f"CASE WHEN {normalised} IN ({literal_list(TRUE_WORDS)}) THEN true WHEN {normalised} IN ({literal_list(FALSE_WORDS)}) THEN false END"


def to_double(text: str) -> str:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{_DECIMAL_NUMBER}' AND abs({number}) < double('inf'), {number}, NULL)"


def to_int(text: str) -> str:
    """Parse a 32-bit integer, accepting integral decimals such as ``3.0`` and ``1.5e1``.

    The integer check uses the digit string, because casting to double would round off a tiny fractional part.
    """
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    n_significant = (
        f"nullif(length(trim(TRAILING '0' FROM replace({mantissa}, '.'))), 0)"
    )
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.+)') AS DOUBLE), 0)"
    is_integer = f"coalesce({n_significant} - length(substring_index({mantissa}, '.', 1)) <= {exponent}, true)"
    number = f"coalesce(try_cast({text} AS INT), IF({is_integer}, try_cast(try_cast({text} AS DOUBLE) AS INT), NULL))"
    return f"IF({text} RLIKE r'{_DECIMAL_NUMBER}', {number}, NULL)"


def cast_text(text: str, data_type: DataType) -> str:
    """Cast ``text`` to ``data_type``. Strings pass through unchanged, except that an empty string becomes null."""
    if data_type == TEXT:
        return f"IF({text} = '', NULL, {text})"
    return {FLAG: to_flag, DOUBLE: to_double, INT: to_int}[data_type](text)


def parse_json_fields(document: str, field_names: Sequence[str]) -> str:
    """Parse the given top-level JSON fields into a struct of strings, wrapped in a one-element array.

    The struct is null unless the document is exactly one JSON object. ``from_json`` ignores anything after
    the first value, so the document is parsed in a three-element list, between two sentinels holding a checksum
    that it cannot contain. The corrupt-record column exposes errors that the parser recovered from.
    """
    checksum = f"CAST(xxhash64({document}) AS STRING)"
    sentinel = f"""concat('{{"_checksum":"', {checksum}, '"}}')"""
    fields_ddl = ", ".join(f"{name}: STRING" for name in [*field_names, "_checksum"])
    parsed = f"""from_json(concat('{{"list":[', {sentinel}, ',', {document}, ',', {sentinel}, ']}}'),
                           'list ARRAY<STRUCT<{fields_ddl}>>, corrupt STRING',
                           map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                               'columnNameOfCorruptRecord', 'corrupt'))"""
    sentinels_match = " AND ".join(
        f"get(json.list, {index})._checksum = {checksum}" for index in (0, 2)
    )
    is_valid = f"json.corrupt IS NULL AND size(json.list) = 3 AND {sentinels_match}"
    return f"transform(array({parsed}), json -> IF({is_valid}, json.list[1], NULL))"


def split_lines(text: str) -> str:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    return rf"array_remove(split(regexp_replace({text}, r'\A\x{{FEFF}}', ''), r'\r?\n'), '')"


def parse_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields. Evaluates to null if a quoted field is not properly closed."""
    unquoted = """IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                     WHEN {line} RLIKE r'\A{_CSV_CELL}(?:,{_CSV_CELL})*+\z'
                     THEN transform(regexp_extract_all({line} || ',', r'({_CSV_CELL}),'), cell -> {unquoted}) END"""
