"""Helpers for rendering Python values as Spark SQL expressions."""

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral

Scalar = str | bool | int | float | None


def literal(value: Scalar) -> str:
    """Render a value as a typed SQL literal. Floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Also escape braces so that Spark does not apply variable substitution to ${name}.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def literal_list(values: Iterable[Scalar]) -> str:
    """Render comma-separated literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def numeric_array_literal(values: Iterable[int | float], element_type: str) -> str:
    """Render a large numeric array as one delimited string, which Spark plans far faster than a list of literals."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def lookup(key: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None) -> str:
    """Build a CASE expression that looks up ``key`` in a small ``mapping``, falling back to ``default``."""
    if not mapping:
        return literal(default)
    cases = " ".join(
        f"WHEN {key} <=> {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {cases} ELSE {literal(default)} END"


def concat_matching_names(conditions: Mapping[str, str], separator: str = ",") -> str:
    """Concatenate the names whose condition is true, in input order. Evaluates to an empty string if none match."""
    parts = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {parts})"
