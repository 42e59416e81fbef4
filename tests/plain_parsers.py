"""Reference parsers for requests and uploads, using the standard ``json`` and ``csv`` modules to verify the Spark jobs."""

import csv
import json
import math
from fractions import Fraction
from typing import Any

from pyspark.sql.types import StructType

from cohortlens.schemas import FLAG, INT, REQUEST_FIELDS, TEXT, UPLOAD_FIELDS

_BOOLEAN_VALUES = dict.fromkeys("true 1 yes y t on".split(), True) | dict.fromkeys(
    "false 0 no n f off".split(), False
)


def _convert(value: Any, data_type: Any) -> Any:
    if value is None or value == "":
        return None
    if data_type == TEXT:
        return value
    text = str(value).strip(" ").lower()
    if data_type == FLAG:
        return _BOOLEAN_VALUES[text]
    if set(text) - set("0123456789+-.e") or not math.isfinite(number := float(text)):
        raise ValueError(text)
    if data_type == INT and not (
        Fraction(text).denominator == 1 and -(2**31) <= number < 2**31
    ):
        raise ValueError(text)
    return int(number) if data_type == INT else number


def _convert_fields(values: dict[str, Any], schema: StructType) -> dict[str, Any]:
    row, errors = dict.fromkeys(schema.names), []
    for field in schema:
        try:
            row[field.name] = _convert(values.get(field.name), field.dataType)
        except (KeyError, ValueError):
            errors.append(field.name)
    return row | {"errors": ",".join(sorted(errors))}


def parse_payload(payload: str | None) -> dict[str, Any]:
    try:
        parsed = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return dict.fromkeys(REQUEST_FIELDS.names) | {"errors": "payload"}
    return _convert_fields(parsed, REQUEST_FIELDS)


def split_file_lines(text: str | None) -> list[str]:
    return [
        line
        for line in (text or "")
        .removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .split("\n")
        if line
    ]


def cells(line: str) -> list[str] | None:
    csv.field_size_limit(max(csv.field_size_limit(), len(line)))
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def parse_upload(upload: dict[str, Any]) -> list[dict[str, Any]]:
    lines = (
        split_file_lines(upload["file_text"])
        if (upload["file_name"] or "").endswith(".csv")
        else []
    )
    rows = []
    for row_no, line in enumerate(lines[1:], start=1):
        header, values = cells(lines[0]), cells(line)
        if values is None or len(values) > len(header):
            fields = dict.fromkeys(UPLOAD_FIELDS.names) | {"errors": "shape"}
        else:
            fields = _convert_fields(
                dict(reversed(list(zip(header, values, strict=False)))), UPLOAD_FIELDS
            )
        rows.append({"upload_id": upload["upload_id"], "row_no": row_no, **fields})
    return rows
