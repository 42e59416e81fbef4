"""Parse JSON requests, short forms and uploaded CSV files into typed, complete student rows.

Each parser adds an ``errors`` column listing the invalid fields in alphabetical order,
or the empty string for a valid row. Invalid input never raises an exception.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlens.functions import labels
from cohortlens.functions.sql import (
    Scalar,
    literal_list,
    literal,
    concat_matching_names,
)
from cohortlens.functions.text_input import (
    cast_text,
    parse_csv_line,
    parse_json_fields,
    split_lines,
)
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.ranking import number_rows
from cohortlens.schemas import FORM_FIELDS, REQUEST_FIELDS, UPLOAD_FIELDS

IS_ACCEPTED = "errors = ''"

# Default values for omitted request fields.
REQUEST_DEFAULTS: Mapping[str, Scalar] = {
    "age": 18,
    "gender": "M",
    "branch": "Computer Science",
    "is_orphan": False,
    "has_guardian": True,
    "is_first_gen": False,
    "income_category": "MIG",
    "is_hosteler": False,
    "on_scholarship": False,
    "distance_from_home_km": 20.0,
    "prev_academic_score": 65.0,
    "avg_attendance": 75.0,
    "min_attendance": 60.0,
    "latest_attendance": 70.0,
    "avg_ia_score": 25.0,
    "min_ia_score_overall": 15.0,
    "total_subjects_failed": 0,
    "max_cumulative_backlog": 0,
    "fee_defaults_count": 0,
    "avg_fee_delay": 0.0,
    "max_fee_delay": 0.0,
    "avg_library_visits": 5.0,
    "extracurricular_rate": 0.5,
    "total_counselor_visits": 0,
    "semesters_completed": 1,
}

# Short-format forms and uploads use a larger default distance from home.
SHORT_FORMAT_DEFAULTS: Mapping[str, Scalar] = {
    **REQUEST_DEFAULTS,
    "distance_from_home_km": 50.0,
}

# Expressions that impute the features the short formats do not collect.
STUDY_PROXIES = {
    "min_attendance": "avg_attendance * 0.7D",
    "latest_attendance": "avg_attendance * 0.9D",
    "min_ia_score_overall": "avg_ia_score * 0.6D",
}
FEE_PROXIES = {
    "avg_fee_delay": "fee_defaults_count * 15D",
    "max_fee_delay": "fee_defaults_count * 30D",
}

# Validation rules for the short form. Ranges are inclusive; boolean fields only need to be non-null.
FORM_RANGES = {
    "age": (15, 25),
    "avg_attendance": (0, 100),
    "avg_ia_score": (0, 40),
    "total_subjects_failed": (0, 20),
    "max_cumulative_backlog": (0, 20),
    "fee_defaults_count": (0, 10),
    "semesters_completed": (1, 6),
}
FORM_CHOICES = {
    "gender": ("M", "F"),
    "income_category": ("BPL", "LIG", "MIG", "HIG"),
    "branch": (
        "Chemical",
        "Civil",
        "Computer Science",
        "Electrical",
        "Electronics",
        "Mechanical",
    ),
}

# Columns expected in an upload's header.
REQUIRED_UPLOAD_COLUMNS = (
    "age",
    "gender",
    "branch",
    "is_orphan",
    "has_guardian",
    "is_first_gen",
    "income_category",
    "avg_attendance",
    "avg_ia_score",
    "total_subjects_failed",
    "fee_defaults_count",
    "semesters_completed",
)

LINES_PER_CHUNK = 500

_IS_CSV = "endswith(file_name, '.csv')"


def _cast_fields(df: DataFrame, schema: StructType, parse_error: str) -> DataFrame:
    """Replace the ``raw`` struct of strings with columns cast to ``schema`` and ``errors`` (``parse_error`` if it is null)."""
    typed_df = df.selectExpr(
        "*", *(f"{cast_text(f'raw.{f.name}', f.dataType)} AS {f.name}" for f in schema)
    )
    error_conditions = {
        name: f"{name} IS NULL AND raw.{name} <> ''" for name in sorted(schema.names)
    }
    return typed_df.selectExpr(
        "*",
        f"IF(raw IS NULL, '{parse_error}', {concat_matching_names(error_conditions)}) AS errors",
    ).drop("raw")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` into typed columns, retaining the payload only for rejected rows.

    A payload that is not a single, strictly valid JSON object gets the error ``payload``.
    """
    # Exploding the single-element result stops Catalyst from inlining the parse expression into every field filter.
    parsed_df = requests.selectExpr(
        "*", f"explode({parse_json_fields('payload', REQUEST_FIELDS.names)}) AS raw"
    )
    return with_columns(
        _cast_fields(parsed_df, REQUEST_FIELDS, "payload"),
        payload=f"IF({IS_ACCEPTED}, NULL, payload)",
    )


def _split_into_lines(
    uploads: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each file into ``lines`` and parse its ``header``. A header with malformed quoting is split on every comma."""
    lines_df = uploads.selectExpr(
        "upload_id",
        "file_name",
        *passthrough_cols,
        f"{split_lines('file_text')} AS lines",
    )
    first_line_expr = "get(lines, 0)"
    return lines_df.selectExpr(
        "*",
        f"coalesce({parse_csv_line(first_line_expr)}, split({first_line_expr}, ',')) AS header",
    )


def split_uploads_into_chunks(
    uploads: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each ``.csv`` upload into chunks of lines that carry the header layout and can be parsed independently."""
    files_df = _split_into_lines(uploads.filter(_IS_CSV), passthrough_cols).selectExpr(
        "upload_id",
        *passthrough_cols,
        "size(header) AS width",
        f"transform(array({literal_list(UPLOAD_FIELDS.names)}), name -> int(array_position(header, name)) - 1) AS slots",
        "lines",
    )
    chunk_starts_expr = f"sequence(1, greatest(size(lines) - 1, 1), {LINES_PER_CHUNK})"
    chunks_expr = f"transform({chunk_starts_expr}, first -> struct(first, slice(lines, first + 1, {LINES_PER_CHUNK})))"
    return files_df.selectExpr(
        "upload_id",
        *passthrough_cols,
        "width",
        "slots",
        f"inline({chunks_expr}) AS (first_row_no, body)",
    )


def parse_upload_lines(
    chunks: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each line from :func:`split_uploads_into_chunks` into a typed row, mapping cells by its file's header.

    A line with more cells than its header or with malformed quoting gets the error ``shape``.
    """
    lines_df = chunks.selectExpr(
        "*", "posexplode_outer(body) AS (line_index, line)"
    ).drop("body")
    cells_df = lines_df.filter("line IS NOT NULL").selectExpr(
        "*", f"explode(array({parse_csv_line('line')})) AS cells"
    )
    struct_args = ", ".join(
        f"'{name}', get(cells, slots[{index}])"
        for index, name in enumerate(UPLOAD_FIELDS.names)
    )
    raw_df = cells_df.selectExpr(
        "upload_id",
        *passthrough_cols,
        "bigint(first_row_no + line_index) AS row_no",
        f"IF(array_size(cells) <= width, named_struct({struct_args}), NULL) AS raw",
    )
    return _cast_fields(raw_df, UPLOAD_FIELDS, "shape")


def audit_files(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``status`` and, for CSV files with a header, row and column counts and missing columns."""
    missing_columns_expr = concat_matching_names(
        {
            name: f"NOT array_contains(header, '{name}')"
            for name in REQUIRED_UPLOAD_COLUMNS
        }
    )
    files_df = _split_into_lines(
        with_columns(uploads, file_text=f"IF({_IS_CSV}, file_text, NULL)")
    )
    file_stats_df = files_df.selectExpr(
        "upload_id",
        f"coalesce({_IS_CSV}, false) AS is_csv",
        "IF(header IS NULL, NULL, size(lines) - 1L) AS n_rows",
        "array_size(header) AS n_columns",
        f"IF(header IS NULL, NULL, {missing_columns_expr}) AS missing_columns",
    )
    status_expr = """CASE WHEN NOT is_csv THEN 'not_csv' WHEN n_rows IS NULL THEN 'empty'
                     WHEN missing_columns <> '' THEN 'incomplete' ELSE 'ok' END"""
    return file_stats_df.selectExpr(
        "upload_id",
        f"{status_expr} AS status",
        "n_rows",
        "n_columns",
        "missing_columns",
    )


def validate_forms(forms: DataFrame) -> DataFrame:
    """Add ``errors``, listing the form fields that are null, out of range or not an allowed value."""
    rules = {name: f"{name} IS NOT NULL" for name in FORM_FIELDS.names}
    rules |= {
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in FORM_RANGES.items()
    }
    rules |= {
        name: f"{name} IN ({literal_list(choices)})"
        for name, choices in FORM_CHOICES.items()
    }
    error_conditions = {name: f"({rules[name]}) IS NOT TRUE" for name in sorted(rules)}
    return forms.selectExpr("*", f"{concat_matching_names(error_conditions)} AS errors")


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, Scalar] = REQUEST_DEFAULTS
) -> DataFrame:
    """Fill null or missing fields with their defaults and count them in ``n_defaulted``."""
    existing_cols = set(df.columns)
    source_exprs = {
        name: name if name in existing_cols else "NULL" for name in defaults
    }
    return with_columns(
        df,
        **{
            name: f"coalesce({source_exprs[name]}, {literal(value)})"
            for name, value in defaults.items()
        },
        n_defaulted=" + ".join(
            f"IF({expr} IS NULL, 1, 0)" for expr in source_exprs.values()
        ),
    )


def expand_short_uploads(upload_rows: DataFrame) -> DataFrame:
    """Fill defaults in short-format upload rows. The ``STUDY_PROXIES`` columns are always overwritten with estimates."""
    return with_columns(
        fill_defaults(upload_rows, SHORT_FORMAT_DEFAULTS), **STUDY_PROXIES
    )


def expand_forms(forms: DataFrame) -> DataFrame:
    """Expand valid short forms into full request rows using defaults and imputed features."""
    return with_columns(
        fill_defaults(forms, SHORT_FORMAT_DEFAULTS), **STUDY_PROXIES, **FEE_PROXIES
    )


def number_new_students(forms: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign sequential student numbers and IDs to forms in submission order, after the highest in ``profiles``."""
    max_student_no = aggregate_by(
        profiles, last=f"coalesce(max({labels.parse_student_number('student_id')}), 0)"
    ).first()["last"]
    submissions_df = number_rows(
        forms.select("submitted_at", "form_id").distinct(), ["submitted_at", "form_id"]
    )
    numbered_df = submissions_df.selectExpr(
        "form_id", f"position + {max_student_no} AS student_no"
    )
    return with_columns(numbered_df, student_id=labels.student_id("student_no"))
