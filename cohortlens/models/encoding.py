"""Encoding of the 24 features used by every model, stored unscaled in a single ``features`` array column."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal, lookup
from cohortlens.operators.frames import aggregate_by


@dataclass(frozen=True)
class CategoryCodes:
    """Integer codes for one categorical column. Unknown values map to the code of ``fallback``."""

    column: str
    codes: Mapping[str, int]
    fallback: str


# Alphabetically assigned codes for the standard categories, keyed by output feature name.
STANDARD_CODES = {
    "gender_enc": CategoryCodes("gender", {"F": 0, "M": 1}, fallback="M"),
    "income_enc": CategoryCodes(
        "income_category", {"BPL": 0, "HIG": 1, "LIG": 2, "MIG": 3}, fallback="MIG"
    ),
    "branch_enc": CategoryCodes(
        "branch",
        {
            "Chemical": 0,
            "Civil": 1,
            "Computer Science": 2,
            "Electrical": 3,
            "Electronics": 4,
            "Mechanical": 5,
        },
        fallback="Computer Science",
    ),
}

# Numeric and boolean features used as is, in model order. semesters_completed is excluded because it leaks the label.
PLAIN_FEATURES = (
    "age",
    "is_orphan",
    "has_guardian",
    "is_first_gen",
    "is_hosteler",
    "on_scholarship",
    "distance_from_home_km",
    "prev_academic_score",
    "avg_attendance",
    "min_attendance",
    "latest_attendance",
    "avg_ia_score",
    "min_ia_score_overall",
    "total_subjects_failed",
    "max_cumulative_backlog",
    "fee_defaults_count",
    "avg_fee_delay",
    "max_fee_delay",
    "avg_library_visits",
    "extracurricular_rate",
    "total_counselor_visits",
)

FEATURES = (*PLAIN_FEATURES, *STANDARD_CODES)

SOURCE_COLUMNS = (
    *PLAIN_FEATURES,
    *(category.column for category in STANDARD_CODES.values()),
)


@dataclass(frozen=True)
class Encoding:
    """A categorical encoding that uses either the standard codes or a ``learned`` lookup table of any size.

    ``fallbacks`` maps each column to the code used for values missing from the lookup table.
    """

    learned: DataFrame | None = None
    fallbacks: Mapping[str, int] = field(default_factory=dict)


STANDARD_ENCODING = Encoding()


def build_learned_encoding(codes_df: DataFrame) -> Encoding:
    """Build an encoding from learned category codes. Unseen values fall back to the most frequent category."""
    most_frequent_df = aggregate_by(
        codes_df, ["column_name"], code="min(struct(-n_students, code)).code"
    )
    return Encoding(codes_df, dict(most_frequent_df.collect()))


def no_nulls_predicate(students_df: DataFrame) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in students_df.columns)


def filter_complete_rows(students_df: DataFrame) -> DataFrame:
    """Keep the rows without nulls, which are the ones used for training. The predicate is pushed down to the scan."""
    return students_df.filter(no_nulls_predicate(students_df))


def with_features(
    students_df: DataFrame, encoding: Encoding = STANDARD_ENCODING
) -> DataFrame:
    """Add the ``features`` array column. All source columns must be non-null."""
    df, encoded_exprs = students_df, {}
    for name, spec in STANDARD_CODES.items():
        if encoding.learned is None:
            encoded_exprs[name] = lookup(
                spec.column, spec.codes, spec.codes[spec.fallback]
            )
        else:
            codes_df = encoding.learned.filter(f"column_name = {literal(spec.column)}")
            df = df.join(
                codes_df.select("category", "code").toDF(spec.column, f"_{name}"),
                spec.column,
                "left",
            )
            encoded_exprs[name] = (
                f"coalesce(_{name}, {encoding.fallbacks.get(spec.column, 0)})"
            )
    features_sql = ", ".join(
        f"CAST({encoded_exprs.get(name, name)} AS DOUBLE)" for name in FEATURES
    )
    return df.selectExpr(
        *(f"`{name}`" for name in students_df.columns),
        f"array({features_sql}) AS features",
    )


def select_training_rows(
    students_df: DataFrame, encoding: Encoding = STANDARD_ENCODING
) -> DataFrame:
    """Select the ID, label and ``features`` from student rows that contain no nulls."""
    return with_features(students_df, encoding).select(
        "student_id", "dropped_out", "features"
    )


def unpack_feature_exprs(array_col: str = "features") -> list[str]:
    """Return select expressions that unpack an array column into one named column per feature."""
    return [f"{array_col}[{index}] AS {name}" for index, name in enumerate(FEATURES)]
