"""Early-warning model that uses only data available at the start of a student's programme.

The full feature table aggregates over the same semesters that define the label, and this
target leakage inflates the metrics of any model trained on it. This model uses the profile
and the first two semesters, and is tested on later intakes than it was trained on.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from cohortlens.functions.numeric import logistic
from cohortlens.functions.sql import literal
from cohortlens.operators.cohort_rates import INCOME_BANDS
from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.operators.history import (
    PROGRAMME_SEMESTERS,
    get_current_semesters,
    aggregate_student_features,
)
from cohortlens.operators.intake import REQUEST_DEFAULTS
from cohortlens.runtime import materialize

EARLY_SEMESTERS = 2
FIRST_TEST_YEAR = 2023

# Numeric inputs are clamped to these plausible ranges so that data entry errors cannot distort the fit.
INPUT_RANGES = {
    "age": (15, 25),
    "distance_from_home_km": (0, 500),
    "prev_academic_score": (0, 100),
    "avg_attendance": (0, 100),
    "min_attendance": (0, 100),
    "latest_attendance": (0, 100),
    "avg_ia_score": (0, 40),
    "min_ia_score_overall": (0, 40),
    "total_subjects_failed": (0, 20),
    "fee_defaults_count": (0, 10),
    "avg_fee_delay": (0, 180),
    "avg_library_visits": (0, 30),
    "extracurricular_rate": (0, 1),
    "total_counselor_visits": (0, 20),
}
INPUT_FLAGS = (
    "is_orphan",
    "has_guardian",
    "is_first_gen",
    "is_hosteler",
    "on_scholarship",
)


def _input_exprs() -> list[str]:
    """Return SQL expressions for the model inputs, imputing nulls with the scoring request defaults."""

    def impute(name: str) -> str:
        return f"coalesce({name}, {literal(REQUEST_DEFAULTS[name])})"

    numeric_exprs = [
        f"least(greatest({impute(name)}, {low}), {high})"
        for name, (low, high) in INPUT_RANGES.items()
    ]
    income_band_exprs = [
        f"income_category <=> {literal(band)}" for band in INCOME_BANDS
    ]
    return [
        f"double({expr})"
        for expr in [*numeric_exprs, *map(impute, INPUT_FLAGS), *income_band_exprs]
    ]


def build_early_cohort(
    profiles_df: DataFrame,
    records_df: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Build the label, early ``inputs`` and ``split`` (by year of first record) for students who reached semester 2."""
    early_features_df = aggregate_student_features(
        get_current_semesters(
            records_df.filter(f"semester BETWEEN 1 AND {EARLY_SEMESTERS}")
        )
    )
    eligible_df = early_features_df.filter(
        f"semesters_completed = {EARLY_SEMESTERS}"
    ).drop("dropped_out")
    outcomes_df = aggregate_by(
        records_df,
        ["student_id"],
        dropped_out=f"max(semester) < {PROGRAMME_SEMESTERS}",
        split=f"IF(year(min(recorded_at)) >= {first_test_year}, 'test', 'train')",
    )
    return (
        eligible_df.join(outcomes_df, "student_id")
        .join(profiles_df, "student_id")
        .selectExpr(
            "student_id",
            "dropped_out",
            "split",
            "avg_attendance AS early_attendance",
            f"array({', '.join(_input_exprs())}) AS inputs",
        )
    )


def fit_and_score(cohort_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on an early cohort's train split and add ``dropout_probability`` to all rows."""
    cohort_df = materialize(cohort_df)
    train_df = cohort_df.filter("split = 'train'").selectExpr(
        "inputs", "double(dropped_out) AS label"
    )
    n_students, n_dropouts = aggregate_by(
        train_df, n_students="count(*)", n_leavers="count_if(label = 1)"
    ).first()
    if n_dropouts in (0, n_students):
        # Fall back to a Laplace-smoothed base rate when the training data is empty or has a single class.
        probability_expr = literal((n_dropouts + 1) / (n_students + 2))
    else:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("inputs"))
        )
        terms = [
            f"{literal(weight)} * inputs[{index}]"
            for index, weight in enumerate(model.coefficients.toArray())
        ]
        probability_expr = logistic(" + ".join([*terms, literal(model.intercept)]))
    return with_columns(cohort_df, dropout_probability=probability_expr).drop("inputs")
