"""Jobs that parse and validate incoming JSON requests, short forms and CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.models.encoding import unpack_feature_exprs
from cohortlens.operators import intake
from cohortlens.plans import inputs
from cohortlens.schemas import REQUEST_FIELDS
from cohortlens.sources.store import Store
from cohortlens.sources.tables import read_table


def store_requests(store: Store, data_dir: str) -> DataFrame:
    """Write valid requests with their typed fields, and quarantine invalid ones with their payload and errors."""
    return inputs.write_by_validity(
        store, "checked_requests", inputs.load_parsed_requests(store.spark, data_dir)
    )


def store_forms(store: Store, data_dir: str) -> DataFrame:
    """Write valid forms, and quarantine invalid ones with their errors."""
    return inputs.write_by_validity(
        store, "checked_forms", inputs.checked_forms(store.spark, data_dir)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each JSON request against the request schema and report the fields that cannot be cast."""
    return store_requests(Store(spark, output_dir), data_dir).select(
        "request_id", "is_valid", "errors"
    )


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid request to a typed row, filling missing fields with their defaults."""
    valid_df = inputs.load_parsed_requests(spark, data_dir).filter(intake.IS_ACCEPTED)
    return intake.fill_defaults(valid_df).selectExpr(
        "request_id", *REQUEST_FIELDS.names, "n_defaulted"
    )


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded CSV files into one typed table. Columns and their order may differ between files."""
    return inputs.load_upload_lines(spark, data_dir)


def audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the acceptance status, size and missing required columns of each upload."""
    return intake.audit_files(read_table(spark, data_dir, "csv_uploads"))


def validate_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each short form against the allowed ranges and values and report the invalid fields."""
    return store_forms(Store(spark, output_dir), data_dir).select(
        "form_id", "is_valid", "errors"
    )


def form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid short form into the 24 model features, imputing those the form does not collect."""
    return inputs.load_encoded_forms(spark, data_dir).selectExpr(
        "form_id", *unpack_feature_exprs()
    )


def assign_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential student ids to anonymous forms, continuing from the existing profile ids."""
    return intake.number_new_students(
        read_table(spark, data_dir, "form_submissions"),
        read_table(spark, data_dir, "student_profiles"),
    )
