"""Explicit schemas for the input tables and published outputs. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``schema``, in the given order."""
    return StructType([schema[name] for name in names])


_STUDENT = build_schema(student_id=TEXT)

_BACKGROUND = build_schema(
    age=INT,
    gender=TEXT,
    branch=TEXT,
    is_orphan=FLAG,
    has_guardian=FLAG,
    is_first_gen=FLAG,
    income_category=TEXT,
    is_hosteler=FLAG,
    on_scholarship=FLAG,
)

_ADMISSION = build_schema(
    _BACKGROUND, distance_from_home_km=DOUBLE, prev_academic_score=DOUBLE
)

PROFILES = build_schema(_STUDENT, _ADMISSION)

SEMESTER_RECORDS = build_schema(
    record_id=LONG,
    student_id=TEXT,
    semester=INT,
    attendance_pct=DOUBLE,
    subject_scores=ArrayType(DOUBLE),
    fee_delay_days=INT,
    library_visits_monthly=INT,
    extracurricular_active=FLAG,
    counselor_visits=INT,
    exit_event=FLAG,
    recorded_at=TIMESTAMP,
)

HISTORY = build_schema(
    student_id=TEXT,
    semester=INT,
    attendance_pct=DOUBLE,
    num_subjects=INT,
    avg_ia_score=DOUBLE,
    min_ia_score=DOUBLE,
    subjects_failed=INT,
    cumulative_backlog=LONG,
    fee_paid_on_time=FLAG,
    fee_delay_days=INT,
    fee_defaulted=FLAG,
    library_visits_monthly=INT,
    extracurricular_active=FLAG,
    counselor_visits=INT,
    dropped_out=FLAG,
)

FEATURE_TABLE = build_schema(
    PROFILES,
    avg_attendance=DOUBLE,
    min_attendance=DOUBLE,
    latest_attendance=DOUBLE,
    avg_ia_score=DOUBLE,
    min_ia_score_overall=DOUBLE,
    total_subjects_failed=LONG,
    max_cumulative_backlog=LONG,
    fee_defaults_count=LONG,
    avg_fee_delay=DOUBLE,
    max_fee_delay=INT,
    avg_library_visits=DOUBLE,
    extracurricular_rate=DOUBLE,
    total_counselor_visits=LONG,
    semesters_completed=INT,
    dropped_out=FLAG,
)

RISK_SCORES = build_schema(
    score_id=LONG,
    student_id=TEXT,
    model_name=TEXT,
    probability=DOUBLE,
    scored_at=TIMESTAMP,
)

SCORING_REQUESTS = build_schema(
    request_id=LONG, student_id=TEXT, payload=TEXT, received_at=TIMESTAMP
)

REQUEST_FIELDS = build_schema(
    _ADMISSION,
    avg_attendance=DOUBLE,
    min_attendance=DOUBLE,
    latest_attendance=DOUBLE,
    avg_ia_score=DOUBLE,
    min_ia_score_overall=DOUBLE,
    total_subjects_failed=INT,
    max_cumulative_backlog=INT,
    fee_defaults_count=INT,
    avg_fee_delay=DOUBLE,
    max_fee_delay=DOUBLE,
    avg_library_visits=DOUBLE,
    extracurricular_rate=DOUBLE,
    total_counselor_visits=INT,
    semesters_completed=INT,
)

UPLOAD_FIELDS = build_schema(_STUDENT, REQUEST_FIELDS)

FORM_FIELDS = build_schema(
    _BACKGROUND,
    avg_attendance=INT,
    avg_ia_score=INT,
    total_subjects_failed=INT,
    max_cumulative_backlog=INT,
    fee_defaults_count=INT,
    semesters_completed=INT,
)

FORM_SUBMISSIONS = build_schema(
    build_schema(form_id=LONG), FORM_FIELDS, submitted_at=TIMESTAMP
)

CSV_UPLOADS = build_schema(
    upload_id=LONG, file_name=TEXT, file_text=TEXT, uploaded_at=TIMESTAMP
)

ASSESSMENT = build_schema(
    _STUDENT, dropout_probability=DOUBLE, risk_tier=TEXT, counseling_track=TEXT
)

RISK_PROFILE = select_fields(
    PROFILES,
    "age",
    "branch",
    "is_orphan",
    "has_guardian",
    "is_first_gen",
    "income_category",
)

RISK_HISTORY = select_fields(
    FEATURE_TABLE,
    "avg_attendance",
    "avg_ia_score",
    "fee_defaults_count",
    "semesters_completed",
)

RISK_TABLE = build_schema(ASSESSMENT, RISK_PROFILE, RISK_HISTORY)

FACTOR_VALUES = ArrayType(build_schema(factor=TEXT, value=DOUBLE))

SCORED_RISK_TABLE = build_schema(RISK_TABLE, top_risk_factors=FACTOR_VALUES)

DATASET_SUMMARY = build_schema(
    total_students=LONG,
    overall_dropout_rate=DOUBLE,
    orphan_dropout_rate=DOUBLE,
    first_gen_dropout_rate=DOUBLE,
    total_semester_records=LONG,
    features=ArrayType(TEXT),
)

RISK_SUMMARY = build_schema(
    total_students=LONG,
    tier_distribution=MapType(TEXT, LONG),
    track_distribution=MapType(TEXT, LONG),
    avg_dropout_prob=DOUBLE,
    critical_count=LONG,
    high_count=LONG,
)

MODEL_RESULTS = build_schema(
    model_name=TEXT,
    position=INT,
    n_train=LONG,
    n_test=LONG,
    tp=LONG,
    fp=LONG,
    fn=LONG,
    tn=LONG,
    accuracy=DOUBLE,
    precision=DOUBLE,
    recall=DOUBLE,
    f1_score=DOUBLE,
    roc_auc=DOUBLE,
    cv_f1_mean=DOUBLE,
    cv_f1_std=DOUBLE,
    is_best=FLAG,
)

CATEGORY_CODES = build_schema(
    column_name=TEXT, category=TEXT, code=INT, n_students=LONG
)

FEATURE_IMPORTANCE = build_schema(feature=TEXT, importance=DOUBLE, importance_rank=INT)

INPUT_TABLES = {
    "student_profiles": PROFILES,
    "semester_records": SEMESTER_RECORDS,
    "past_students": FEATURE_TABLE,
    "risk_scores": RISK_SCORES,
    "scoring_requests": SCORING_REQUESTS,
    "form_submissions": FORM_SUBMISSIONS,
    "csv_uploads": CSV_UPLOADS,
}
