"""Test data builders. All students, scores and files are synthetic, and the malformed ones are intentional."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.operators.intake import REQUEST_DEFAULTS
from cohortlens.runtime import create_small_table
from cohortlens.schemas import FORM_FIELDS, INPUT_TABLES, PROFILES

Record = dict[str, Any]

START = datetime(2022, 6, 1)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        " Civil",
        "civil ",
        "a,b",
        '"',
        'say "hi"',
        "back\\slash\\",
    ),
    *("two\nlines", "cr\r\nlf", "lone\rreturn", "#hash", "it's"),
    *("M\u00e9ca", "Me\u0301ca", "\uff21", "\U0001f393", "x" * 5000),
]

PAYLOADS = [
    "{}",
    ' {"age": 21, "gender": "F", "income_category": "BPL", "avg_attendance": 41.5, "total_subjects_failed": 6} ',
    '{"age": "19", "is_orphan": " YES ", "has_guardian": 0, "avg_ia_score": " 1.25e1 ", "max_fee_delay": "+.5"}',
    '{"age": 3.0, "semesters_completed": "2.", "fee_defaults_count": 1e1, "total_counselor_visits": -2147483648}',
    '{"age": 3.5, "total_subjects_failed": 2147483648, "is_orphan": 2, "is_hosteler": 1.0, "avg_attendance": true}',
    '{"age": "3.00000000000000001", "semesters_completed": "1e-400", "fee_defaults_count": "0.0e-9"}',
    '{"age": "1.50e1", "semesters_completed": "500e-2", "fee_defaults_count": ".03E+2"}',
    '{"avg_attendance": "NaN", "min_attendance": "Infinity", "avg_fee_delay": "5d", "max_fee_delay": 1e999}',
    '{"avg_attendance": "0x1p3", "age": "\\u0661\\u0662", "avg_ia_score": "5\\n", "min_attendance": "\\t5"}',
    '{"age": [19], "is_orphan": {"value": true}, "avg_attendance": " ", "has_guardian": " "}',
    '{"age": null, "gender": "", "branch": " Mining ", "is_orphan": "", "income_category": "NA"}',
    '{"age": "bad", "age": 20, "avg_attendance": 50, "avg_attendance": null}',
    '{"age": 20, "age": "bad"}',
    '{"Age": "bad", "meta": {"age": "bad"}, "note": "\\"age\\": x", "_checksum": "1", "\\u0061ge": 22}',
    '{"avg_attendance": 1e300, "avg_ia_score": -1e300, "distance_from_home_km": 1.7e308}',
    None,
    "",
    " ",
    "null",
    "19",
    '"text"',
    '[{"age": 19}]',
    "{'age': 19}",
    "{age: 19}",
    '{"age": 19',
    '{"age": 19,}',
    '{"age": 019}',
    '{"age": NaN}',
    '{"age": 19} trailing',
    '{"age": 19}{"age": 20}',
    '{"age": 19},{"age": 20}',
    '{"age": 19},{"_checksum": "0"}]',
    '{}],"list":[{},{"age": 19}',
    '{"age": "19\t}',
    '{"age": [1\\], "age": 19}',
    '{"note": [1,], "age": 19}',
    '{"note": "raw\ttab"}',
]

UPLOADS = [
    ("plain.csv", "student_id,age,avg_attendance\nS1,19,55.5\nS1,19,55.5\n,22,30\n"),
    (
        "marked.csv",
        '\ufeff"age",is_orphan,"student_id"\r\n\r\n 20 , On ,"S,2"\r\n21,maybe,""\r\n',
    ),
    (
        "ragged.csv",
        'branch,age,remarks\nCivil\nCivil,19,fine,extra\n"open,19\n"say ""hi""",x,\n5" disk,20,\n,,\n \n',
    ),
    ("names.csv", "Age,age,age,min_attendance\n1,2,3,1e2\n"),
    (
        "complete.csv",
        ",".join(REQUEST_DEFAULTS)
        + "\n"
        + ",".join(map(str, REQUEST_DEFAULTS.values())),
    ),
    ("long.csv", 'remarks,age\n"' + 'a "" b, ' * 20_000 + '",23\n'),
    (
        "many lines.csv",
        "student_id,age\n"
        + "".join(f"S{line},{16 + line % 7}\n" for line in range(1001)),
    ),
    ("header only.csv", "\n\nage,gender\n"),
    ("blank.csv", "\ufeff\r\n\n"),
    ("empty.csv", ""),
    ("missing.csv", None),
    ("upper.CSV", "age\n19\n"),
    ("sheet.csv.xlsx", "age\n19\n"),
    (None, "age\n19\n"),
]


def profile(student_id: str, **changes: Any) -> Record:
    return (
        {name: REQUEST_DEFAULTS.get(name) for name in PROFILES.names}
        | {"student_id": student_id}
        | changes
    )


def past_student(
    student_id: str, dropped_out: bool | None = False, **changes: Any
) -> Record:
    return {
        "student_id": student_id,
        **REQUEST_DEFAULTS,
        "max_fee_delay": 0,
        "dropped_out": dropped_out,
    } | changes


def record(
    record_id: int, student_id: str, semester: int, day: float = 0, **changes: Any
) -> Record:
    return {
        "record_id": record_id,
        "student_id": student_id,
        "semester": semester,
        "attendance_pct": 80.0,
        "subject_scores": [20.0, 30.0],
        "fee_delay_days": 0,
        "library_visits_monthly": 5,
        "extracurricular_active": True,
        "counselor_visits": 0,
        "exit_event": False,
        "recorded_at": START + timedelta(days=day),
    } | changes


def score(
    score_id: int,
    student_id: str,
    probability: float | None,
    day: float = 0,
    model: str = "SVM",
) -> Record:
    return {
        "score_id": score_id,
        "student_id": student_id,
        "model_name": model,
        "probability": probability,
        "scored_at": START + timedelta(days=day),
    }


def request(
    request_id: int, payload: str | None, student_id: str | None = None
) -> Record:
    return {
        "request_id": request_id,
        "student_id": student_id,
        "payload": payload,
        "received_at": START,
    }


def form(form_id: int, day: float = 0, **changes: Any) -> Record:
    defaults = {name: REQUEST_DEFAULTS[name] for name in FORM_FIELDS.names} | {
        "avg_attendance": 75,
        "avg_ia_score": 25,
    }
    return {
        "form_id": form_id,
        **defaults,
        "submitted_at": START + timedelta(days=day),
    } | changes


def upload(upload_id: int, file_name: str | None, file_text: str | None) -> Record:
    return {
        "upload_id": upload_id,
        "file_name": file_name,
        "file_text": file_text,
        "uploaded_at": START,
    }


def table(spark: SparkSession, name: str, records: list[Record]) -> DataFrame:
    return create_small_table(spark, records, INPUT_TABLES[name])


def write_tables(folder: Path, **tables: list[Record]) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, records in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[name]))
        # Write to a hidden file and rename it, so a running stream never reads a partially written file.
        pq.write_table(arrow_table, table_dir / "_writing")
        (table_dir / "_writing").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def _random_background(rng: random.Random) -> Record:
    flags = (
        "is_orphan",
        "has_guardian",
        "is_first_gen",
        "is_hosteler",
        "on_scholarship",
    )
    return {
        "age": rng.randint(16, 22),
        "gender": rng.choice("MF"),
        "branch": rng.choice(["Computer Science", "Civil", "Mechanical", "Chemical"]),
        "income_category": rng.choice(["BPL", "LIG", "MIG"]),
        **{flag: rng.random() < 0.5 for flag in flags},
    }


def random_past_students(count: int, seed: int = 0) -> list[Record]:
    """Generate labeled students who are more likely to drop out when attendance and IA scores are low."""
    rng, students = random.Random(seed), []
    for i in range(count):
        attendance = rng.uniform(30, 100)
        ia_score = rng.uniform(8, 38)
        n_failed = rng.randint(0, 6)
        features = {
            "avg_attendance": attendance,
            "min_attendance": attendance - rng.uniform(0, 20),
            "avg_ia_score": ia_score,
            "total_subjects_failed": n_failed,
            "max_cumulative_backlog": n_failed,
            "max_fee_delay": rng.choice([0, 0, 30, 90]),
            "avg_library_visits": rng.uniform(0, 12),
        }
        dropped_out = attendance / 20 + ia_score / 8 + rng.gauss(0, 0.6) < 5.3
        students.append(
            past_student(f"P{i}", dropped_out, **_random_background(rng), **features)
        )
    return students


def build_edge_case_tables() -> dict[str, list[Record]]:
    """Build all seven input tables with nulls, duplicates, ties, boundary values, edge-case strings and key skew.

    One hot student ID accounts for about a third of the semester records and risk scores.
    """
    rng = random.Random(7)

    def maybe_inject_null(row: Record, *non_null_columns: str) -> Record:
        return (
            row
            | {rng.choice([name for name in row if name not in non_null_columns]): None}
            if rng.random() < 0.3
            else row
        )

    def shuffle_with_duplicates(rows: list[Record]) -> list[Record]:
        return rng.sample(
            rows + rng.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
        )

    ids = [
        "STU00001",
        "STU99999",
        "STU100000",
        "stu00001",
        "STU00001 ",
        "STU" + "9" * 19,
    ]
    ids += ["STU7\n", "\U0001f393", "\uff21"]
    ids += [f"STU{i:05d}" for i in range(2, 60)]
    prev_scores = [49.9, 50.0, 60.0]
    profiles = [
        maybe_inject_null(
            profile(
                student_id,
                **_random_background(rng),
                prev_academic_score=rng.choice(prev_scores),
            ),
            "student_id",
        )
        for student_id in ids
    ]
    for row, text in zip(profiles[::3], EDGE_CASE_TEXTS, strict=False):
        row["branch"] = text

    def sample_skewed_id() -> str:
        return ids[0] if rng.random() < 1 / 3 else rng.choice([*ids[:-3], "no profile"])

    subject_scores = [
        None,
        [],
        [None],
        [13.9, 14.0, None],
        [14.9, 15.0],
        [15.0, 15.1],
        [2.0, 3.5, 13.0],
        [40.0, 31.3, 22.2],
    ]
    records = [
        record(
            i,
            sample_skewed_id(),
            rng.choice([0, 1, 1, 2, 2, 3, 4, 5, 6, 8]),
            day=rng.choice([0, 0, 100, 214, 400]),
            attendance_pct=rng.choice(
                [-1.0, 49.9, 50.0, 59.9, 60.0, 72.3, 72.4, 104.5]
            ),
            subject_scores=rng.choice(subject_scores),
            fee_delay_days=rng.choice([-3, 0, 0, 60, 61]),
            exit_event=rng.random() < 0.15,
        )
        for i in range(400)
    ]
    probabilities = [None, 0.0, 0.2499, 0.25, 0.5, 0.5001, 0.75, 0.8745, 0.8755, 1.0]
    models = ["SVM", "KNN", "Other"]
    scores = [
        score(
            i,
            sample_skewed_id(),
            rng.choice(probabilities),
            rng.randrange(40) / 4,
            rng.choice(models),
        )
        for i in range(300)
    ]

    past_students = [
        maybe_inject_null(row, "student_id") for row in random_past_students(120)
    ]
    past_students += [past_student(f"filler {i}", i % 3 == 0) for i in range(60)]
    past_students += [
        past_student(f"odd {i}", True, branch=text, age=30 + i)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]

    forms = [
        form(
            i,
            rng.randrange(3),
            **_random_background(rng),
            avg_attendance=rng.choice([0, 35, 100, 101]),
        )
        | {
            "fee_defaults_count": rng.choice([0, 1, 10, 11]),
            "avg_ia_score": rng.choice([-1, 0, 22, 40]),
        }
        for i in range(80)
    ]
    return {
        "student_profiles": profiles,
        "semester_records": shuffle_with_duplicates(
            [
                maybe_inject_null(
                    row, "record_id", "student_id", "semester", "recorded_at"
                )
                for row in records
            ]
        ),
        "past_students": past_students,
        "risk_scores": shuffle_with_duplicates(scores),
        "scoring_requests": shuffle_with_duplicates(
            [
                request(i, payload, rng.choice([None, sample_skewed_id()]))
                for i, payload in enumerate(PAYLOADS)
            ]
        ),
        "form_submissions": shuffle_with_duplicates(
            [maybe_inject_null(row, "form_id", "submitted_at") for row in forms]
        ),
        "csv_uploads": [upload(i, *file) for i, file in enumerate(UPLOADS)],
    }
