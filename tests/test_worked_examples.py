"""Test jobs against hand-calculated results for a synthetic school of five students."""

import pytest

from cohortlens.catalog import JOBS
from tests.builders import form, past_student, profile, record, score, write_tables

SCHOOL_TABLES = {
    "student_profiles": [
        profile("A", is_orphan=True, is_first_gen=True, branch="Civil"),
        profile("B", income_category="BPL", branch="Civil"),
        profile(
            "C",
            age=20,
            is_first_gen=True,
            is_orphan=None,
            has_guardian=False,
            branch=None,
        ),
        profile("STU99998"),
        profile("STU123456 "),
    ],
    # A and C dropped out; B was retained. C's first record is corrected a day later.
    "semester_records": [
        record(1, "A", 1),
        record(2, "A", 2, day=200),
        record(3, "B", 6, day=300),
        record(4, "C", 1, attendance_pct=10.0),
        record(5, "C", 1, day=1, attendance_pct=55.0),
        record(6, "STU99998", 8, day=300),
        record(7, "STU123456 ", 0, day=300),
    ],
    "risk_scores": [
        score(1, "A", 0.1, day=1),
        score(2, "A", 0.5, day=2),
        score(3, "A", 0.8, day=3),
        score(4, "B", 0.9, day=1),
        score(5, "B", 0.2, day=1),
        score(6, "B", 0.6, day=301),
        score(7, "C", 0.2, day=5),
        score(8, "C", 0.25, day=6),
        score(9, "C", None, day=7),
        score(10, "STU99998", None),
    ],
    "form_submissions": [
        form(
            7,
            2,
            age=25,
            gender="F",
            branch="Civil",
            income_category="LIG",
            avg_attendance=50,
            fee_defaults_count=2,
        ),
        form(8, 1, age=26, branch="civil", is_orphan=None, semesters_completed=0),
        *[form(9, 2, avg_ia_score=41)] * 2,
    ],
    # Dropouts differ from retained students only in having fewer library visits.
    "past_students": [
        *(
            past_student(f"left {visits}", True, avg_library_visits=visits)
            for visits in (4, 6)
        ),
        *(
            past_student(f"stayed {visits}", False, avg_library_visits=visits)
            for visits in (20, 22, 24)
        ),
        past_student("unlabelled", None),
    ],
}

STUDENT_A_WELFARE_ACTIONS = ("urgent_meeting", "welfare_officer", "check_in")
STUDENT_C_CAREER_ACTIONS = (
    "skills_assessment",
    "career_advisor",
    "vocational_resources",
    "scheme_links",
    "first_gen_mentoring",
)


def test_retention_is_computed_per_intake_segment_and_semester(spark, tmp_path):
    # 2022 intake, Standard segment: A drops out in semester 1, B in semester 3, and C and D finish.
    # B's only 2022 record is superseded in 2023. 2023 intake, Orphan segment: E drops out in semester 2.
    semesters_and_days = [
        ("A", 0, 0),
        ("B", 3, 0),
        ("B", 3, 300),
        ("C", 6, 0),
        ("D", 8, 0),
        ("E", 2, 300),
        ("?", 1, 0),
    ]
    records = [
        record(record_id, *fields)
        for record_id, fields in enumerate(semesters_and_days)
    ]
    profiles = [
        *map(profile, "ABCF"),
        profile("D", is_orphan=None),
        profile("E", is_orphan=True),
    ]
    data_dir = write_tables(
        tmp_path, student_profiles=profiles, semester_records=records * 2
    )
    assert sorted(
        map(tuple, JOBS["retention_by_semester"](spark, data_dir).collect())
    ) == [
        (2022, "Standard", 1, 4, 4, 1, 1 / 4, 3 / 4),
        (2022, "Standard", 2, 4, 3, 0, 0, 3 / 4),
        (2022, "Standard", 3, 4, 3, 1, 1 / 3, 2 / 4),
        *((2022, "Standard", semester, 4, 2, 0, 0, 2 / 4) for semester in (4, 5, 6)),
        (2023, "Orphan", 1, 1, 1, 0, 0, 1),
        (2023, "Orphan", 2, 1, 1, 1, 1, 0),
        *((2023, "Orphan", semester, 1, 0, 0, None, 0) for semester in (3, 4, 5, 6)),
    ]
