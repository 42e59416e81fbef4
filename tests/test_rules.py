"""Boundary tests for the row-level rules, with hand-computed expected values."""

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.functions import actions, labels, numeric, routing
from cohortlens.functions.risk import TierThresholds, risk_tier
from cohortlens.functions.sql import literal
from cohortlens.models.encoding import with_features
from cohortlens.operators.assessment import with_actions
from cohortlens.operators.frames import with_columns
from cohortlens.operators.history import summarize_record_marks
from cohortlens.operators.scorecard import with_base_risk
from tests.builders import EDGE_CASE_TEXTS, past_student, profile, record, table
from tests.checks import evaluate


def _make_student(spark, tier, track=None, **values):
    student_df = table(spark, "past_students", [past_student("S", **values)])
    return with_columns(
        student_df,
        risk_tier=f"string({literal(tier)})",
        counseling_track=f"string({literal(track)})",
    )


def test_probability_at_threshold_gets_higher_tier(spark):
    cases = {
        0.0: "Low",
        0.24996: "Low",
        0.25: "Medium",
        0.5: "High",
        0.7499: "High",
        0.75: "Critical",
        1.0: "Critical",
    }
    cases |= {None: None, float("nan"): None}
    assert evaluate(spark, risk_tier("p"), "p double", zip(cases)) == list(
        cases.values()
    )


def test_tier_thresholds_are_configurable_but_must_increase(spark):
    tier = risk_tier("p", TierThresholds(0.1, 0.2, 0.9))
    assert evaluate(spark, tier, "p double", zip([0.1, 0.8])) == ["Medium", "High"]
    with pytest.raises(ValueError, match="rise"):
        TierThresholds(0.5, 0.25, 0.75)


def test_scorecard_points(spark):
    worst_case = {
        "is_orphan": True,
        "has_guardian": False,
        "is_first_gen": True,
        "income_category": "BPL",
        "age": 21,
    }
    cases = [
        ({}, 8, 0.08),
        ({"on_scholarship": True}, 3, 0.03),
        ({"income_category": "LIG"}, 14, 0.14),
        ({"prev_academic_score": 49.9}, 23, 0.23),
        ({"prev_academic_score": 50.0}, 16, 0.16),
        ({"prev_academic_score": 60.0}, 8, 0.08),
        (worst_case | {"prev_academic_score": 45.0}, 92, 0.85),
        (
            dict.fromkeys([*worst_case, "prev_academic_score", "on_scholarship"]),
            8,
            0.08,
        ),
    ]
    scored = with_base_risk(
        table(
            spark,
            "student_profiles",
            [profile("S", **values) for values, _, _ in cases],
        )
    )
    assert [(row.raw_points, row.base_risk) for row in scored.collect()] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize(
    ("tier", "values", "with_factors", "without_factors", "by_own_values"),
    [
        ("Low", {"is_orphan": True}, "Monitoring", "Monitoring", "Monitoring"),
        ("Medium", {"is_orphan": True}, "Academic", "Academic", "Academic"),
        ("High", {"has_guardian": False, "age": 21}, "Welfare", "Welfare", "Welfare"),
        ("High", {"income_category": "BPL"}, "Welfare", "Academic", "Academic"),
        (
            "High",
            {"income_category": "BPL", "fee_defaults_count": 1},
            "Welfare",
            "Academic",
            "Welfare",
        ),
        ("Medium", {"age": 20}, "Career Guidance", "Academic", "Career Guidance"),
        ("Critical", {"age": 19}, "Academic", "Academic", "Academic"),
        (
            "Critical",
            dict.fromkeys(["age", "is_orphan", "has_guardian"]),
            "Academic",
            "Academic",
            "Academic",
        ),
        (None, {"age": 21}, None, None, None),
    ],
)
def test_routing_policies(
    spark, tier, values, with_factors, without_factors, by_own_values
):
    tracks = _make_student(spark, tier, **values).selectExpr(
        routing.track_by_importance(["fee_defaults_count", "extracurricular_rate"]),
        routing.track_by_importance(["avg_fee_delay", "age"]),
        routing.track_by_feature_values(),
    )
    assert tuple(tracks.first()) == (with_factors, without_factors, by_own_values)


def test_academic_actions_depend_on_attendance_and_failures(spark):
    on_track = _make_student(
        spark, "High", "Academic", avg_attendance=60.0, total_subjects_failed=2
    )
    struggling = _make_student(
        spark, "High", "Academic", avg_attendance=59.9, total_subjects_failed=3
    )
    assert with_actions(on_track).first().actions == ["subject_mentor", "study_group"]
    assert with_actions(struggling).first().actions[1:3] == [
        "attendance_counseling",
        "remedial_classes",
    ]
    assert (
        "remedial_classes"
        not in with_actions(struggling.drop("total_subjects_failed")).first().actions
    )


def test_welfare_playbooks_differ_in_content_and_order(spark):
    risk_factors = {
        "is_orphan": True,
        "has_guardian": False,
        "income_category": "BPL",
        "fee_defaults_count": 1,
    }
    student = _make_student(spark, "Critical", "Welfare", **risk_factors)
    common = ["urgent_meeting", "welfare_officer", "check_in"]
    detailed = [
        "peer_mentor",
        "aid_review",
        "fee_waiver",
        "warden_alert",
        "support_referral",
    ]
    brief = ["aid_review", "peer_mentor", "support_referral"]
    assert with_actions(student).first().actions == common + detailed
    assert (
        with_actions(student, actions.BRIEF_PLAYBOOK).first().actions == common + brief
    )


def test_every_action_has_display_text():
    codes = {
        code
        for playbook in (actions.DETAILED_PLAYBOOK, actions.BRIEF_PLAYBOOK)
        for rules in playbook.values()
        for code in rules
    }
    assert codes | {"urgent_meeting"} == set(actions.ACTION_TEXT)


def test_unknown_categories_use_fallback_codes(spark):
    students = [
        past_student("known", gender="F", income_category="LIG", branch="Mechanical"),
        past_student("unknown", gender="f", income_category="", branch="Mechanical "),
    ]
    encoded = with_features(table(spark, "past_students", students))
    assert [row.features[-3:] for row in encoded.collect()] == [[0, 2, 5], [1, 3, 2]]


def test_display_labels(spark):
    cases = {
        0.875: "87.5%",
        0.8745: "87.5%",
        0.0005: "0.1%",
        1.0: "100.0%",
        0.0: "0.0%",
        None: None,
    }
    assert evaluate(spark, labels.format_percent("p"), "p double", zip(cases)) == list(
        cases.values()
    )
    assert evaluate(spark, labels.student_id("n"), "n long", zip([42, 123456])) == [
        "STU00042",
        "STU123456",
    ]
    assert evaluate(
        spark, labels.slugify("t"), "t string", zip(["Career Guidance"])
    ) == ["career-guidance"]
    assert evaluate(spark, labels.title_case("t"), "t string", zip(["f1_score"])) == [
        "F1 Score"
    ]


def test_clamp_preserves_null(spark):
    assert evaluate(
        spark, numeric.clamp("x", 2, 85), "x int", zip([None, 1, 50, 92])
    ) == [None, 2, 50, 85]


def test_literals_round_trip_through_sql(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "${spark.app.name}",
        0.1 + 0.2,
        -1e-300,
        2**40,
        -7,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(st.integers(0, 400), min_size=1, max_size=8), min_size=40, max_size=60
    )
)
def test_mean_marks_match_decimal_half_even_rounding(spark, tenths):
    tenths = [*tenths, [723, 724], [724, 725]]
    records = [
        record(0, "S", 1, subject_scores=[mark / 10 for mark in marks])
        for marks in tenths
    ]
    means = [
        row.avg_ia_score
        for row in summarize_record_marks(
            table(spark, "semester_records", records)
        ).collect()
    ]
    expected = [
        (Decimal(sum(marks)) / len(marks) / 10).quantize(
            Decimal("0.1"), ROUND_HALF_EVEN
        )
        for marks in tenths
    ]
    assert means == [float(mean) for mean in expected]
