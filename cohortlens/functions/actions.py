"""Ordered rule tables that define the recommended actions for a student."""

from collections.abc import Mapping

from cohortlens.functions.sql import literal, lookup

Playbook = Mapping[str, Mapping[str, str]]

ALWAYS = "true"

# Maps each track to its action codes, in recommendation order, and the SQL condition under which each applies.
DETAILED_PLAYBOOK: Playbook = {
    "Academic": {
        "subject_mentor": ALWAYS,
        "attendance_counseling": "avg_attendance < 60",
        "remedial_classes": "total_subjects_failed > 2",
        "study_group": ALWAYS,
    },
    "Welfare": {
        "welfare_officer": "is_orphan",
        "check_in": "is_orphan",
        "peer_mentor": "NOT has_guardian",
        "aid_review": "income_category IN ('BPL', 'LIG')",
        "fee_waiver": "income_category IN ('BPL', 'LIG')",
        "warden_alert": "fee_defaults_count > 0",
        "support_referral": ALWAYS,
    },
    "Career Guidance": {
        "skills_assessment": ALWAYS,
        "career_advisor": ALWAYS,
        "vocational_resources": ALWAYS,
        "scheme_links": ALWAYS,
        "first_gen_mentoring": "is_first_gen",
    },
    "Monitoring": {
        "standard_monitoring": ALWAYS,
        "next_review": ALWAYS,
    },
}

# Shorter playbook for dashboards and forms. It does not require semester history.
BRIEF_PLAYBOOK: Playbook = {
    "Academic": {
        "subject_mentor": ALWAYS,
        "attendance_counseling": ALWAYS,
        "remedial_classes": ALWAYS,
        "study_group": ALWAYS,
    },
    "Welfare": {
        "welfare_officer": "is_orphan",
        "check_in": "is_orphan",
        "aid_review": ALWAYS,
        "peer_mentor": ALWAYS,
        "support_referral": ALWAYS,
    },
    "Career Guidance": {
        "skills_assessment": ALWAYS,
        "career_advisor": ALWAYS,
        "vocational_resources": ALWAYS,
        "scheme_links": ALWAYS,
    },
    "Monitoring": DETAILED_PLAYBOOK["Monitoring"],
}

# Display text shown to staff for each action code.
ACTION_TEXT = {
    "urgent_meeting": "Meet the student at once",
    "subject_mentor": "Find a mentor for the weakest subjects",
    "attendance_counseling": "Go over attendance with the student every week",
    "remedial_classes": "Enrol in catch-up classes for failed subjects",
    "study_group": "Place in a study group",
    "welfare_officer": "Name one welfare officer the student can turn to",
    "check_in": "Have an informal, supportive conversation",
    "peer_mentor": "Pair with an older student",
    "aid_review": "Check which grants and scholarships apply",
    "fee_waiver": "Apply for fee relief or hardship money",
    "warden_alert": "Bring in the hostel warden",
    "support_referral": "Refer to emotional support if the strain continues",
    "skills_assessment": "Assess skills and interests",
    "career_advisor": "Book a session with a career advisor",
    "vocational_resources": "Point to free courses and vocational routes",
    "scheme_links": "Point to public support schemes",
    "first_gen_mentoring": "Offer mentoring for first-generation learners",
    "standard_monitoring": "Follow progress as usual",
    "next_review": "Look again next semester",
}


def action_codes(playbook: Playbook = DETAILED_PLAYBOOK) -> str:
    """Return the ordered array of action codes for a row's track, with an urgent meeting first for the Critical tier."""

    def build_action_exprs(rules: Mapping[str, str]) -> str:
        ordered_rules = {"urgent_meeting": "risk_tier = 'Critical'", **rules}
        return ", ".join(
            f"IF({condition}, {literal(code)}, NULL)"
            for code, condition in ordered_rules.items()
        )

    when_clauses = " ".join(
        f"WHEN {literal(track)} THEN array({build_action_exprs(rules)})"
        for track, rules in playbook.items()
    )
    return f"array_compact(CASE counseling_track {when_clauses} END)"


def action_texts(codes: str) -> str:
    """Map an array of action codes to their display text."""
    return f"transform({codes}, code -> {lookup('code', ACTION_TEXT)})"
