"""DuckDB SQL fragments shared by the reference queries of several jobs."""

TIER = """
CASE WHEN probability >= 0.75 THEN 'Critical' WHEN probability >= 0.5 THEN 'High'
     WHEN probability >= 0.25 THEN 'Medium' WHEN probability >= 0 THEN 'Low' END
"""

# Requires the fees_matter and engagement_matters columns, which each routing policy defines differently.
TRACK = """
CASE WHEN probability < 0.25 THEN 'Monitoring'
     WHEN probability >= 0.5 AND (is_orphan OR NOT has_guardian OR income_category = 'BPL' AND fees_matter)
     THEN 'Welfare'
     WHEN age >= 20 AND engagement_matters THEN 'Career Guidance' ELSE 'Academic' END
"""

DETAILED_ACTIONS = """
concat_ws(',', if(risk_tier = 'Critical', 'urgent_meeting', NULL), CASE counseling_track
    WHEN 'Academic' THEN concat_ws(',', 'subject_mentor', if(avg_attendance < 60, 'attendance_counseling', NULL),
                                   if(total_subjects_failed > 2, 'remedial_classes', NULL), 'study_group')
    WHEN 'Welfare' THEN concat_ws(',', if(is_orphan, 'welfare_officer,check_in', NULL),
                                  if(NOT has_guardian, 'peer_mentor', NULL),
                                  if(income_category IN ('BPL', 'LIG'), 'aid_review,fee_waiver', NULL),
                                  if(fee_defaults_count > 0, 'warden_alert', NULL), 'support_referral')
    WHEN 'Career Guidance' THEN concat_ws(',', 'skills_assessment,career_advisor,vocational_resources,scheme_links',
                                          if(is_first_gen, 'first_gen_mentoring', NULL))
    ELSE 'standard_monitoring,next_review' END)
"""

BRIEF_ACTIONS = """
if(risk_tier = 'Critical', 'urgent_meeting,', '') || CASE counseling_track
    WHEN 'Academic' THEN 'subject_mentor,attendance_counseling,remedial_classes,study_group'
    WHEN 'Welfare' THEN if(is_orphan, 'welfare_officer,check_in,', '') || 'aid_review,peer_mentor,support_referral'
    WHEN 'Career Guidance' THEN 'skills_assessment,career_advisor,vocational_resources,scheme_links'
    ELSE 'standard_monitoring,next_review' END
"""

RECIPIENT = """
CASE counseling_track WHEN 'Academic' THEN 'subject_mentors' WHEN 'Welfare' THEN 'welfare_officer'
                      WHEN 'Career Guidance' THEN 'career_advisor' ELSE 'standard_review' END
"""

ASSESSED_SCORES = f"""
SELECT *, true AS fees_matter, true AS engagement_matters,
       probability AS dropout_probability, {TIER} AS risk_tier, {TRACK} AS counseling_track
FROM (SELECT DISTINCT * FROM risk_scores WHERE probability IS NOT NULL) JOIN student_profiles USING (student_id)
"""

ASSESSED_STUDENTS = f"""
SELECT * FROM ({ASSESSED_SCORES})
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

IN_MAIN_BRANCHES = "branch IN ('Computer Science', 'Mechanical', 'Electrical', 'Civil')"

SEGMENT = """
coalesce(nullif(concat_ws(' + ', if(is_orphan, 'Orphan', NULL), if(is_first_gen, 'First-Gen', NULL)), ''), 'Standard')
"""
