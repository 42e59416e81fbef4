"""Identifiers and display text for reports."""

from cohortlens.functions.sql import concat_matching_names

ID_PREFIX = "STU"


def student_id(number: str) -> str:
    """Format a student ID as the prefix plus a number zero-padded to five digits. Longer numbers are not truncated."""
    return f"format_string('{ID_PREFIX}%05d', {number})"


def parse_student_number(identifier: str) -> str:
    """Extract the number from a student ID, or return null if the ID is malformed."""
    digits = f"substr({identifier}, {len(ID_PREFIX) + 1})"
    return rf"IF({identifier} RLIKE r'\A{ID_PREFIX}[0-9]{{1,18}}\z', try_cast({digits} AS BIGINT), NULL)"


def slugify(text: str) -> str:
    return f"replace(lower({text}), ' ', '-')"


def title_case(name: str) -> str:
    """Convert a column name to title case: ``f1_score`` becomes ``F1 Score``."""
    return f"initcap(replace({name}, '_', ' '))"


def format_fixed_point(value: str, digits: int) -> str:
    """Format a number with exactly ``digits`` decimal places, rounding half up."""
    return f"CAST(try_cast({value} AS DECIMAL(38, {digits})) AS STRING)"


def format_percent(fraction: str, digits: int = 1) -> str:
    """Format a fraction as a percentage, such as ``87.5%``."""
    return f"concat({format_fixed_point(f'CAST({fraction} AS DECIMAL(20, 16)) * 100', digits)}, '%')"


def format_yes_no(flag: str) -> str:
    return f"CASE WHEN {flag} THEN 'Yes' WHEN NOT {flag} THEN 'No' END"


def vulnerability_tags(separator: str = " | ") -> str:
    """Concatenate the tags that apply to a student's profile, or return an empty string if none apply."""
    tag_conditions = {
        "Orphan": "is_orphan",
        "First-Gen": "is_first_gen",
        "No Guardian": "NOT has_guardian",
    }
    return concat_matching_names(tag_conditions, separator)
