"""Column expressions for the posting rules (salary, city, experience, degree, skills)."""

from paylens.functions.fields import (
    degree_label,
    extract_city,
    guess_city_line,
    parse_degree,
    parse_experience,
    skill_flag,
    skill_flags,
    skill_tags,
    skill_text,
)
from paylens.functions.salary import normalize_salary_text, parse_salary

__all__ = [
    "degree_label",
    "extract_city",
    "guess_city_line",
    "normalize_salary_text",
    "parse_degree",
    "parse_experience",
    "parse_salary",
    "skill_flag",
    "skill_flags",
    "skill_tags",
    "skill_text",
]
