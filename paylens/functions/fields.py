"""Field extraction from a posting's card text, as Spark column expressions.

Each function maps columns to a column and runs inside the JVM, so the
cleaner never leaves whole-stage code generation except for the short
higher-order functions that walk the lines of a card.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens import vocab
from paylens.functions.text import contains_any, digit_value, first_contained, fold_digits, strip_unicode


def card_lines(text: Column) -> Column:
    """The lines of a card, split at each newline (carriage returns stay)."""
    return F.split(text, "\n")


def extract_city(
    raw_text: Column,
    cities: Sequence[str] = vocab.CITIES,
    company_words: Sequence[str] = vocab.COMPANY_WORDS,
    unknown: str = vocab.UNKNOWN_CITY,
) -> Column:
    """The posting's real city, scanning its stripped lines from the bottom up.

    A line ``X·Y`` whose ``X`` holds a known city yields ``X`` whole; otherwise
    a line that names a city and no company word yields the first listed city
    it contains.  The last line (in text order) that yields wins; else
    ``unknown``.  Never null.
    """

    def line_value(line: Column) -> Column:
        head = F.substring_index(line, "·", 1)
        return F.when(line.contains("·") & contains_any(head, cities), head).when(
            contains_any(line, cities) & ~contains_any(line, company_words), first_contained(line, cities)
        )

    stripped = F.transform(card_lines(raw_text), strip_unicode)
    hits = F.filter(F.transform(stripped, line_value), lambda v: v.isNotNull())
    return F.coalesce(F.try_element_at(hits, F.lit(-1)), F.lit(unknown))


def guess_city_line(
    card_text: Column,
    cities: Sequence[str] = vocab.GUESS_CITIES,
    max_len: int = 10,
    unknown: str = vocab.UNKNOWN_CITY,
) -> Column:
    """The collector's quick guess: the first line shorter than ``max_len``
    characters that mentions a city, returned whole and unstripped."""
    hits = F.filter(card_lines(card_text), lambda ln: (F.length(ln) < max_len) & contains_any(ln, cities))
    return F.coalesce(F.try_element_at(hits, F.lit(1)), F.lit(unknown))


def parse_experience(raw_text: Column) -> Column:
    """Years of experience asked for: midpoint of ``a-b年``, 0.5 for new
    graduates or students, the first ``n年``, else 0."""
    s = fold_digits(raw_text)
    rng = r"([0-9]+)-([0-9]+)年"
    a = digit_value(F.regexp_extract(s, rng, 1))
    b = digit_value(F.regexp_extract(s, rng, 2))
    single = digit_value(F.regexp_extract(s, r"([0-9]+)年", 1))
    return (
        F.when(a.isNotNull(), (a + b) / 2)
        .when(s.contains("应届") | s.contains("在校"), F.lit(0.5))
        .when(single.isNotNull(), single)
        .otherwise(F.lit(0.0))
    )


def parse_degree(raw_text: Column) -> Column:
    """Degree code: 0 when any degree is accepted, else the highest degree
    mentioned (4 doctorate, 3 master, 2 bachelor, 1 junior college), else 0."""
    t = raw_text
    any_degree = t.contains("学历不限") | (t.contains("学历要求") & t.contains("不限"))
    return (
        F.when(any_degree, F.lit(0))
        .when(t.contains("博士"), F.lit(4))
        .when(t.contains("硕士"), F.lit(3))
        .when(t.contains("本科"), F.lit(2))
        .when(t.contains("大专"), F.lit(1))
        .otherwise(F.lit(0))
    )


def skill_text(*parts: Column) -> Column:
    """Lower-cased search text; null (so every flag is 0) when any part is null."""
    if len(parts) == 1:
        return F.lower(parts[0])
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(p)
    return F.lower(F.concat(*pieces))


def skill_flag(text_lower: Column, skill: str) -> Column:
    """1 when the lower-cased skill name occurs in ``text_lower``, else 0."""
    return F.coalesce(text_lower.contains(skill.lower()).cast("int"), F.lit(0))


def skill_flags(text_lower: Column, skills: Sequence[str] = vocab.SKILLS, stored_names: bool = False) -> list[Column]:
    """One 0/1 flag column per skill, aliased ``has_<skill>``."""
    name = vocab.stored_skill_column if stored_names else vocab.skill_column
    return [skill_flag(text_lower, s).alias(name(s)) for s in skills]


def degree_label(code: Column, labels: dict[int, str] = vocab.DEGREE_LABELS, other: str = vocab.OTHER_LABEL) -> Column:
    """Readable label of a degree code; ``other`` for any other or null code."""
    expr = None
    for k, v in labels.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(other))


def skill_tags(flags: Sequence[tuple[str, Column]], none_tag: str = vocab.NO_SKILL_TAG) -> Column:
    """Names of the set flags in order, joined by commas; ``none_tag`` if none."""
    joined = F.concat_ws(",", *[F.when(flag == 1, F.lit(name)) for name, flag in flags])
    return F.when(joined == "", F.lit(none_tag)).otherwise(joined)
