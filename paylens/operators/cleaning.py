"""Raw postings to the clean table, and the clean table to the readable export.

Everything here is a narrow transformation: no shuffle, so a clean runs as
one stage per input split and works unchanged on a stream.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paylens import vocab
from paylens.functions import (
    degree_label,
    extract_city,
    parse_degree,
    skill_flag,
    skill_tags,
    skill_text,
)
from paylens.functions.salary import apply_stages, salary_stages
from paylens.functions.text import digit_value, fold_digits

log = logging.getLogger("paylens")

SALARY_COLUMNS = ("min_salary", "max_salary", "avg_salary")
FLAG_COLUMNS = tuple(vocab.skill_column(s) for s in vocab.SKILLS)
STORED_FLAG_COLUMNS = tuple(vocab.stored_skill_column(s) for s in vocab.SKILLS)
CLEAN_COLUMNS = (
    "title",
    "salary",
    "city",
    "raw_text",
    "real_city",
    "city_clean",
    "min_salary",
    "max_salary",
    "avg_salary",
    "exp_years",
    "degree_value",
) + FLAG_COLUMNS


def barrier(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Re-emit ``cols`` through a one-row-per-row generator.

    The optimizer pushes a filter on a computed column below the projection
    that computes it by copying the expression into the predicate, so an
    expensive parser would run twice.  Filters placed after the barrier see
    ``cols`` as generator output and stay above it; the other columns pass
    through the generator untouched, so unused ones are still pruned from the
    scan.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in cols]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))


def in_band(avg: Column, low: float = vocab.BAND_LOW, high: float = vocab.BAND_HIGH) -> Column:
    """Strict band test ``low < avg < high``; null midpoints fail."""
    return (avg > low) & (avg < high)


def with_salary(df: DataFrame, salary_col: str = "salary") -> DataFrame:
    """Add ``min_salary``, ``max_salary`` and ``avg_salary`` parsed from ``salary_col``,
    behind a barrier so later filters on them do not re-run the parser."""
    staged = apply_stages(df, salary_stages(F.col(salary_col)), keep=SALARY_COLUMNS)
    return barrier(staged, SALARY_COLUMNS)


def drop_unparsed_salary(df: DataFrame) -> DataFrame:
    """Keep rows whose salary parsed to a midpoint."""
    return df.where(F.col("avg_salary").isNotNull())


def filter_salary_band(df: DataFrame, low: float = vocab.BAND_LOW, high: float = vocab.BAND_HIGH) -> DataFrame:
    """Keep rows with ``low < avg_salary < high``, both bounds strict."""
    return df.where(in_band(F.col("avg_salary"), low, high))


def text_field_stages(stored_names: bool = False) -> list[dict]:
    """City, experience, degree and skill columns from ``title`` and ``raw_text``,
    as named steps so the folded text and the search text are built once."""
    name = vocab.stored_skill_column if stored_names else vocab.skill_column
    rng = r"([0-9]+)-([0-9]+)年"
    return [
        {
            "_city": lambda e: extract_city(F.col("raw_text")),
            "_ft": lambda e: fold_digits(F.col("raw_text")),
            "_st": lambda e: skill_text(F.col("title"), F.col("raw_text")),
            "degree_value": lambda e: parse_degree(F.col("raw_text")),
        },
        {
            "_ea": lambda e: digit_value(F.regexp_extract(e["_ft"], rng, 1)),
            "_eb": lambda e: digit_value(F.regexp_extract(e["_ft"], rng, 2)),
            "_e1": lambda e: digit_value(F.regexp_extract(e["_ft"], r"([0-9]+)年", 1)),
            **{name(sk): (lambda e, sk=sk: skill_flag(e["_st"], sk)) for sk in vocab.SKILLS},
        },
        {
            "exp_years": lambda e: F.when(e["_ea"].isNotNull(), (e["_ea"] + e["_eb"]) / 2)
            .when(F.col("raw_text").contains("应届") | F.col("raw_text").contains("在校"), F.lit(0.5))
            .when(e["_e1"].isNotNull(), e["_e1"])
            .otherwise(F.lit(0.0)),
        },
    ]


def add_text_fields(df: DataFrame, stored_names: bool = False) -> DataFrame:
    """Add the city (as ``_city``), experience, degree and skill columns."""
    keep = ("_city", "exp_years", "degree_value", *(STORED_FLAG_COLUMNS if stored_names else FLAG_COLUMNS))
    return apply_stages(df, text_field_stages(stored_names), keep=keep)


def clean_postings(
    raw: DataFrame,
    id_cols: Sequence[str] = ("row_no",),
    stored_names: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """The twenty-column clean table from raw postings (``title, salary, city, raw_text``).

    Rows whose salary does not parse or whose midpoint is outside the band are
    dropped; nothing is deduplicated.  ``city``, ``real_city`` and
    ``city_clean`` all carry the extracted city.  ``id_cols`` are carried first
    for identity.  With ``observation``, the rows loaded, parsed and in band are
    counted during the same pass.
    """
    base = raw.select(*id_cols, "title", "salary", "raw_text")
    parsed = with_salary(base)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("loaded"),
            F.count("avg_salary").alias("salary_parsed"),
            F.count_if(in_band(F.col("avg_salary"))).alias("in_band"),
        )
    kept = filter_salary_band(parsed)
    fielded = add_text_fields(kept, stored_names=stored_names)
    flags = STORED_FLAG_COLUMNS if stored_names else FLAG_COLUMNS
    return fielded.select(
        *id_cols,
        "title",
        "salary",
        F.col("_city").alias("city"),
        "raw_text",
        F.col("_city").alias("real_city"),
        F.col("_city").alias("city_clean"),
        *SALARY_COLUMNS,
        "exp_years",
        "degree_value",
        *[F.col(f"`{c}`") for c in flags],
    )


def log_clean_funnel(observation: Observation) -> dict:
    """Log the counts an observed clean collected; returns them."""
    m = observation.get
    log.info(
        "clean: %d rows loaded, %d without a parsed salary, %d outside the band",
        m["loaded"],
        m["loaded"] - m["salary_parsed"],
        m["salary_parsed"] - m["in_band"],
    )
    return m


def to_stored_names(df: DataFrame) -> DataFrame:
    """Rename working flag columns (has_machine_learning) to stored ones (has_Machine Learning)."""
    for w, s in zip(FLAG_COLUMNS, STORED_FLAG_COLUMNS):
        df = df.withColumnRenamed(w, s)
    return df


def from_stored_names(df: DataFrame) -> DataFrame:
    """Rename stored flag columns back to working names."""
    for w, s in zip(FLAG_COLUMNS, STORED_FLAG_COLUMNS):
        df = df.withColumnRenamed(s, w)
    return df


def flag_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(skill name, column) for every ``has_`` flag in ``df``, in column order."""
    names = dict(zip(FLAG_COLUMNS, vocab.SKILLS))
    names.update(dict(zip(STORED_FLAG_COLUMNS, vocab.SKILLS)))
    out = []
    for c in df.columns:
        if c.startswith("has_"):
            out.append((names.get(c, c[len("has_"):]), c))
    return out


def with_labels(clean: DataFrame) -> DataFrame:
    """Add ``degree_label`` and ``skill_tags`` to clean rows."""
    flags = [(name, F.col(f"`{c}`")) for name, c in flag_columns(clean)]
    return clean.withColumns(
        {"degree_label": degree_label(F.col("degree_value")), "skill_tags": skill_tags(flags)}
    )


EXPORT_COLUMNS = tuple(c for c, _ in vocab.EXPORT_HEADERS)


def export_view(clean: DataFrame, id_cols: Sequence[str] = ("row_no",)) -> DataFrame:
    """The readable export: band again, label degrees and skills, nine columns."""
    banded = filter_salary_band(clean)
    return with_labels(banded).select(*id_cols, *EXPORT_COLUMNS)


def with_export_headers(export: DataFrame) -> DataFrame:
    """The nine export columns under their Chinese headers, identity columns dropped."""
    return export.select(*[F.col(c).alias(h) for c, h in vocab.EXPORT_HEADERS])


def from_export_headers(df: DataFrame) -> DataFrame:
    """Chinese export headers back to working column names."""
    return df.select(*[F.col(f"`{h}`").alias(c) for c, h in vocab.EXPORT_HEADERS])
