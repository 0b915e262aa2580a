"""Salary text rules as Spark column expressions.

Two different rules exist and both are kept:

* ``normalize_salary_text`` cleans what the collector read off the screen,
  splitting fused pairs such as ``2040K`` into ``20-40K`` and rejecting text
  that is not a salary.
* ``parse_salary`` turns stored salary text into monthly minimum, maximum and
  midpoint in yuan.

They disagree on purpose: ``120K`` is ``1-20K`` to the first and 120,000 a
month to the second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import WHITESPACE_CLASS, digit_value, fold_digits



def _as_stages(stages, out: str) -> Column:
    """Fold staged definitions into one expression (for use on a bare column)."""
    env: dict[str, Column] = {}
    for stage in stages:
        for name, build in stage.items():
            env[name] = build(env)
    return env[out]


def normalize_stages(raw: Column) -> list[dict]:
    """Salary-text normalisation as successive named steps.

    Each step reads earlier steps by name (``env``), so applied as separate
    projections every regex runs once per row; see :func:`apply_stages`.
    """
    return [
        {"_ns": lambda e: F.upper(F.regexp_replace(fold_digits(raw), r"[^\p{L}\p{N}.\-]", ""))},
        {
            "_nr": lambda e: F.regexp_extract(e["_ns"], r"[0-9]+-[0-9]+K", 0),
            "_nd": lambda e: F.regexp_extract(e["_ns"], r"^([0-9]+)K", 1),
        },
        {
            "_nn": lambda e: digit_value(e["_nd"]),
            "_nh": lambda e: F.when(F.length(e["_nd"]) == 4, F.substring(e["_nd"], 1, 2)).when(
                F.length(e["_nd"]) == 3, F.substring(e["_nd"], 1, 1)
            ),
            "_nt": lambda e: F.when(F.length(e["_nd"]) == 4, F.substring(e["_nd"], 3, 2)).when(
                F.length(e["_nd"]) == 3, F.substring(e["_nd"], 2, 2)
            ),
        },
        {
            "salary_norm": lambda e: F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
            .when(e["_nr"] != "", e["_nr"])
            .when(e["_nd"] == "", F.lit(None).cast("string"))
            .when(
                (e["_nn"] > 100) & e["_nh"].isNotNull() & (e["_nh"].cast("int") < e["_nt"].cast("int")),
                F.concat(e["_nh"], F.lit("-"), e["_nt"], F.lit("K")),
            )
            .when(e["_nn"] <= 200, e["_ns"])
        },
    ]


def normalize_salary_text(raw: Column) -> Column:
    """Screen-read salary text to a normalised salary string, or null.

    Keeps Unicode letters, numbers, ``-`` and ``.``, upper-cases, then returns
    the first ``digits-digitsK``; failing that, text starting ``digitsK`` is
    split into a rising pair when it has three or four digits over 100, or
    kept whole when its number is at most 200.  On DataFrames prefer
    :func:`apply_stages` with :func:`normalize_stages`, which names each step.
    """
    return _as_stages(normalize_stages(raw), "salary_norm")


def salary_stages(salary: Column) -> list[dict]:
    """Salary parsing as successive named steps ending in ``min_salary``,
    ``max_salary`` and ``avg_salary``. Bounds are in yuan throughout, so they stay exact."""
    pair = rf"([0-9]+){WHITESPACE_CLASS}*-{WHITESPACE_CLASS}*([0-9]+)"
    return [
        {"_ps": lambda e: fold_digits(salary)},
        {
            "_pa": lambda e: digit_value(F.regexp_extract(e["_ps"], pair, 1)),
            "_pb": lambda e: digit_value(F.regexp_extract(e["_ps"], pair, 2)),
            "_pn": lambda e: digit_value(F.regexp_extract(e["_ps"], r"[0-9]+", 0)),
        },
        {
            "_plo": lambda e: F.when(e["_pa"].isNotNull(), F.when(e["_pa"] > 1000, e["_pa"]).otherwise(e["_pa"] * 1000))
            .when(e["_pn"] <= 200, e["_pn"] * 1000)
            .when(e["_pn"] <= 9999, F.floor(e["_pn"] / 100).cast("double") * 1000),
            "_phi": lambda e: F.when(e["_pa"].isNotNull(), F.when(e["_pa"] > 1000, e["_pb"]).otherwise(e["_pb"] * 1000))
            .when(e["_pn"] <= 200, e["_pn"] * 1000)
            .when(e["_pn"] <= 9999, e["_pn"] % 100 * 1000),
        },
        {
            "_pok": lambda e: e["_plo"].isNotNull() & e["_phi"].isNotNull() & (e["_plo"] <= 200_000) & (e["_phi"] <= 200_000),
        },
        {
            "_plow": lambda e: F.when(e["_pok"], F.least(e["_plo"], e["_phi"])),
            "_phigh": lambda e: F.when(e["_pok"], F.greatest(e["_plo"], e["_phi"])),
        },
        {
            "min_salary": lambda e: e["_plow"],
            "max_salary": lambda e: e["_phigh"],
            "avg_salary": lambda e: (e["_plow"] + e["_phigh"]) / 2,
        },
    ]


def parse_salary(salary: Column) -> Column:
    """Stored salary text to ``struct(min_salary, max_salary, avg_salary)``.

    All three fields are null when the text does not parse.  A first range
    ``a - b`` is read in thousands unless ``a`` exceeds 1000, in which case both
    are yuan; otherwise the first digit run ``n`` is one value when it is at most
    200 and a fused pair ``n div 100``, ``n mod 100`` up to 9999.  Bounds over
    200 thousand reject the text; reversed bounds are swapped.  On DataFrames
    prefer :func:`apply_stages` with :func:`salary_stages`.
    """
    stages = salary_stages(salary)
    return F.struct(*[_as_stages(stages, c).alias(c) for c in ("min_salary", "max_salary", "avg_salary")])


def apply_stages(df, stages: list[dict], keep: tuple[str, ...]):
    """Add the staged columns one projection per stage, keeping only ``keep``.

    Every step refers to earlier ones as columns, so an expensive step is
    written once; the optimizer does not merge projections where that would
    copy a non-trivial expression into several places.
    """
    temps = []
    for stage in stages:
        cols = {}
        for name, build in stage.items():
            cols[name] = build({n: F.col(n) for n in temps})
        df = df.withColumns(cols)
        temps.extend(cols)
    return df.drop(*[t for t in temps if t not in keep])
