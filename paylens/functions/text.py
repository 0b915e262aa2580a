"""Low-level string helpers shared by the parsers.

Spark's ``trim`` removes only spaces and its ``\\d`` is ASCII-only, while the
cleaning rules want Unicode-aware stripping and treat full-width digits as
digits.  These helpers close that gap with JVM-side expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as a Java regex class:
# ASCII controls, separators, no-break space, the Unicode spaces and U+3000.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def fold_digits(c: Column) -> Column:
    """Replace full-width digits with their ASCII forms."""
    return F.translate(c, FULLWIDTH_DIGITS, ASCII_DIGITS)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip()."""
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def contains_any(c: Column, words) -> Column:
    """True when ``c`` contains any of ``words`` as a plain substring."""
    cond = None
    for w in words:
        term = c.contains(w)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def first_contained(c: Column, words) -> Column:
    """The first of ``words``, in list order, that ``c`` contains; null if none."""
    expr = None
    for w in words:
        expr = F.when(c.contains(w), F.lit(w)) if expr is None else expr.when(c.contains(w), F.lit(w))
    return expr if expr is not None else F.lit(None).cast("string")


def digit_value(c: Column) -> Column:
    """A string of ASCII digits as a double; null for an empty match.

    Digit runs are read as doubles so that long runs cannot overflow, and
    ``try_cast`` turns the empty string of a failed match into null.
    """
    return c.try_cast("double")
