"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same form.

Each value goes through a keyed Feistel network over its own format: digits stay
digits, letters stay letters of the same case, a payment card keeps a valid check
digit, a date stays a date. The mapping is one to one under a key, so equal values
stay linked across documents while the originals cannot be told without the key.
Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: What is looked for, by kind. Numbers that fail their check afterwards stay as they are.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    "date": r"(?<![\d.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "card": r"(?<![\w.-])[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w-])|(?<![\w.-])3[47]\d{13}(?![\w-])",
}
#: Days from 1900-01-01 to 2099-12-31, as a product of two whole numbers.
_DAYS = (17, 4297)


def _let(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, step: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step, other), 256)


def _number(digest: Column, place: Column | int = 0) -> Column:
    """Eight hex digits of a digest as a number; places go round."""
    at = F.pmod(F.lit(place) if isinstance(place, int) else place, F.lit(8)) * 8 + 1
    return F.conv(F.substr(digest, at, F.lit(8)), 16, 10).cast("long")


def _shifted(char: Column, by: Column) -> Column:
    def within(first: str, size: int) -> Column:
        return F.char(F.pmod(F.ascii(char) - ord(first) + by, F.lit(size)) + ord(first))

    return F.when(char.between("0", "9"), within("0", 10)).when(char.between("a", "z"), within("a", 26)).when(char.between("A", "Z"), within("A", 26)).otherwise(char)


def permute_characters(value: Column, key: str) -> Column:
    """Feistel network over the digits and letters of a string; other characters stay.

    The halves take turns: one shifts each of its characters, within its own
    alphabet, by a keyed hash of the other.
    """
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))

    def turn(s: Column, step: Column) -> Column:
        chars = F.split(s["a"], "")
        moved = _let(_digest(key, step, s["b"]), lambda d: F.array_join(F.transform(chars, lambda c, i: _shifted(c, _number(d, i))), ""))
        return F.struct(s["b"].alias("a"), moved.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """Feistel network over pairs of numbers below ``sizes``; gives a struct (a, b)."""
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    def turn(s: Column, step: Column) -> Column:
        first = F.pmod(s["a"] + _number(_digest(key, step, s["b"])), F.lit(sizes[0]))
        return _let(first, lambda x: F.struct(x.alias("a"), F.pmod(s["b"] + _number(_digest(key, -step, x)), F.lit(sizes[1])).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit; 0 modulo 10 when valid."""

    def weight(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weight), F.lit(0), lambda n, x: n + x) % 10


def _card(value: Column, key: str) -> Column:
    """The first digit, which tells the kind of card, stays; the last makes the number valid."""
    middle = F.substr(value, F.lit(2), F.length(value) - 2)

    def checked(h: Column) -> Column:
        bare = F.concat(F.regexp_replace(h, "[^0-9]", ""), F.lit("0"))
        return F.concat(h, ((10 - luhn_sum(bare)) % 10).cast("string"))

    return F.when(luhn_sum(F.regexp_replace(value, "[^0-9]", "")) == 0, _let(F.concat(F.substr(value, F.lit(1), F.lit(1)), permute_characters(middle, key)), checked)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    def moved(p: Column) -> Column:
        o = [F.element_at(p, i).cast("long") for i in range(1, 5)]
        pair = permute_pair(o[0] * 256 + o[1], o[2] * 256 + o[3], (65536, 65536), key)
        text = _let(pair, lambda s: F.concat_ws(".", F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256))
        return F.when(F.greatest(*o) < 256, text).otherwise(value)

    return _let(F.split(value, r"\."), moved)


def _date(value: Column, key: str) -> Column:
    def moved(day: Column) -> Column:
        pair = permute_pair(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, key)
        return _let(pair, lambda s: F.date_add(F.lit("1900-01-01").cast("date"), (s["a"] * _DAYS[1] + s["b"]).cast("int")).cast("string"))

    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1900-01-01").cast("date"))
    return F.coalesce(_let(day, moved), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a number that fails its check stays as it is."""
    phone = F.concat(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}$)", 0), permute_characters(F.regexp_replace(value, r"^\+\d{1,3}(?=[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}$)", ""), key))
    name = F.substring_index(value, "@", 1)
    # One or two characters alone have too few pseudonyms; they are permuted together with the domain.
    email = F.when(F.length(name) < 3, permute_characters(value, key)).otherwise(F.concat(permute_characters(name, key), F.lit("@"), F.substring_index(value, "@", -1)))
    return (
        F.when(value.contains("@"), F.when(value.rlike(r"@.*\.[A-Za-z]{2}"), email).otherwise(value))
        .when(value.startswith("+"), phone)
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(value, key))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), permute_characters(value, key))
        .when(value.contains("."), _ip(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and ``n_replaced``, their number.

    Whoever knows ``key`` can tell the originals, so it must be secret. A null text stays null with no replacements. A column named ``n_replaced`` is
    replaced. Rows are independent of each other, so nothing is shuffled.
    """
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    some = F.col(text_col).rlike("@|[0-9]")
    none = F.array().cast("array<string>")
    # The row travels as one value, so no column of it can clash with the steps' own.
    row, text = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "n_replaced")).alias("row"), F.col("text")
    rows = docs.select(row, F.col(text_col).alias("text"), F.when(some, F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0))).otherwise(none).alias("found"))
    rows = rows.withColumn("new", F.transform("found", lambda v: pseudonym(v, key)))
    parts = F.zip_with(F.split(text, pattern, -1), "new", lambda gap, new: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x)).cast("long")
    replaced = F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(text)
    return rows.select(F.col("row").withField(f"`{text_col}`", replaced).alias("row"), F.coalesce(changed, F.lit(0)).alias("n_replaced")).select("row.*", "n_replaced")
