"""Find secrets in texts: keys and tokens by their form, and other credentials by
how many guesses an attacker would need.

Three forms always count (``assign``, ``access``, ``hex``). Besides, the value
after any other credential word ("pwd is ...", "passphrase: ...") counts as a
``credential`` when the cheapest way to build it from known words, dates,
repeats, keyboard walks and single characters still takes at least 2^30 guesses.
Known words are those that the documents themselves use, the commonest cheapest.
Only words that occur inside such values are looked up, so no word list is sent around.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Collection, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from paylens.llm.text import cut_lineage
from paylens.session import ship_by_value

ship_by_value(__name__)

#: Order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "credential")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(
    r"""(?i:\b(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|bearer|(?:api|access|private|client)[_ -]?(?:key|secret)))\b["']?(?:\s*[:=]>?\s*|\s+(?:is|was)\s+)["']?([^\s"'<>|]+)""",
    re.ASCII,
)
#: Credentials have at least this many bits of guessing cost.
MIN_BITS = 30.0

#: Words that people build passwords from, commonest first.
COMMON_WORDS = (
    "password pass admin welcome login user root test guest master secret qwerty dragon monkey letmein football baseball "
    "iloveyou sunshine princess shadow superman batman michael jordan hunter killer soccer hockey ranger summer winter "
    "spring autumn love hello freedom whatever trustno flower cheese computer internet service changeme default example "
    "company server system access money orange purple yellow silver golden january february march april june july august "
    "september october november december monday tuesday wednesday thursday friday saturday sunday the and you"
).split()
#: Tables of up to so many bytes are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_BYTES = 8 << 20
#: Shorter pieces are no cheaper as words; a text found in one document only may be a secret.
WORD_LENGTHS = (3, 24)
MIN_WORD_DOCUMENTS = 2
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_LEET = str.maketrans("430157$@!", "aeoistsai")
_RANKS = {w: r for r, w in enumerate(COMMON_WORDS, 1)}
_NEXT = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:], strict=False)}


def guess_bits(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    Dynamic programming over end positions: the cost of a prefix is the least
    over all last pieces. An empty value costs nothing. ``ranks`` has the known words.
    """
    low, n = value.lower(), len(value)
    plain = low.translate(_LEET)
    best = [0.0] + [math.inf] * n
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if value[i].isdigit() and (m := DATE.match(value, i)):
            dates.setdefault(m.end(), []).append(i)
    repeat = walk = 0
    for j in range(1, n + 1):
        c = value[j - 1]
        one = 3.33 if c.isdigit() else 4.7 if c.islower() else 5.7 if c.isalpha() else 5.0
        cost = best[j - 1] + one
        repeat = repeat if j > 1 and value[j - 2] == c else j - 1
        walk = walk if j > 1 and low[j - 2 : j] in _NEXT else j - 1
        if j - repeat >= 3:
            cost = min(cost, best[repeat] + one + math.log2(j - repeat))
        if j - walk >= 3:
            cost = min(cost, best[walk] + 5.0 + math.log2(j - walk))
        for i in dates.get(j, ()):
            cost = min(cost, best[i] + (6.7 if j - i == 4 else 15.2))
        for i in range(max(0, j - WORD_LENGTHS[1]), j - WORD_LENGTHS[0] + 1):
            rank = ranks.get(low[i:j])
            extra = 0.0 if value[i:j] == low[i:j] else 1.0
            if rank is None:
                rank, extra = ranks.get(plain[i:j]), 2.0
            if rank:
                cost = min(cost, best[i] + math.log2(rank) + 1.0 + extra)
        best[j] = cost
    return best[n]


class _AnyWord:
    """Stands for a list in which every word is the commonest, for a lower bound of the cost."""

    def get(self, word: str) -> int | None:
        return 1 if word.isalpha() else None


def context_values(text: str) -> Iterator[tuple[int, str]]:
    """Start and value of what follows each credential word, from 8 characters on."""
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)")
        if len(value) >= 8:
            yield m.start(1), value


def open_values(text: str) -> set[str]:
    """Values of ``text`` for which the words of the documents decide whether they are credentials."""
    return {v for v in {v for _, v in context_values(text)} if guess_bits(v, _AnyWord()) < MIN_BITS <= guess_bits(v)}


def words_inside(value: str) -> set[str]:
    """Every piece of ``value`` that could be a known word."""
    low = value.lower()
    ends = ((i, j) for i in range(len(low)) for j in range(i + WORD_LENGTHS[0], min(len(low), i + WORD_LENGTHS[1]) + 1))
    return {w for i, j in ends for w in (low[i:j], low[i:j].translate(_LEET)) if w.isalpha()}


def secret_spans(text: str, weak: Collection[str] = ()) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind, in code points, end exclusive.

    ``weak`` has values that known words make easy to guess.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found.sort(key=lambda s: s[1])
    starts, furthest = [s[1] for s in found], [0, *accumulate((s[2] for s in found), max)]
    for start, value in context_values(text):
        end = start + len(value)
        if furthest[bisect_left(starts, end)] <= start and value not in weak and guess_bits(value) >= MIN_BITS:
            found.append(("credential", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for kind, start, end in spans:
        if end > at:
            parts += [text[at : max(at, start)], f"[{kind}]"] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def word_ranks(texts: DataFrame) -> DataFrame:
    """(word, rank) of each word that at least two of the ``texts`` (text) use, by their number.

    A word's rank is one more than the number of commoner words. What follows a
    credential word does not count, so that no secret becomes a word.
    """
    plain = F.lower(F.regexp_replace("text", CONTEXT.pattern, " "))
    words = texts.select(F.explode(F.array_distinct(F.split(plain, r"\P{L}+"))).alias("word")).where(F.length("word").between(*WORD_LENGTHS))
    counts = cut_lineage(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_WORD_DOCUMENTS))
    # One row for each different count: few, however many words there are.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words"))
    ranks = sizes.select("n", (F.sum("words").over(Window.orderBy(F.desc("n"))) - F.col("words") + 1).alias("rank"))
    return counts.join(ranks, "n").select("word", "rank")


def _broadcast_if_small(df: DataFrame, size: Column) -> DataFrame:
    """``df``, marked for broadcast if its rows of ``size`` bytes stay below the bound."""
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= MAX_BROADCAST_BYTES else df


def _open_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(k, v) for k, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) for v in open_values(t)]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.string())], ["text_key", "value"])


def _words_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column(0).to_pylist():
            words = sorted(words_inside(value))
            yield pa.RecordBatch.from_arrays([pa.array([value] * len(words), pa.string()), pa.array(words, pa.string())], ["value", "word"])


def _weak_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        weak = [v for v, known in rows if guess_bits(v, _RANKS | {k["word"]: min(k["rank"], _RANKS.get(k["word"], k["rank"])) for k in known}) < MIN_BITS]
        yield pa.RecordBatch.from_arrays([pa.array(weak, pa.string())], ["value"])


def weak_values(texts: DataFrame) -> DataFrame:
    """(text_key, weak) for the ``texts`` (text_key, text) with values after credential
    words that the words of all texts make easy to guess."""
    found = cut_lineage(texts.where("text IS NOT NULL").mapInArrow(_open_values, "text_key long, value string").distinct())
    inside = found.select("value").distinct().mapInArrow(_words_inside, "value string, word string")
    known = inside.join(word_ranks(texts), "word").groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("known"))
    weak = cut_lineage(known.mapInArrow(_weak_values, "value string"))
    return cut_lineage(found.join(_broadcast_if_small(weak, F.octet_length("value") + 16), "value").groupBy("text_key").agg(F.collect_list("value").alias("weak")))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        row, texts, weak = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()
        spans = [secret_spans(t or "", set(w or ())) for t, w in zip(texts, weak, strict=True)]
        clean = [_redacted(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
        yield pa.RecordBatch.from_arrays([row, pa.array(clean, pa.string()), pa.array(rows, kind)], ["row", "redacted", "secret_spans"])


def _scanned(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """(row, redacted, secret_spans); ``row`` holds the ``keep`` columns, so that no names clash."""
    kept = F.struct(*(F.col(f"`{c}`") for c in keep), F.lit(0).alias("_")).alias("row")
    chosen = docs.select(kept, F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    weak = weak_values(chosen.select("text_key", "text"))
    size = F.aggregate("weak", F.lit(32), lambda n, v: n + F.octet_length(v) + 16)
    rows = chosen.join(_broadcast_if_small(weak, size), "text_key", "left").select("row", "text", "weak")
    spans = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long"))
    return rows.mapInArrow(_scan, StructType([rows.schema["row"]]).add("redacted", "string").add("secret_spans", spans))


def find_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``redacted`` (the text, each secret
    replaced by its kind in brackets; null stays null) and ``secret_spans``.

    A null or empty text has no spans. The words of all texts are counted first.
    """
    return _scanned(docs, text_col, list(keep)).select(*(F.col("row").getField(c).alias(c) for c in keep), "redacted", "secret_spans")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets; all other columns stay."""
    found = _scanned(docs, "text", [c for c in docs.columns if c != "text"])
    return found.select(*(F.col("redacted").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three forms, a digest of their spans, and all spans as text."""
    found = find_secrets(docs)
    spans = F.col("secret_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "credential")
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans"))
