"""Quality rules for web documents, within a document and across a host's documents.

A line that many different documents of one host carry is boilerplate: a licence
note, a menu, a disclaimer. Such lines are removed, and a document that loses most
of its text with them is rejected, as are short and repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.text import cut_lineage

SPACE_CHARACTERS = " \t\n\v\f\r"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate when this many different documents of its host carry it.
MAX_LINE_DOCUMENTS = 20
#: A document is depleted when boilerplate makes up more than this share of its characters.
MAX_REMOVED_SHARE = 0.5
#: Lines with this many three-word windows are compared by a sketch of so many of them.
LONG_LINE_WINDOWS = 16
SKETCH_WINDOWS = 8


def line_key(line: Column) -> Column:
    """Hash of a line in lower case, without white space at its ends."""
    return F.xxhash64(F.lower(F.trim(line, F.lit(SPACE_CHARACTERS))))


def split_words(text: Column) -> Column:
    """The words of a text. Splitting at one plain character is far faster than at a pattern."""
    for c in SPACE_CHARACTERS[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(ordered: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    ``ordered`` has hash and position of each window, sorted, so that equal
    windows are neighbours.
    """
    again = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))
    places = F.sort_array(F.transform(again, lambda w: w["i"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n")), lambda s: s["n"])
    return F.when(F.size(ordered) == 0, 0).otherwise(covered).cast("long")


def smallest_windows(windows: Column) -> Column:
    """The smallest window hashes of a long line, null for a short one."""
    return F.when(F.size(windows) >= LONG_LINE_WINDOWS, F.slice(F.sort_array(F.array_distinct(windows)), 1, SKETCH_WINDOWS))


def line_sketch(key: str, low: str) -> Column:
    """Hashes of which near copies of a long line share some, and other lines none.

    They are neighbours among its smallest window hashes ``low``. A short line has
    its key alone, as one word makes it another line. A null line has none.
    """
    pairs = F.transform(F.slice(low, 2, SKETCH_WINDOWS), lambda h, i: F.xxhash64(h, F.get(low, i)))
    return F.when(F.col(key).isNull(), F.array().cast("array<bigint>")).when(F.size(pairs) > 0, pairs).otherwise(F.array(key))


def text_measures(docs: DataFrame) -> DataFrame:
    """Measures of each text, its lines as (key, chars), and the sketches ``first`` of
    its longest line, whose key is ``longest``, and ``second`` of the longest other line."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each step passes on only what later steps need: rows are copied between them.
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("source"), F.lit("")).alias("host"),
        F.xxhash64("doc_id", "source", "text").alias("row_key"),
        F.length(text).alias("n_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )

    def longest(lines: Column) -> Column:
        return F.array_max(F.transform(lines, lambda x: F.struct(F.length(x).alias("n"), x.alias("x"))))["x"]

    texts = texts.withColumn("top", longest(F.col("lines"))).withColumn("longest", line_key(F.col("top")))
    texts = texts.withColumn("next", longest(F.filter("lines", lambda x: line_key(x) != F.col("longest"))))
    texts = texts.withColumns({"next_longest": F.when(F.col("next").isNotNull(), line_key(F.col("next"))), "top_words": split_words(F.col("top")), "next_words": split_words(F.col("next"))})

    def windows(words: str) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.transform(firsts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    hashed = texts.select(
        *("doc_id", "host", "row_key", "n_chars", "n_symbols"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(line_key(x).alias("line"), F.length(x).alias("chars"))).alias("lines"),
        windows("words").alias("windows"),
        *("longest", "next_longest"),
        windows("top_words").alias("top_windows"),
        windows("next_words").alias("next_windows"),
    )
    hashed = hashed.withColumns({"top_low": smallest_windows(F.col("top_windows")), "next_low": smallest_windows(F.col("next_windows"))})
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    found = hashed.select(
        *(c for c in hashed.columns if not c.endswith(("windows", "_low", "next_longest"))),
        line_sketch("longest", "top_low").alias("first"),
        line_sketch("next_longest", "next_low").alias("second"),
        F.when(some, ordered).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")).alias("ordered"),
    )
    return found.withColumn("n_repeat_words", repeated_words(F.col("ordered"))).drop("ordered")


def boilerplate_lines(measured: DataFrame, limit: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(host, line) of lines that at least ``limit`` different documents of a host carry.

    For each of its lines, a document is known by its longest other line: what a
    line is found with tells whether it is boilerplate, however long it is itself.
    Documents with copies or near copies of one other line form a group and count
    once together, each for one over the size of the group.
    """
    lines = measured.select("host", "longest", "first", "second", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    often = lines.groupBy("host", "line").count().where(F.col("count") >= limit).select("host", "line")
    sketch = F.when(F.col("line") == F.col("longest"), F.col("second")).otherwise(F.col("first"))
    # Without another line, the documents are copies of the line itself.
    sketch = F.when(F.size(sketch) > 0, sketch).otherwise(F.array("line"))
    alike = cut_lineage(lines.select("host", "line", sketch.alias("sketch")).join(often, ["host", "line"]).groupBy("host", "line", "sketch").agg(F.count("*").alias("n")))
    parts = alike.select("host", "line", F.xxhash64("sketch").alias("other"), "n", F.explode("sketch").alias("part"))
    sizes = parts.groupBy("host", "line", "part").agg(F.sum("n").alias("size"))
    groups = parts.join(sizes, ["host", "line", "part"]).groupBy("host", "line", "other").agg((F.max("n") / F.max("size")).alias("share"))
    return groups.groupBy("host", "line").agg(F.round(F.sum("share"), 6).alias("documents")).where(F.col("documents") >= limit).select("host", "line")


def quality_verdicts(docs: DataFrame, limit: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, source).

    ``base_failed`` marks short and repetitive texts, ``kept`` those that pass both
    this and the boilerplate rule; ``boilerplate`` lists the keys of a text's
    boilerplate lines (null: none). A null text has no words and fails. Rows
    without a source form one host. Repeated rows get equal verdicts.
    """
    measured = cut_lineage(text_measures(docs))
    lines = measured.select("row_key", "host", F.explode("lines.line").alias("line"))
    found = lines.join(boilerplate_lines(measured, limit), ["host", "line"]).groupBy("row_key").agg(F.collect_set("line").alias("boilerplate"))
    rows = measured.join(found, "row_key", "left")

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda n, x: n + x["chars"])

    removed = F.coalesce(chars(F.filter("lines", lambda x: F.array_contains("boilerplate", x["line"]))), F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "removed_chars": removed.cast("long")})
    depleted = F.col("removed_chars") > MAX_REMOVED_SHARE * F.col("n_chars")
    return rows.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("lines", "longest", "first", "second", "host", "n_chars")


def clean_documents(docs: DataFrame, limit: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """The documents that pass, without their boilerplate lines; other columns stay."""
    verdicts = quality_verdicts(docs, limit).where("kept").select(F.col("row_key").alias("_key"), F.col("boilerplate").alias("_boilerplate")).dropDuplicates(["_key"])
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text")).join(verdicts, "_key")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_boilerplate", line_key(x))), "\n")
    return rows.withColumn("text", F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(rest)).select(docs.columns)


def quality_digest(docs: DataFrame) -> DataFrame:
    """The measures and verdicts without the lists of line keys."""
    return quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars")
