"""Finds and removes benchmark passages in training documents.

Words are runs of digits, letters and characters beyond ASCII, with A to Z folded to
lower case. Every ten consecutive words of a benchmark item are a window; an item of
fewer words is one window. Only every fifth place of a document is looked up, by a hash of
its next six words: wherever a window occurs, it holds one such place whole. The table of
all hashes that windows can hold is small and lies in each task. Places found are then
compared word by word with the window.

Defined cases: a null or empty text has no words and neither leaks nor is leaked; items
without an id mark words but are not listed; repeated documents and items each count;
other columns are kept whatever their names. Without items nothing is contaminated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.text import cut_lineage

#: Words in a window.
WINDOW = 10
#: More hashes than this are joined by a shuffle instead of being sent to every task.
MOST_SENT = 500_000

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _folded(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP + "+"), "")


def _seed(size: int) -> tuple[int, int]:
    """Distance of the places looked up for windows of a size, and words hashed there."""
    step = (size + 1) // 2
    return step, size - step + 1


def _seed_key(words: str, at: Column, size: int) -> Column:
    """Hash of the words that follow place ``at`` (from 0), whatever their case."""
    return F.xxhash64(F.lit(size), F.lower(F.concat_ws(" ", *(F.get(words, at + i) for i in range(_seed(size)[1])))))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct ``window`` (its words) with the ``items`` (ids) that have it."""
    worded = items.select(F.col(id_col).cast("string").alias("item"), _words(_folded(F.col(text_col))).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - WINDOW + 1, F.lit(1))
    windows = worded.select("item", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("words", i, WINDOW))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _merged(hits: Column) -> Column:
    """Sorted (first, last) word positions as spans that do not touch."""
    earliest = F.get(hits, F.lit(0))
    start = F.struct(earliest["first"].alias("first"), earliest["last"].alias("last"), F.filter(hits, lambda h: F.lit(False)).alias("done"))

    def add(spans: Column, hit: Column) -> Column:
        joins = hit["first"] <= spans["last"] + 1
        ended = F.struct(spans["first"].alias("first"), spans["last"].alias("last"))
        return F.struct(
            F.when(joins, spans["first"]).otherwise(hit["first"]).alias("first"),
            F.greatest(spans["last"], hit["last"]).alias("last"),
            F.when(joins, spans["done"]).otherwise(F.concat(spans["done"], F.array(ended))).alias("done"),
        )

    def finish(spans: Column) -> Column:
        return F.concat(spans["done"], F.array(F.struct(spans["first"].alias("first"), spans["last"].alias("last"))))

    return F.when(F.size(hits) > 0, F.aggregate(hits, start, add, finish)).otherwise(hits)


def find_leaks(docs: DataFrame, items: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of each document with ``n_words``, ``spans`` (first and last
    position, from 1, of each run of words that lies in benchmark windows) and ``items``
    (ids of the items found, sorted as text)."""
    windows = cut_lineage(item_windows(items))
    sizes = [r[0] for r in windows.select(F.size("window")).distinct().collect()]  # at most WINDOW values
    keys = F.array().cast("array<struct<shift:int,key:bigint>>")
    for n in sizes:
        own = F.array(*(F.struct(F.lit(i).alias("shift"), _seed_key("window", F.lit(i), n).alias("key")) for i in range(_seed(n)[0])))
        keys = F.when(F.size("window") == n, own).otherwise(keys)
    windows = windows.select(F.array_join("window", " ").alias("phrase"), F.size("window").alias("size"), "items", F.inline(keys))
    sent = windows.count() <= MOST_SENT

    def places_of(n: int) -> Column:
        step, length = _seed(n)
        places = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)), F.lit(step))
        return F.transform(places, lambda i: F.struct((i + 1).alias("place"), _seed_key("words", i, n).alias("key")))

    # A place 0 stands for the document itself, so that one without hits stays.
    itself = F.array(F.struct(F.lit(0).alias("place"), F.lit(None).cast("long").alias("key")))
    worded = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), _words(F.col(text_col)).alias("words"))
    listed = worded.withColumns({"places": F.concat(itself, *(places_of(n) for n in sizes)), "n_words": F.size("words")})
    # The outer form keeps Spark from working the places out twice, to test for empty arrays.
    placed = listed.select("kept", "row", "n_words", "words", F.inline_outer("places"), F.lit(0).alias("skipped"))
    if not sent:  # places are shuffled, each with the words around it
        placed = placed.withColumn("skipped", F.greatest(F.col("place") - WINDOW, F.lit(0))).withColumn("words", F.slice("words", F.col("skipped") + 1, 2 * WINDOW))
    looked_up = placed.join(F.broadcast(windows) if sent else windows, "key", "left").withColumn("at", F.col("place") - F.coalesce("shift", F.lit(0)))
    # Generated code covers all from here to the selected columns, so rows without a hit never carry their words.
    here = F.array_join(F.slice("words", F.greatest(F.col("at") - F.col("skipped"), F.lit(1)), "size"), " ")
    same = (F.col("at") > 0) & (_folded(here) == F.col("phrase"))
    found = looked_up.where((F.col("place") == 0) | same)
    hit = F.when(F.col("place") > 0, F.struct(F.col("at").alias("first"), (F.col("at") + F.col("size") - 1).alias("last")))
    found = found.select("kept", "row", "n_words", hit.alias("hit"), "items")
    leaks = found.groupBy("row", "kept").agg(F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_list("hit")).alias("hits"), F.collect_set("items").alias("items"))
    return leaks.select("kept.*", "n_words", _merged(F.col("hits")).alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def remove_leaks(docs: DataFrame, items: DataFrame, whole: bool = False, text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, or with ``whole`` without the documents that have any."""
    key = F.struct(F.xxhash64(text_col), F.length(text_col))
    texts = docs.select(key.alias("of_text"), text_col)
    leaks = find_leaks(texts, items, ("of_text",), text_col).where(F.size("spans") > 0).select("of_text", "spans").dropDuplicates(["of_text"])
    every = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(text_col).alias("whole_text"), key.alias("of_text"))
    if whole:
        return every.join(leaks, "of_text", "left_anti").select("doc.*")
    pieces = F.regexp_extract_all("whole_text", F.lit(f"{_GAP}*+{_WORD}++"), F.lit(0))

    def in_span(i: Column) -> Column:
        return F.exists("spans", lambda s: (i + 1 >= s["first"]) & (i + 1 <= s["last"]))

    rest = F.concat(F.array_join(F.filter(pieces, lambda _, i: ~in_span(i)), ""), F.regexp_extract("whole_text", f"{_GAP}*+$", 0))
    text = F.when(F.col("spans").isNull(), F.col("whole_text")).otherwise(rest)
    return every.join(leaks, "of_text", "left").select(F.col("doc").withField(f"`{text_col}`", text).alias("doc")).select("doc.*")


def leak_digest(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    leaks = find_leaks(docs, items)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    ids = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return leaks.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), (n_hit > 0).alias("contaminated"))
