"""Captured job cards to raw postings: normalise salary text, reject unreadable
cards, keep the first card per exact text, and build the four raw fields.

Deduplication is a grouping on the card text with map-side partial
aggregation: a promoted card repeated across a tenth (or a third) of all rows
collapses to one row per input partition before the shuffle, so no task ever
holds a hot text's copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import guess_city_line
from paylens.functions.salary import apply_stages, normalize_stages
from paylens.operators.cleaning import barrier

POSTING_COLUMNS = ("title", "salary", "city", "raw_text")


def distinct_cards(cards: DataFrame, key: str = "seq") -> DataFrame:
    """One row per card: rows repeating a ``seq`` are delivery copies."""
    return cards.dropDuplicates([key])


def with_salary_norm(cards: DataFrame, salary_col: str = "salary_text") -> DataFrame:
    """Add ``salary_norm``, the normalised salary text (null when unreadable).

    A barrier follows so that a later filter on ``salary_norm`` reads the value
    instead of re-running the normaliser in the predicate.
    """
    staged = apply_stages(cards, normalize_stages(F.col(salary_col)), keep=("salary_norm",))
    return barrier(staged, ("salary_norm",))


def reject_bad_cards(cards: DataFrame, salary_col: str = "salary_text") -> DataFrame:
    """Keep cards whose salary text normalises to a value; adds ``salary_norm``."""
    return with_salary_norm(cards, salary_col).where(F.col("salary_norm").isNotNull())


def first_per_text(
    accepted: DataFrame,
    order_cols: Sequence[str] = ("seq",),
    carry: Sequence[str] = ("salary_norm",),
    text_col: str = "card_text",
) -> DataFrame:
    """The earliest card (by ``order_cols``) for each exact text, with ``carry`` columns.

    ``min`` over a struct ordered by the arrival columns picks the first card;
    it is a partial aggregate, so copies collapse before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in carry])).alias("_first")
    return accepted.groupBy(text_col).agg(first).select(text_col, "_first.*")


def dedup_postings(accepted: DataFrame, key: str = "seq", text_col: str = "card_text") -> DataFrame:
    """First accepted card per exact text with ``n_seen``, the number of distinct
    cards (``key`` values) accepted with that text.

    Two aggregations: the first collapses delivery copies on (text, key), which
    spreads a hot text over many partitions; the second takes the first card
    and the count per text, again with partial aggregation.
    """
    per_card = accepted.groupBy(text_col, key).agg(F.first("salary_norm").alias("salary_norm"))
    return per_card.groupBy(text_col).agg(
        F.min(F.struct(F.col(key), F.col("salary_norm"))).alias("_first"),
        F.count(F.lit(1)).alias("n_seen"),
    ).select(text_col, f"_first.{key}", "_first.salary_norm", "n_seen")


def salary_history(accepted: DataFrame, text_col: str = "card_text") -> DataFrame:
    """Which salary each posting (exact text) showed, from when to when: a row for
    each run of successive cards with one salary, by capture time, then ``seq``.

    Runs are found within each hour of a posting and then joined across hours by
    one summary row per hour, so a posting that makes up a large part of all
    cards is worked on by many tasks.
    """
    cards = accepted.select(F.sha2(text_col, 256).alias("posting"), F.date_trunc("hour", "captured_at").alias("hour"), "captured_at", "seq", "salary_norm")
    order = Window.partitionBy("posting", "hour").orderBy("captured_at", "seq")
    changed = F.coalesce((F.col("salary_norm") != F.lag("salary_norm").over(order)).cast("long"), F.lit(0))
    runs = cards.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("posting", "hour", "run").agg(
        F.first("salary_norm").alias("salary"), F.min("captured_at").alias("seen_from"), F.max("captured_at").alias("seen_to"), F.count("*").alias("n_cards")
    )

    hours = runs.groupBy("posting", "hour").agg(F.count("*").alias("runs"), F.min_by("salary", "run").alias("first"), F.max_by("salary", "run").alias("last"))
    by_hour = Window.partitionBy("posting").orderBy("hour")
    hours = hours.withColumn("goes_on", F.coalesce((F.col("first") == F.lag("last").over(by_hour)).cast("long"), F.lit(0)))
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("posting", "hour", (F.coalesce(earlier, F.lit(0)) + 1 - F.col("goes_on")).alias("before"))

    versions = runs.join(hours, ["posting", "hour"]).groupBy("posting", (F.col("before") + F.col("run")).cast("int").alias("version"))
    history = versions.agg(F.first("salary").alias("salary"), F.min("seen_from").alias("seen_from"), F.max("seen_to").alias("seen_to"), F.sum("n_cards").alias("n_cards"))
    texts = accepted.groupBy(F.sha2(text_col, 256).alias("posting")).agg(F.first(text_col).alias(text_col))
    return history.join(texts, "posting").select(text_col, "version", "salary", "seen_from", "seen_to", "n_cards")


def card_to_posting(
    accepted: DataFrame, id_cols: Sequence[str] = ("seq",), text_col: str = "card_text", salary_col: str = "salary_norm"
) -> DataFrame:
    """The four raw posting fields of each accepted card.

    ``title`` is the text up to the first newline, unchanged; ``city`` is the
    collector's quick guess; ``raw_text`` is the whole text.
    """
    text = F.col(text_col)
    return accepted.select(
        *id_cols,
        F.substring_index(text, "\n", 1).alias("title"),
        F.col(salary_col).alias("salary"),
        guess_city_line(text).alias("city"),
        text.alias("raw_text"),
    )


def ingest_cards(cards: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Captured cards to raw postings: one row per exact text, from its first
    readable card in ``seq`` order; rejected cards never block a later copy."""
    accepted = reject_bad_cards(cards)
    first = first_per_text(accepted, order_cols=("seq",), carry=("salary_norm", *keep))
    return card_to_posting(first, id_cols=("seq", *keep))


def take_first(postings: DataFrame, n: int = 300, order_col: str = "seq") -> DataFrame:
    """The ``n`` postings that arrived first (a top-k: each partition keeps at most ``n``)."""
    return postings.orderBy(order_col).limit(n)
