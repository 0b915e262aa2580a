"""Jobs over captured job cards: salary normalisation, rejection, deduplication,
the collector's target, and the path from cards to the clean table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import functions as fx
from paylens.operators import cleaning, ingest, reports
from paylens.session import work_dir
from paylens.sources import csv_files
from paylens.sources.tables import read_table

log = logging.getLogger("paylens")


def job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured cards as delivered (delivery copies share a ``seq``)."""
    return read_table(spark, data_dir, "job_cards")


def normalize_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's screen-read salary text, normalised (null when not a salary)."""
    cards = ingest.distinct_cards(job_cards(spark, data_dir).select("seq", "salary_text"))
    return cards.select("seq", "salary_text", fx.normalize_salary_text(F.col("salary_text")).alias("salary_norm"))


def reject_bad_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose salary text normalises; the rest are rejected."""
    cards = ingest.distinct_cards(job_cards(spark, data_dir).select("seq", "card_text", "salary_text"))
    return ingest.reject_bad_cards(cards).select("seq", "card_text", "salary_norm")


def card_to_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four raw posting fields of every accepted card, before deduplication."""
    cards = ingest.distinct_cards(job_cards(spark, data_dir).select("seq", "card_text", "salary_text"))
    return ingest.card_to_posting(ingest.reject_bad_cards(cards))


def guess_city_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's quick city guess for every card."""
    cards = ingest.distinct_cards(job_cards(spark, data_dir).select("seq", "card_text"))
    return cards.select("seq", fx.guess_city_line(F.col("card_text")).alias("city_guess"))


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First accepted card per exact text, with how many cards shared the text."""
    accepted = ingest.reject_bad_cards(job_cards(spark, data_dir).select("seq", "card_text", "salary_text"))
    return ingest.dedup_postings(accepted)


def ingest_cards_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings from captured cards: first readable card per exact text."""
    return ingest.ingest_cards(job_cards(spark, data_dir).select("seq", "card_text", "salary_text"))


def take_first_postings(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """The first ``n`` distinct postings in arrival order (the collection target)."""
    return ingest.take_first(ingest_cards_batch(spark, data_dir), n)


def collect_until_target(spark: SparkSession, data_dir: str, n: int = 300, out_dir: str | None = None) -> DataFrame:
    """Consume card batches in ``batch_no`` order until ``n`` distinct postings
    are collected, saving the CSV snapshot after each batch that adds any.

    Each step reads one batch (a pushed-down filter on ``batch_no``), drops
    texts already collected (at most ``n``, so the anti-join's build side is
    bounded by the target) and takes the earliest new postings up to the
    target.  Reading stops at the batch that reaches the target.
    """
    out_dir = out_dir or work_dir(spark, "collect")
    table, snapshot = f"{out_dir}/collected", f"{out_dir}/snapshot"
    if _exists(spark, table):
        raise ValueError(f"{table} already holds a collection; give a new folder")
    cards = job_cards(spark, data_dir).select("seq", "batch_no", "card_text", "salary_text")
    have, batch, stop_batch, saved = 0, None, None, False
    while have < n:
        nxt = cards.where(F.col("batch_no") > batch) if batch is not None else cards
        batch = nxt.agg(F.min("batch_no")).first()[0]
        if batch is None:
            break
        stop_batch = batch
        fresh = ingest.ingest_cards(cards.where(F.col("batch_no") == batch), keep=("batch_no",))
        if have:
            seen = spark.read.parquet(table).select("raw_text")
            fresh = fresh.join(F.broadcast(seen), "raw_text", "left_anti")
        added = ingest.take_first(fresh, n - have).select("seq", "title", "salary", "city", "raw_text", "batch_no")
        added.write.mode("append").parquet(table)
        total = spark.read.parquet(table).count()
        if total > have:
            # after the first save, each save replaces the snapshot this run wrote
            snap = spark.read.parquet(table).orderBy("seq").select(*ingest.POSTING_COLUMNS)
            saved = csv_files.write_csv(snap, snapshot, replace=saved) or saved
            log.info("batch %s: %d postings collected", batch, total)
        have = total
    if stop_batch is None:
        return spark.createDataFrame([], "seq bigint, title string, salary string, city string, raw_text string, stop_batch bigint")
    return spark.read.parquet(table).select(
        "seq", *ingest.POSTING_COLUMNS, F.lit(stop_batch).cast("bigint").alias("stop_batch")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def cards_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured cards ingested, deduplicated and cleaned into the clean table."""
    postings = ingest_cards_batch(spark, data_dir)
    return cleaning.clean_postings(postings, id_cols=("seq",))


def city_pay_from_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """City pay ranking end to end from captured cards."""
    return reports.city_salary_ranking(cards_to_clean_table(spark, data_dir))


def dated_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean postings from captured cards, each dated by its first readable card's capture time."""
    cards = job_cards(spark, data_dir).select("seq", "captured_at", "card_text", "salary_text")
    postings = ingest.ingest_cards(cards, keep=("captured_at",))
    return cleaning.clean_postings(postings, id_cols=("seq", "captured_at"))


def monthly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and pay per month, from captured cards."""
    return reports.monthly_salary_trend(dated_clean_postings(spark, data_dir))


def posting_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which salary each posting showed over all its captures, from when to when."""
    cards = ingest.distinct_cards(job_cards(spark, data_dir).select("seq", "captured_at", "card_text", "salary_text"))
    return ingest.salary_history(ingest.reject_bad_cards(cards))
