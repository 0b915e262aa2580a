"""Jobs over fetched listing pages: cards, the raw snapshot and the clean table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from paylens.operators import cleaning, ingest
from paylens.session import stored_rows
from paylens.sources import csv_files
from paylens.sources.pages import extract_cards as cards_of
from paylens.sources.tables import load_clean_table, place_for, read_table

log = logging.getLogger("paylens")

PAGE_ORDER = ("fetched_at", "page_id", "pos")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-result pages as fetched."""
    return read_table(spark, data_dir, "listing_pages")


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every stored listing page, with its text lines and salary text."""
    return cards_of(listing_pages(spark, data_dir))


def page_postings(pages: DataFrame) -> DataFrame:
    """Raw postings from pages: normalise, reject, then keep the first card per
    exact text in (fetched_at, page_id, pos) order."""
    accepted = ingest.reject_bad_cards(cards_of(pages, keep=("fetched_at",)))
    first = ingest.first_per_text(accepted, order_cols=PAGE_ORDER, carry=("salary_norm",))
    return ingest.card_to_posting(first, id_cols=("page_id", "pos"))


def crawl_pages_to_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw postings from all pages, saved as the newest CSV snapshot at ``path``."""
    postings = stored_rows(page_postings(listing_pages(spark, data_dir)), "crawl")
    snapshot = place_for(spark, path, "crawl-snapshot")
    wrote = csv_files.write_csv(postings.select(*ingest.POSTING_COLUMNS), snapshot)
    log.info("snapshot %s", snapshot if wrote else "not written (no cards kept)")
    return postings


def pages_to_clean_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Pages to raw postings to the newest clean table at ``path``, in one job."""
    keys = ("page_id", "pos")
    obs = Observation("pages_to_clean_table")
    clean = cleaning.clean_postings(page_postings(listing_pages(spark, data_dir)), id_cols=keys, stored_names=True, observation=obs)
    path = place_for(spark, path, "pages-clean")
    clean.write.parquet(path)
    cleaning.log_clean_funnel(obs)
    return load_clean_table(spark, path).select(*keys, *cleaning.CLEAN_COLUMNS)
