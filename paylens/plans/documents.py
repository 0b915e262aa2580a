"""The skill and deduplication operators applied to a documents table
(``doc_id, text, n_chars``), showing they are not tied to the postings schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import functions as fx
from paylens import vocab
from paylens.operators import reports
from paylens.sources.tables import read_table


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return docs.select("doc_id", "n_chars", *fx.skill_flags(fx.skill_text(F.col("text"))))


def documents_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean document length with each skill minus without it."""
    flags = [(s, vocab.skill_column(s)) for s in vocab.SKILLS]
    return reports.premium_table(_flagged(spark, data_dir), "n_chars", flags)


def documents_skill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the skills each document mentions, or 无."""
    flags = [(s, F.col(vocab.skill_column(s))) for s in vocab.SKILLS]
    return _flagged(spark, data_dir).select("doc_id", fx.skill_tags(flags).alias("skill_tags"))


def documents_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First document per exact text with the number of copies.

    Texts are grouped by their SHA-256 digest rather than the text itself, so
    the shuffle moves 32 bytes per document instead of texts of up to tens of
    kilobytes; partial aggregation collapses copies before the shuffle.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").where(F.col("text").isNotNull())
    key = F.unhex(F.sha2(F.col("text"), 256))
    return (
        docs.groupBy(key.alias("_k"))
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"))
        .select("doc_id", "n_copies")
    )
