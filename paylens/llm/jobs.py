"""Ready-made jobs over a data folder's tables; each takes (spark, data_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import decontamination, language_model, mixing, near_duplicates, packing, page_text, pseudonyms, quality, secret_spans, sharding, vector_codes, vector_search


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def private_values_replaced(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    The key is ``key`` or the session's setting ``paylens.pseudonyms.key``. Without either, a
    new one is made for this run: values then stay linked within its result only."""
    key = key or spark.conf.get("paylens.pseudonyms.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_documents(spark, data_dir), key)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds keys, tokens and passwords."""
    return secret_spans.secret_digest(_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.quality_digest(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document, with 16 shards and with one more."""
    return sharding.shard_documents(_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are under a model of the whole corpus."""
    return language_model.backoff_scores(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, data_dir))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many copies of each document a sample as large as the corpus takes, without its text."""
    return mixing.sampling_plan(_documents(spark, data_dir), share=1.0).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    return decontamination.leak_digest(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for each vector, with what the code loses."""
    return vector_codes.compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
