"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, is written as Parquet
and read again. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.mixing import sampling_plan
from paylens.llm.near_duplicates import drop_near_duplicates
from paylens.llm.packing import pack_documents
from paylens.llm.quality import clean_documents
from paylens.llm.secret_spans import redact_secrets
from paylens.session import work_dir


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts have it now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines from the rest."""
    return _counted(clean_documents(docs), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret by its kind in brackets."""
    return _counted(redact_secrets(docs), docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out sources, languages and topics that are above their target share.

    Those below it stay whole. No document is repeated, as copies have just been removed."""
    return sampling_plan(docs, share=1.0).where("sampled").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
