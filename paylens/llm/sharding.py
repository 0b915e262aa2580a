"""Assign rows to shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. With one more
shard, each key either stays or moves to the new shard, and the expected part
that moves is the new shard's fair share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Ranges of hashed keys in which places within a shard are counted separately.
SLOT_RANGES = 1024
_MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of each key.

    The key jumps forward through shard counts: from shard b it next moves at
    count (b + 1) / r for a fresh uniform r, and stays at its last shard below
    ``shards``. The number of jumps grows with the logarithm of ``shards``; more
    than 64 never happen in practice, and would stop at the same shard for any count.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        after = F.least(F.floor((state["next"] + 1) / draw), F.lit(2**62).cast("long"))
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), after.alias("next"))).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS))), start, jump, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, a null text counting as none;
    ``grown_shard`` is the shard with one shard more. ``slot`` counts the rows of a
    shard from 0 without gaps. A null key is a key of its own; repeated rows share
    a shard and have slots of their own.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key_col).alias("doc_id"),
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = rows.withColumns({"shard": jump_shard(F.col("doc_id"), shards), "grown_shard": jump_shard(F.col("doc_id"), shards + 1)})

    # Places are counted within many small ranges of a shard, which start where
    # the ranges before them end; the table of starts has shards * SLOT_RANGES rows.
    part = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_RANGES)).cast("int")
    rows = rows.withColumn("_part", part)
    sizes = rows.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("_place", F.row_number().over(within) - 1).join(F.broadcast(starts), ["shard", "_part"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("_start") + F.col("_place")).alias("slot"), "grown_shard")
