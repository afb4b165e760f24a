"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, with no ring
table. Appending a shard moves into it only the share of keys that it must hold;
no key moves between the shards that were there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlens.llm.common import read_table

# Expected jumps grow with the logarithm of the shard count, so a second, full
# round of steps is needed only for about one key in 10**20.
USUAL_STEPS = 64
ROWS_PER_BLOCK = 100_000


def _state(shard: Column, following: Column) -> Column:
    return F.named_struct(F.lit("shard"), shard, F.lit("next"), following)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a 64-bit key; a NULL key counts as 0.

    The n-th pseudo-random number of a key is a hash of the key and n. From shard b
    the key jumps to floor((b + 1) / r) with r uniform in (0, 1]; its shard is the
    last one before a jump leaves the range.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(0))

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        reach = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(state["next"] < shards, _state(state["next"], reach)).otherwise(state)

    start = _state(F.lit(-1).cast("long"), F.lit(0).cast("long"))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_STEPS))), start, jump)
    if shards > USUAL_STEPS:
        walk = F.when(walk["next"] >= shards, walk).otherwise(
            F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump))
    return walk["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """All rows and columns of ``docs`` with the shard of ``key`` in column ``into``.

    Nothing is shuffled. A column already named ``into`` is replaced. Rows that repeat
    a key share its shard; NULL keys share the shard of key 0.
    """
    return docs.withColumn(into, jump_shard(F.col(key), shards))


def shard_manifest(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its size, checksum, shard, slot in the shard and shard after growth.

    Slots number a shard's documents from 0 without gaps. They come from row numbers within
    blocks of bounded size plus the sizes of the blocks before, so no task sorts a whole shard.
    Only ids, sizes and checksums are shuffled, and repeated rows travel as one row with a count.
    A NULL text has no bytes (checksum 0). An empty table gives an empty manifest.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = docs.select(F.col(doc_id).alias("doc_id"), size.alias("size"),
                       F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"))
    blocks = docs.select(doc_id).count() // (shards * ROWS_PER_BLOCK) + 1
    rows = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("shard", jump_shard(F.col("doc_id"), shards)) \
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").agg(F.sum("copies").alias("held")) \
        .select("shard", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = W.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size") \
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = rows.withColumn("upto", F.sum("copies").over(inside)).join(starts, ["shard", "block"])
    first = F.col("start") + F.col("upto") - F.col("copies")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("slot"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """The manifest of all documents in 16 shards."""
    return shard_manifest(read_table(spark, location, "documents"), 16)
