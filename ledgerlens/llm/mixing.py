"""Mix sources to target weights by capped water-filling.

Every source gets the share of its weight, but at most ``max_epochs`` times its own
size. What a source can't take is shared among the others in proportion to their
weights, until no target is above its cap. Each document is then repeated the whole
number of epochs of its source, and a seeded part of the source once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlens.llm.common import free_name, read_table, staged

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
ROWS_PER_BLOCK = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """``source, source_size, rows`` plus ``target``: each source's words in the mix.

    Weights repeat over the sources in code point order, NULL last. With sources sorted by
    cap over weight, those that fill up come first, so running sums give the level at which
    the remaining sources share what is left; no loop is needed.
    """
    order = W.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    fill = W.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").isNull(), F.encode("source", "UTF-8"))
    before, after = fill.rowsBetween(W.unboundedPreceding, -1), fill.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))) \
        .withColumn("level", F.when(level * F.col("weight") < F.col("cap"), level)) \
        .withColumn("level", F.max("level").over(everything)) \
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))) \
        .drop("weight", "cap", "level")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, max_epochs: float = 3.0, seed: int = 7,
             source: str = "source", text: str = "text", doc_id: str = "doc_id", into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: size, source_size, target, repeats and part.

    A document goes into the mix ``repeats`` times in full and once more with its first ``part``
    words. Sources are cut into blocks of bounded size by a seeded hash. In each block the
    documents of lowest hash get one more copy until the block's budget is spent; only the one
    at the limit gets a part of a copy, so each source meets its target to the word. Just hashes
    and sizes are shuffled; the limits, one row a block, are joined back to the documents.

    A NULL text has size 0. NULL sources form one source. Rows that repeat both id and text share
    one decision. A column already named ``into`` is replaced.
    """
    keyed = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != into]).alias("row"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("draw"))
    draws = keyed.groupBy("source", "draw").agg(F.sum("size").alias("words"))
    sizes = draws.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("draws"))
    sources = staged(source_targets(sizes, weights, max_epochs).select(
        F.col("source").alias("of"), "source_size", "target", (F.floor(F.col("draws") / ROWS_PER_BLOCK) + 1).alias("blocks"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("epochs")))
    block = F.pmod(F.xxhash64("draw"), "blocks")
    in_block = W.partitionBy("of", "block")
    before = F.coalesce(F.sum("words").over(in_block.orderBy("draw").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    budget = F.sum("words").over(in_block) * (F.col("epochs") - F.floor("epochs"))
    limits = draws.join(sources, F.col("source").eqNullSafe(F.col("of"))) \
        .select("of", block.alias("block"), "draw", "words", "epochs").withColumn("left", budget - before) \
        .groupBy("of", "block").agg(F.max(F.when(F.col("left") > 0, F.struct(
            "draw", F.least(F.coalesce(F.try_divide("left", "words"), F.lit(1.0)), F.lit(1.0)).alias("share")))).alias("limit"))
    limits = staged(limits.select(F.col("of").alias("limit_of"), F.col("block").alias("limit_block"), "limit"))
    placed = keyed.join(sources, F.col("source").eqNullSafe(F.col("of"))) \
        .join(limits, F.col("source").eqNullSafe(F.col("limit_of")) & (block == F.col("limit_block")))
    part = F.when(F.col("draw") < F.col("limit.draw"), F.col("size")) \
        .when(F.col("draw") == F.col("limit.draw"), F.round(F.col("size") * F.col("limit.share")).cast("long")).otherwise(0)
    return placed.select("row.*", F.struct(
        "size", "source_size", "target", F.floor("epochs").alias("repeats"), part.alias("part")).alias(into))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as many times as the plan repeats it, with the columns of ``docs``.

    Documents stay whole: the part of a copy at a block's limit rounds to a full copy or to none.
    Documents without words count as nothing and appear once.
    """
    into = free_name(docs, "mix")
    mix = F.col(into)
    copies = F.when(mix["size"] == 0, 1).otherwise(mix["repeats"] + (2 * mix["part"] >= mix["size"]).cast("long"))
    return plan_mix(docs, into=into, **settings) \
        .withColumn(into, F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(docs.columns)


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1, repeating."""
    mix = F.col("mix")
    return plan_mix(read_table(spark, location, "documents")).select(
        "doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        (mix["repeats"] * mix["size"] + mix["part"]).alias("taken"))
