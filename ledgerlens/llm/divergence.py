"""How far the sources of each language differ in their choice of words.

Every source of a language gives each common term of that language a price: its smoothed
frequency there in billionths, also if the source never uses the term. Two sources are compared by
the sum of their price differences over all common terms. For that, each unordered pair of sources
meets in a task of its own as two sorted lists of (term id, count). A galloping intersection finds
the terms that both use; those of one side only, and the terms that neither uses, then follow from the counts
alone, so a task never handles terms that its sources don't have. A source is compared with its
whole language in the same way, which shows the terms it uses most beyond the usual.

Common terms are numbered in blocks of bounded size, and a task compares one block, so no list
grows with the data.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlens.llm.common import read_table, staged

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
BLOCK_TERMS = 65_536
STRIDE = 256
HELD_TERMS = 400_000
PIECE_BYTES = 4 << 20
# Lower-cases A to Z and turns every other ASCII character that isn't a letter into a blank.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    text, start = text.translate(TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, documents`` from ``lang, source, text``; counts are merged within each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def close() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in found.items():
                size = len(counts)
                yield from pa.table({"lang": [lang] * size, "source": [source] * size, "term": pa.array(counts, pa.binary()).cast(pa.string()),
                                     "count": pa.array(counts.values(), pa.int64()), "documents": pa.array(map(documents.get, counts), pa.int64())}
                                    ).to_batches(max_chunksize=100_000)
            found.clear()

        for batch in batches:
            for lang, source, body in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                counts, documents = found[lang, source]
                distinct: set[bytes] = set()
                for part in terms_of(body.as_py()):
                    counts.update(part)
                    distinct.update(part)
                documents.update(distinct)
            if sum(len(counts) for counts, _ in found.values()) > HELD_TERMS:
                yield from close()
        yield from close()

    kind = "lang string, source string, term string, count long, documents long"
    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(count, kind) \
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def prices(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / total), exact however large the counts are."""
    distinct, places = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (int(c) + SMOOTHING) // total for c in distinct], np.int64)[places]


def gallop(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each of the sorted ``keys`` stands in the sorted ``among``, or would stand.

    From the place of the keys before, steps double until they pass the next ``STRIDE`` keys; only
    that stretch is then searched. So the cost follows the shorter list.
    """
    found, at = np.empty(len(keys), np.int64), 0
    for lo in range(0, len(keys), STRIDE):
        part, reach = keys[lo:lo + STRIDE], STRIDE
        while at + reach < len(among) and among[at + reach] < part[-1]:
            reach *= 2
        found[lo:lo + STRIDE] = at + np.searchsorted(among[at:at + reach + 1], part)
        at = int(found[min(lo + STRIDE, len(keys)) - 1])
    return found


def merge(one: tuple[np.ndarray, np.ndarray, int], other: tuple[np.ndarray, np.ndarray, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term ids that one or both of two (ids, counts, total) have, with their price on each side."""
    (a, count_a, total_a), (b, count_b, total_b) = one, other
    if len(a) > len(b):
        ids, right, left = merge(other, one)
        return ids, left, right
    places = gallop(a, b)
    both = places < len(b)
    both[both] = b[places[both]] == a[both]
    rest = np.ones(len(b), bool)
    rest[places[both]] = False
    matched = np.zeros(len(a), np.int64)
    matched[both] = count_b[places[both]]
    return (np.concatenate([a, b[rest]]), prices(np.concatenate([count_a, np.zeros(rest.sum(), np.int64)]), total_a),
            prices(np.concatenate([matched, count_b[rest]]), total_b))


def compare_sources(docs: DataFrame, top: int = 50, least_documents: int = LEAST_DOCUMENTS, lang: str = "lang", source: str = "source",
                    text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: each source against the others of its language, and its outstanding terms.

    Terms are runs of letters; a language's common terms occur in at least ``least_documents`` of its
    documents. Rows of part ``pair`` name every other source of the language, the most different first.
    Rows of part ``term`` name the ``top`` terms whose price in the source exceeds that in the language most.
    Ties go by the item's bytes.

    NULL texts, languages and sources count as empty strings. A source without any term has pairs but no
    terms. If a language has no common term, all its differences are 0. Each row counts as a document, repeated or not.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = staged(term_counts(docs))
    common = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")) \
        .where(F.col("documents") >= least_documents)
    blocks = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("count").alias("n_words"))
    block = F.pmod(F.xxhash64("term"), F.floor(F.col("n_terms") / BLOCK_TERMS) + 1)
    number = F.row_number().over(W.partitionBy("lang", "block").orderBy("term"))
    terms = staged(common.join(blocks, "lang").withColumn("block", block).withColumn("id", number)
                   .select("lang", "term", "block", "id", "count", "n_terms", "n_words"))

    lists = F.array_sort(F.collect_list(F.struct("id", "count"))).alias("terms")
    used = staged(counts.select("lang", "source", "term", "count").join(terms.select("lang", "term", "block", "id"), ["lang", "term"]).drop("term"))
    smoothed = (F.coalesce("n_words", F.lit(0)) + SMOOTHING * F.col("n_terms")).alias("total")
    sources = docs.select("lang", "source").distinct() \
        .join(used.groupBy("lang", "source").agg(F.sum("count").alias("n_words")), ["lang", "source"], "left") \
        .join(blocks.select("lang", "n_terms"), "lang", "left").na.fill(0, ["n_terms"])
    sources = staged(sources.select("lang", "source", "n_terms", smoothed))
    places = terms.groupBy("lang", "block").agg(lists, F.first(F.col("n_words") + SMOOTHING * F.col("n_terms")).alias("total"))
    own = staged(sources.join(places.select("lang", "block"), "lang").join(used.groupBy("lang", "source", "block").agg(lists), ["lang", "source", "block"], "left")
                 .select("lang", "source", "block", F.coalesce("terms", F.array().cast("array<struct<id:int,count:bigint>>")).alias("terms"), "total"))

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """The summed difference and the number of terms found; against the whole language, the ``top`` terms instead."""
        sides = []
        for side in (left, right):
            rows = side["terms"].combine_chunks().flatten()
            sides.append((rows.field("id").to_numpy(), rows.field("count").to_numpy(), side["total"][0].as_py()))
        ids, one, other = merge(*sides)
        if key[3].as_py():
            more = np.flatnonzero((one > other) & np.isin(ids, sides[0][0]))
            best = more[np.lexsort((ids[more], other[more] - one[more]))[:top]]
            found, value = ids[best], (one - other)[best]
        else:
            found, value = np.array([len(ids)]), np.array([np.abs(one - other).sum()])
        return pa.table([pa.array([k.as_py()] * len(found), t) for k, t in zip(key, kind.types)]
                        + [pa.array(found, pa.int64()), pa.array(value, pa.int64())], schema=kind)

    kind = pa.schema([("lang", pa.string()), ("source", pa.string()), ("other", pa.string()), ("whole", pa.bool_()), ("block", pa.int64()),
                      ("found", pa.int64()), ("value", pa.int64())])
    keys = ["lang", "source", "other", "whole", "block"]
    pairs = sources.join(sources.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total")), "lang").where("source < other")
    named = pairs.select("lang", "source", "other", F.lit(False).alias("whole"))
    alone = own.select("*", F.lit("").alias("other"), F.lit(True).alias("whole"))
    left = named.join(own, ["lang", "source"]).unionByName(alone)
    right = named.join(own.withColumnRenamed("source", "other"), ["lang", "other"]) \
        .unionByName(alone.drop("terms", "total").join(places, ["lang", "block"]))
    right = right.toDF(*right.columns)
    compared = staged(left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(
        compare, "lang string, source string, other string, whole boolean, block long, found long, value long"))

    # Terms that neither side uses all have the same difference.
    absent = F.expr(f"abs({SCALE * SMOOTHING}L div nullif(total, 0) - {SCALE * SMOOTHING}L div nullif(other_total, 0))")
    merged = compared.where("not whole").groupBy("lang", "source", "other").agg(F.sum("found").alias("found"), F.sum("value").alias("value"))
    sums = pairs.join(merged, ["lang", "source", "other"], "left").select(
        "lang", "source", "other", F.coalesce(F.col("value") + (F.col("n_terms") - F.col("found")) * absent, F.lit(0)).alias("value"))
    both_ways = sums.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value") \
        .union(sums.select("lang", "other", F.lit("pair"), "source", "value"))
    outstanding = compared.where("whole").join(terms.select("lang", "block", F.col("id").cast("long").alias("found"), "term"), ["lang", "block", "found"]) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return both_ways.union(outstanding).withColumn("rank", F.row_number().over(order)) \
        .where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_differences(spark: SparkSession, location: str) -> DataFrame:
    """How the sources of each language differ in all documents."""
    return compare_sources(read_table(spark, location, "documents"))
