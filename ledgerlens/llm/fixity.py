"""Compare replicas of web archives by hash trees and locate damaged records.

The leaves of an archive's tree are ranges of ``LEAF_BYTES`` offsets, hashed from the digests of
the records that start there; every node above hashes ``FANOUT`` ranges in order. Replicas with
equal roots are equal. Otherwise only the children of nodes that differ are read and compared,
down to the records themselves. Offsets come from the archive's index, so a lost record leaves a
gap and doesn't move those behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerlens.llm.common import staged

LEAF_BYTES = 1 << 16
FANOUT = 16


def warc_record(url: Column, body: Column) -> Column:
    """The bytes of a WARC/1.0 response record; a NULL url or body counts as empty."""
    body = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def hash_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """The levels of the archives' trees, from records (``archive, place, digest``) to one root per archive.

    ``place`` is a record's offset on the lowest level and the number of a range above it. Only
    digests are shuffled; a node gathers at most the records of one leaf or ``FANOUT`` children.
    """
    levels = [staged(records.select("archive", F.col("offset").alias("place"), F.sha2("record", 256).alias("digest")))]
    for level in range(height):
        inside = F.floor(F.col("place") / (FANOUT if level else LEAF_BYTES))
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))
        levels.append(staged(levels[-1].groupBy("archive", inside.alias("range")).agg(
            F.sha2(F.to_json(children), 256).alias("digest")).withColumnRenamed("range", "place")))
    return levels


def unmatched_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """``archive, offset, first_sha256, second_sha256`` of the records that only one of two replicas has at an offset.

    Equal records at one offset cancel each other out as often as both replicas have them. What is left is put
    side by side in the order of the digests.
    """
    sides = first.select("archive", "place", "digest", F.lit(1).alias("copies")).union(second.select("archive", "place", "digest", F.lit(-1)))
    left = sides.where(F.col("digest").isNotNull()).groupBy("archive", "place", "digest").agg(F.sum("copies").alias("copies")) \
        .where("copies != 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("copies"))))
    number = F.row_number().over(W.partitionBy("archive", "place", F.signum("copies")).orderBy("digest", "copy"))
    return left.withColumn("number", number).groupBy("archive", F.col("place").alias("offset"), "number").agg(
        F.max(F.when(F.col("copies") > 0, F.col("digest"))).alias("first_sha256"),
        F.max(F.when(F.col("copies") < 0, F.col("digest"))).alias("second_sha256")).drop("number")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas differ: ``archive, offset, first_sha256, second_sha256``.

    Both tables have ``archive``, ``offset`` and the bytes ``record``; other columns are ignored. A
    digest is NULL where a replica lacks the record or holds NULL. Rows with a NULL archive or offset
    are left out. Records may repeat an offset: those that both replicas have, equally often, aren't
    listed, and a lost copy is. Equal or empty replicas give no rows; then only the roots are compared.
    """
    first, second = (x.where("archive is not null and offset is not null") for x in (first, second))
    end = first.select("offset").union(second.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, reach = 1, LEAF_BYTES
    while reach <= end:
        height, reach = height + 1, reach * FANOUT
    one, other = hash_tree(first, height), hash_tree(second, height)
    suspects = None
    for level in range(height, -1, -1):
        left, right = one[level], other[level]
        if suspects is not None:
            if suspects.isEmpty():
                return unmatched_records(left.limit(0), right.limit(0))
            inside = F.floor(F.col("place") / (FANOUT if level else LEAF_BYTES)).alias("range")
            left, right = (x.select("*", inside).join(suspects, ["archive", "range"], "left_semi") for x in (left, right))
        if level:
            differ = left.select("archive", "place", F.col("digest").alias("one")).join(
                right.select("archive", "place", F.col("digest").alias("other")), ["archive", "place"], "full") \
                .where(~F.col("one").eqNullSafe(F.col("other")))
            suspects = staged(differ.select("archive", F.col("place").alias("range")))
    return unmatched_records(left, right)
