"""Buyers that are probably one company stored several times."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import job_dir
from ledgerlens.sources.files import save_report
from ledgerlens.sources.tables import Tables


def plain_name(name: str | None) -> str | None:
    """A name in lower case, without accents and with single blanks between its words; NULL if nothing is left."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split()) or None


def compared_name(name: Column) -> Column:
    """:func:`plain_name` of a column; Spark has no function that takes accents off."""
    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        return pa.array([plain_name(n) for n in names.to_pylist()], pa.string())

    return plain(name)


def similar_names(names: DataFrame, percent: int = 80) -> DataFrame:
    """``name, other, similarity`` of all pairs of different names that share at least ``percent`` of their three-letter pieces.

    Two similar names must share one of their rarest pieces: if a name's pieces are sorted from rare to common,
    one of the first few of each is common to both. Only those are joined, so frequent pieces such as
    those of a legal form bring nothing together, and no group of names is compared in full.
    """
    length = F.char_length("name")
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(length - 2, F.lit(1))), lambda i: F.substring("name", i, F.lit(3))))
    cut = names.select("name", F.explode(pieces).alias("piece"))
    known = cut.join(cut.groupBy("piece").agg(F.count(F.lit(1)).alias("names")), "piece").groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("pieces"))
    size = F.size("pieces")
    # Of n pieces, ceil(percent * n / 100) at least must be shared.
    first = F.slice("pieces", F.lit(1), size - F.ceil(size * percent / F.lit(100)).cast("int") + 1)
    keyed = known.select("name", F.col("pieces.piece").alias("pieces"), F.explode(first).alias("key")).withColumn("key", F.col("key.piece"))
    other = keyed.select(F.col("name").alias("other"), F.col("pieces").alias("other_pieces"), "key")
    fits = (100 * F.size("pieces") >= percent * F.size("other_pieces")) & (100 * F.size("other_pieces") >= percent * F.size("pieces"))
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    either = F.size("pieces") + F.size("other_pieces") - shared
    pairs = keyed.join(other, "key").where((F.col("name") < F.col("other")) & fits).where(100 * shared >= percent * either) \
        .select("name", "other", (shared / either).alias("similarity")).distinct()
    return pairs.union(pairs.select("other", "name", "similarity"))


def similar_buyers(spark: SparkSession, location: str, percent: int = 80, out_dir: str | None = None) -> DataFrame:
    """Names that several buyers have or that are similar to another name, with their closest other name.

    Case, accents and extra white space don't matter. Each buyer's id is saved with its name as compared, over any earlier copy.
    """
    path = f"{out_dir or job_dir(spark, 'duplicates', location)}/buyer_names"
    save_report(Tables(spark, location).buyers.select("c_custkey", compared_name(F.col("c_name")).alias("name")).where(F.col("name").isNotNull()), path)
    names = spark.read.schema("c_custkey bigint, name string").parquet(path).groupBy("name").agg(F.count(F.lit(1)).alias("buyer_count"))
    closest = F.min(F.struct((-F.col("similarity")).alias("distance"), "other"))
    partners = similar_names(names, percent).groupBy("name").agg(F.count(F.lit(1)).alias("similar_names"), closest.alias("closest"))
    return names.join(partners, "name", "left").where((F.col("buyer_count") > 1) | F.col("similar_names").isNotNull()).select(
        "name", "buyer_count", F.coalesce("similar_names", F.lit(0)).alias("similar_names"),
        F.col("closest.other").alias("closest_name"), (-F.col("closest.distance")).alias("closest_similarity"))
