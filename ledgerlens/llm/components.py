"""Connected components of large graphs, given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut_lineage


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node with an edge; a component is named by its smallest node.

    Alternating star steps hang nodes below ever smaller neighbours until each component is a star
    around its smallest node, which takes a logarithmic number of rounds. Neighbours are never
    gathered in a list: a step needs just the smallest one, which partial aggregation finds, so
    nodes with very many edges do no harm. Edges with a NULL end and loops are left out.
    """
    def fingerprint(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = cut_lineage(edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct())
    before, now = None, fingerprint(stars)
    while before != now:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = cut_lineage(small.union(least).distinct())
        before, now = now, fingerprint(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(stars.select("b", "b").distinct())
