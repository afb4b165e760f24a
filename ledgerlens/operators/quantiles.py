"""Exact order statistics of a column of any length."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 200


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """The values at the given ranks (from 1) of a whole-number column in ascending order.

    Approximate quantiles cut the column into slices of similar size. The
    slices' exact row counts tell where each rank lies, and only those slices
    are counted through. Equal values are collapsed before any shuffle, so a
    value that most rows share costs no more than others. ``df`` is read three
    times: pass a stored table. ``column`` must not hold NULLs.
    """
    if not ranks:
        return []
    shares = [i / SLICES for i in range(1, SLICES)]
    edges = sorted(set(df.select(F.percentile_approx(column, shares, 10000)).first()[0]))
    slice_of = F.size(F.filter(F.lit(edges), lambda edge: edge < F.col(column)))
    counts = df.groupBy(slice_of.alias("slice"), F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    sizes = dict(counts.groupBy("slice").agg(F.sum("n")).collect())
    slices = sorted(sizes)
    ends = list(accumulate(sizes[s] for s in slices))
    places = [(slices[i], rank - (ends[i - 1] if i else 0)) for rank in ranks for i in [bisect_left(ends, rank)]]

    running = F.sum("n").over(Window.partitionBy("slice").orderBy("value"))
    found = counts.where(F.col("slice").isin([s for s, _ in places])).withColumn("up_to", running).agg(*[
        F.min(F.when((F.col("slice") == s) & (F.col("up_to") >= rank), F.col("value"))).alias(f"v{i}")
        for i, (s, rank) in enumerate(places)])
    return list(found.first())
