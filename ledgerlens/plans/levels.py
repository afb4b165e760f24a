"""Lasting changes in the level of a nation's revenue."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.geography import compute_country_panel
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.tables import Tables

SHORTEST = 3
PENALTY = 3.0
SEGMENTS = ("country_key int, segment int, first_month date, last_month date, month_count int, mean_revenue double, "
            "level_change_pct double")


def segment_ends(values: Sequence[float], shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the segments end that fit ``values`` best by their means, at a price for each cut.

    The price is ``penalty * ln(n)`` times half the mean squared step between neighbours, so it follows the series' own
    noise and scale. Dynamic programming finds the best cuts for each number of segments. Sums of squares are exact
    fractions of the values as written, so ties are real ones; they go to fewer cuts, then to the earliest.
    """
    n, exact = len(values), [Fraction(str(v)) for v in values]
    noise = sum((b - a) ** 2 for a, b in zip(exact, exact[1:])) / (2 * max(1, n - 1))
    if n < 2 * shortest or not noise:
        return [n]
    sums, squares = list(accumulate(exact, initial=Fraction(0))), list(accumulate((v * v for v in exact), initial=Fraction(0)))

    @cache
    def misfit(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    best = {start: (misfit(start, n), [n]) for start in range(n - shortest + 1)}
    chosen, least = best[0][1], float(best[0][0] / noise)
    for cuts in range(1, n // shortest):
        best = {start: min((misfit(start, cut) + best[cut][0], [cut, *best[cut][1]]) for cut in range(start + shortest, n - cuts * shortest + 1))
                for start in range(n - (cuts + 1) * shortest + 1)}
        cost = float(best[0][0] / noise) + cuts * penalty * math.log(n)
        if cost < least:
            chosen, least = best[0][1], cost
    return chosen


def revenue_segments(months: pa.Table) -> Iterator[tuple]:
    """The rows of one nation's segments, from its ``month`` and ``total_revenue`` columns."""
    months = months.sort_by("month")
    dates, revenue = months["month"].to_pylist(), months["total_revenue"].to_pylist()
    start, before = 0, None
    for number, end in enumerate(segment_ends(revenue), 1):
        mean = math.fsum(revenue[start:end]) / (end - start)
        yield months["country_key"][0].as_py(), number, dates[start], dates[end - 1], end - start, mean, 100 * (mean / before - 1) if before else None
        start, before = end, mean


def revenue_changepoints(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each nation's monthly revenue cut into stretches of steady level, with the change from one to the next.

    The orders are summed up by Spark first; a task then sees one nation's months. Months without revenue are
    skipped, not filled in.
    """
    kind = pa.schema([("country_key", pa.int32()), ("segment", pa.int32()), ("first_month", pa.date32()), ("last_month", pa.date32()),
                      ("month_count", pa.int32()), ("mean_revenue", pa.float64()), ("level_change_pct", pa.float64())])

    def cut(months: pa.Table) -> pa.Table:
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*revenue_segments(months)), kind)], schema=kind)

    panel = compute_country_panel(Tables(spark, location), start, end).select("country_key", "month", "total_revenue")
    return panel.where(F.col("total_revenue").isNotNull()).groupBy("country_key").applyInArrow(cut, SEGMENTS)
