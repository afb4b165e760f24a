"""Ordered-window operators over monthly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import MONEY_RESUM


def _ordered(order: str, keys: tuple[str, ...] = ()):
    return (Window.partitionBy(*keys) if keys else Window).orderBy(order)


def moving_average(value: str, order: str, n: int = 3, keys: tuple[str, ...] = ()) -> Column:
    """Mean of this row and up to ``n - 1`` preceding rows (rows, not calendar months)."""
    return F.avg(value).over(_ordered(order, keys).rowsBetween(-(n - 1), 0))


def previous_value(value: str, order: str, keys: tuple[str, ...] = ()) -> Column:
    """The preceding row's value; NULL on the first row of each partition."""
    return F.lag(value, 1).over(_ordered(order, keys))


def growth_pct(value: str, previous: str) -> Column:
    """``(value - previous) / previous * 100``; NULL when ``previous`` is NULL or 0."""
    return F.try_divide(F.col(value) - F.col(previous), F.col(previous)) * F.lit(100.0)


def share_within_group(df: DataFrame, value: str, keys: tuple[str, ...], out: str) -> DataFrame:
    """Each row's percentage of its group's money total; NULL when the total is 0.

    The total is summed exactly, so it does not depend on row order.
    """
    total = F.sum(F.col(value).cast(MONEY_RESUM)).over(Window.partitionBy(*keys)).cast("double")
    return df.withColumn(out, F.try_divide(F.col(value), total) * F.lit(100.0))


def mask_warmup(df: DataFrame, value: str, order: str, n: int = 2) -> DataFrame:
    """Set ``value`` to NULL on the first ``n`` rows by ``order`` (one partition; bounded input)."""
    rn = F.row_number().over(Window.orderBy(order))
    return df.withColumn(value, F.when(rn > n, F.col(value)))


def rank_by(df: DataFrame, value: str, tiebreak: str, out: str = "rank") -> DataFrame:
    """Descending rank from 1 by ``value`` (NULL last), ties to the smaller ``tiebreak``.

    One partition: apply to a bounded result such as a top-n.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(tiebreak).asc())
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def cumulative_share(df: DataFrame, value: str, order: str, total: Column, out: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` as a percentage of ``total`` (one partition; bounded input)."""
    running = F.sum(value).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(out, F.try_divide(running, total) * F.lit(100.0))


def top_k_per_group(df: DataFrame, keys: tuple[str, ...], order: list[Column], k: int,
                    out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in ``out``.

    Spark plans the filter on ``row_number`` as a per-group limit before the
    shuffle, so no group is sorted beyond its top ``k``.
    """
    ranked = df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked.where(F.col(out) <= k)
