"""Filters, de-duplication, projection and ordering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_label, shift_months, timestamp_literal
from ledgerlens.settings import DEFAULT_END, DEFAULT_START, TRAILING_RANGES


def date_range_filter(df: DataFrame, column: str = "o_orderdate", start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Rows with ``start <= column < end`` on the full timestamp.

    ``end=None`` leaves the range open. The bounds are constants on the raw
    column, so the predicate reaches the Parquet scan and skips row groups.
    """
    cond = F.col(column) >= timestamp_literal(start) if start is not None else F.lit(True)
    if end is not None:
        cond = cond & (F.col(column) < timestamp_literal(end))
    return df.where(cond)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order: repeated deliveries of an order are dropped.

    Copies of an order are identical in every column, so a plain ``distinct``
    over the (already pruned) columns keeps exactly one row per order key. It
    plans as a hash aggregate with a map-side partial step; de-duplicating by
    key alone would need ``first`` over string columns, which forces a
    sort-based aggregate. Call it after selecting the needed columns.
    """
    return orders.distinct()


def distinct_lines(lines: DataFrame, prepartitioned: bool = False) -> DataFrame:
    """One row per (order, line number), dropping repeated deliveries of a line.

    Copies of a line are identical in every column, so a ``distinct`` over the
    pruned columns is exact. Its map-side partial step collapses copies before
    anything is shuffled, so even a line delivered millions of times never
    lands on one task; the shuffle that follows hashes whole rows and is even.
    Lines read from the bucketed layout (``prepartitioned``) are already
    de-duplicated and clustered by order key, so nothing is shuffled.
    """
    return lines if prepartitioned else lines.distinct()


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Project to the requested columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def period_filter(df: DataFrame, period, column: str = "month") -> DataFrame:
    """Rows of one period (a date or ISO date text)."""
    return df.where(F.col(column) == F.lit(str(period)).cast("date"))


def member_filter(df: DataFrame, column: str, value, member_column: str,
                  members: Sequence | None) -> DataFrame:
    """Rows where ``column == value`` and ``member_column`` is one of ``members``.

    ``members=None`` accepts every non-NULL member; an empty list keeps nothing.
    """
    cond = F.col(column) == F.lit(value)
    if members is None:
        cond = cond & F.col(member_column).isNotNull()
    else:
        cond = cond & F.col(member_column).isin(list(members)) if members else F.lit(False)
    return df.where(cond)


def latest_period(df: DataFrame, column: str = "month") -> DataFrame:
    """Rows at the table-wide greatest value of ``column``.

    For reports with a bounded number of rows: a window finds the maximum in one
    task, so the report is computed only once.
    """
    return _with_latest(df, column).where(F.col(column) == F.col("__latest")).drop("__latest")


def _with_latest(df: DataFrame, column: str) -> DataFrame:
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn("__latest", F.max(column).over(everything))


def trailing_range(df: DataFrame, timerange: str = "All", column: str = "month") -> DataFrame:
    """Rows within the trailing range code (1M, 3M, 6M, 1Y, 2Y) of the latest period.

    Both ends are included, so ``3M`` keeps four monthly rows. ``All`` and
    unknown codes keep every row.
    """
    months = TRAILING_RANGES.get(timerange)
    if months is None:
        return df
    return _with_latest(df, column).where(F.col(column) >= shift_months(F.col("__latest"), -months)).drop("__latest")


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number rows from 1 in the given global order.

    This runs in one task, so use it only on results whose size is bounded by
    dimensions (months, countries, types), never on raw fact rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_n(df: DataFrame, value: str, tiebreak: str, n: int = 100) -> DataFrame:
    """The ``n`` rows with the largest ``value`` (NULL last), ties to the smaller ``tiebreak``.

    Each partition keeps its own best ``n`` before the merge, so this never
    sorts the whole input.
    """
    return preview(df, [F.col(value).desc_nulls_last(), F.col(tiebreak).asc()], n)


def distinct_values(df: DataFrame, column: str, name: str = "position") -> DataFrame:
    """The sorted non-NULL domain of ``column``, numbered from 1 (binary string order)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return with_position(values, F.col(column), name=name).select(name, column)


def pinned_values(df: DataFrame, column: str, first: str, name: str = "position") -> DataFrame:
    """The distinct values of ``column`` numbered from 1, with ``first`` (when present) pinned to 1."""
    values = df.select(column).distinct()
    return with_position(values, F.col(column) != F.lit(first), F.col(column), name=name).select(name, column)


def period_index(df: DataFrame, column: str = "month") -> DataFrame:
    """Distinct periods with a zero-based index, a ``July 1998`` label and the latest as default."""
    periods = df.select(column).distinct()
    latest = periods.select(F.max(column)).scalar()
    indexed = with_position(periods, F.col(column), name="__position")
    return indexed.select(
        column,
        (F.col("__position") - 1).cast("int").alias("month_index"),
        period_label(column).alias("label"),
        (F.col(column) == latest).alias("is_default"),
    )


def table_profile(df: DataFrame, dims: Sequence[str], date_column: str) -> DataFrame:
    """One row: row count, distinct non-NULL count of each dimension, first and last date."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_distinct(d).alias(f"{d}_count") for d in dims],
        F.min(date_column).alias(f"first_{date_column}"),
        F.max(date_column).alias(f"last_{date_column}"),
    )
