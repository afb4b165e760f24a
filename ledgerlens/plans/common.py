"""Pieces shared by the report plans: order selection and saved-report handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions.dates import month_bucket
from ledgerlens.operators.relational import date_range_filter, distinct_orders
from ledgerlens.session import job_dir, range_tag
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.files import load_report, save_report
from ledgerlens.sources.tables import Tables

ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "o_orderstatus")
STAGED_COLUMNS = ORDER_COLUMNS + ("o_orderpriority",)


def stage_orders(t: Tables, start, end, path: str) -> None:
    """Write the distinct orders of ``[start, end)`` once, for several reports to read.

    Every report starts by de-duplicating the orders, a full shuffle of the
    order table. A job that builds several reports over the same window
    writes the de-duplicated orders to the new folder ``path`` and registers them on ``t``; ``orders_for_reports`` then reads that table
    instead of shuffling the raw orders again, and the written table cuts the
    lineage of everything built on it.
    """
    orders = distinct_orders(date_range_filter(t.orders.select(*STAGED_COLUMNS), "o_orderdate", start, end))
    orders.write.parquet(path)
    t.staged_orders[(str(start), str(end))] = t.spark.read.parquet(path)


def orders_for_reports(t: Tables, start, end, columns=ORDER_COLUMNS, with_month: bool = True) -> DataFrame:
    """Distinct orders in ``[start, end)`` with only ``columns`` (and ``month``).

    Columns are chosen before the date filter, so the scan reads just them and
    the filter is pushed into Parquet. Orders staged for the same window by
    :func:`stage_orders` are read instead, with no de-duplication left to do.
    """
    staged = t.staged_orders.get((str(start), str(end)))
    if staged is not None and set(columns) <= set(staged.columns):
        orders = staged.select(*columns)
    else:
        orders = distinct_orders(date_range_filter(t.orders.select(*columns), "o_orderdate", start, end))
    return orders.withColumn("month", month_bucket("o_orderdate")) if with_month else orders


def report_dir(spark: SparkSession, location: str, out_dir: str | None, start=DEFAULT_START, end=DEFAULT_END) -> str:
    """Where the reports computed from ``location`` over one date range are saved."""
    return out_dir or f"{job_dir(spark, 'reports', location)}/{range_tag(start, end)}"


def save_and_reload(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Save a report over any earlier copy and return the saved copy.

    Returning the reloaded copy means later steps read the written table
    instead of recomputing the plan that produced it.
    """
    save_report(df, path)
    return load_report(df.sparkSession, path, schema)
