"""Distinct buyers of any span of months, from summaries stored by month and nation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_bucket
from ledgerlens.operators.joins import buyer_geography, dimension_join
from ledgerlens.operators.relational import date_range_filter
from ledgerlens.session import job_dir, range_tag
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.files import save_report
from ledgerlens.sources.tables import Tables

# 2 to the 15th counters: a standard error of 0.6 %, in at most 16 KB a summary.
SKETCH_SIZE = 15
SUMMARY_SCHEMA = "country_key int, month date, buyers binary"


def buyer_summaries(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``country_key, month, buyers``: a mergeable sketch of the buyers with an order in each month.

    A sketch takes a buyer in once however often it comes, so repeated orders need no de-duplication, and
    every map task sends one sketch per month and nation.
    """
    orders = date_range_filter(t.orders.select("o_custkey", "o_orderdate"), "o_orderdate", start, end)
    placed = dimension_join(orders, buyer_geography(t.buyers, t.nations, t.regions), "o_custkey", "c_custkey")
    return placed.groupBy(F.col("n_nationkey").alias("country_key"), month_bucket("o_orderdate").alias("month")).agg(
        F.hll_sketch_agg("o_custkey", SKETCH_SIZE).alias("buyers"))


def buyers_in_periods(summaries: DataFrame) -> DataFrame:
    """The estimated number of distinct buyers for each nation and pair of first and last month.

    For a fixed first month, the sketch of each longer period is that of the one before plus one more month.
    Periods in which a nation has no order are left out.
    """
    first, last = summaries.agg(F.min("month"), F.max("month")).first()
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = summaries.select("country_key").distinct().select("country_key", F.explode(span).alias("month"))
    until = F.sequence(F.lit(first).cast("date"), F.col("month"), F.expr("INTERVAL 1 MONTH"))
    periods = grid.join(summaries, ["country_key", "month"], "left").select("country_key", F.explode(until).alias("first_month"), "month", "buyers")
    so_far = Window.partitionBy("country_key", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select("country_key", "first_month", F.col("month").alias("last_month"), F.count("buyers").over(so_far).alias("months"),
                          F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("unique_customers")) \
        .where("months > 0").drop("months")


def period_buyers(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, out_dir: str | None = None) -> DataFrame:
    """Store the monthly buyer summaries over their earlier copy and answer every period from them."""
    path = f"{out_dir or job_dir(spark, 'reach', location)}/{range_tag(start, end)}"
    save_report(buyer_summaries(Tables(spark, location), start, end), path)
    return buyers_in_periods(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
