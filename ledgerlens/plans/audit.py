"""What the monthly reports leave out, and why."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import timestamp_literal
from ledgerlens.functions.numbers import MONEY_RESUM, money_sum
from ledgerlens.operators.joins import dimension_join, lookup_codes
from ledgerlens.operators.relational import date_range_filter
from ledgerlens.plans.common import ORDER_COLUMNS
from ledgerlens.plans.geography import COUNTRY_MONTH_METRICS_SQL, ISO3_CASE_SQL, compute_country_panel
from ledgerlens.session import job_dir, range_tag
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.files import save_report
from ledgerlens.sources.tables import Tables

log = logging.getLogger(__name__)

# Left-out records by source and reason, in DuckDB's dialect.
REFRESH_AUDIT_SQL = f"""
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice,
           o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00' AS ranged
    FROM sales_orders
),
l AS (SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_extendedprice FROM order_lines),
panel AS ({COUNTRY_MONTH_METRICS_SQL}),
left_out AS (
    SELECT 'sales_orders' AS source, CASE
               WHEN o_custkey IS NULL THEN 'no buyer id' WHEN c_custkey IS NULL THEN 'unknown buyer'
               WHEN c_nationkey IS NULL THEN 'no nation' WHEN n_nationkey IS NULL THEN 'unknown nation'
               WHEN r_regionkey IS NULL THEN 'unknown region' END AS reason, o_totalprice AS amount
    FROM o LEFT JOIN buyers ON o_custkey = c_custkey LEFT JOIN geo_nations ON c_nationkey = n_nationkey
         LEFT JOIN geo_regions ON n_regionkey = r_regionkey
    WHERE ranged
    UNION ALL
    SELECT 'order_lines', CASE
               WHEN o_orderkey IS NULL THEN 'unknown order' WHEN NOT ranged THEN NULL
               WHEN l_partkey IS NULL THEN 'no part id' WHEN p_partkey IS NULL THEN 'unknown part' END, l_extendedprice
    FROM l LEFT JOIN o ON l_orderkey = o_orderkey LEFT JOIN catalog_parts ON l_partkey = p_partkey
    UNION ALL
    SELECT 'geo_nations', 'no country code', SUM(CAST(total_revenue AS DECIMAL(28, 2)))
    FROM panel WHERE ({ISO3_CASE_SQL}) IS NULL GROUP BY country_key
)
SELECT source, reason, COUNT(*) AS row_count, SUM(CAST(amount AS DECIMAL(28, 2)))::DOUBLE AS amount
FROM left_out WHERE reason IS NOT NULL GROUP BY ALL
"""


def left_out_orders(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders of ``[start, end)`` that no nation can be found for, each once, with the first reason that fits."""
    orders = date_range_filter(t.orders.select(*ORDER_COLUMNS), "o_orderdate", start, end)
    geography = (
        t.buyers.select("c_custkey", "c_nationkey")
        .join(F.broadcast(t.nations.select("n_nationkey", "n_regionkey")),
              F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(F.broadcast(t.regions.select("r_regionkey")), F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    reason = (F.when(F.col("o_custkey").isNull(), "no buyer id").when(F.col("c_custkey").isNull(), "unknown buyer")
              .when(F.col("c_nationkey").isNull(), "no nation").when(F.col("n_nationkey").isNull(), "unknown nation")
              .when(F.col("r_regionkey").isNull(), "unknown region"))
    judged = dimension_join(orders, geography, "o_custkey", "c_custkey", "left")
    return judged.select(*ORDER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def left_out_lines(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Order lines without an order, and lines of orders in ``[start, end)`` without a part, each once.

    Copies of orders are dropped before the join, which would multiply them with
    copies of lines. Those are only dropped among the few lines left out, so
    nothing but the two joins shuffles the line table.
    """
    columns = ("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
    when = F.col("o_orderdate")
    orders = t.orders.select(
        "o_orderkey", ((when >= timestamp_literal(start)) & (when < timestamp_literal(end))).alias("in_range")).distinct()
    reason = (F.when(F.col("o_orderkey").isNull(), "unknown order")
              .when(F.col("in_range") & F.col("l_partkey").isNull(), "no part id")
              .when(F.col("in_range") & F.col("p_partkey").isNull(), "unknown part"))
    judged = dimension_join(t.lines.select(*columns), orders, "l_orderkey", "o_orderkey", "left")
    judged = dimension_join(judged, t.parts.select("p_partkey"), "l_partkey", "p_partkey", "left")
    return judged.select(*columns, reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def nations_without_code(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Nations that the monthly panel reports but the map cannot show, with their revenue."""
    panel = lookup_codes(compute_country_panel(t, start, end)).where(F.col("country_code").isNull())
    return panel.groupBy("country_key", "country").agg(
        F.sum(F.col("total_revenue").cast(MONEY_RESUM)).cast("double").alias("total_revenue"),
        F.lit("no country code").alias("reason"))


def refresh_audit(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                  out_dir: str | None = None) -> DataFrame:
    """Count what the monthly reports leave out, by source table and reason, with the money involved.

    The left-out orders, lines and nations themselves are saved under
    ``out_dir`` (default: this job's folder in the shared directory), each over
    its earlier copy. Nations without a map code are logged by name.
    """
    t = Tables(spark, location)
    folder = out_dir or f"{job_dir(spark, 'audit', location)}/{range_tag(start, end)}"
    parts = (("sales_orders", left_out_orders, money_sum("o_totalprice")),
             ("order_lines", left_out_lines, money_sum("l_extendedprice")),
             ("geo_nations", nations_without_code, F.sum(F.col("total_revenue").cast(MONEY_RESUM))))
    result = None
    for source, find, amount in parts:
        save_report(find(t, start, end), f"{folder}/{source}")
        counts = spark.read.parquet(f"{folder}/{source}").groupBy("reason").agg(
            F.count(F.lit(1)).alias("row_count"), amount.cast("double").alias("amount"))
        counts = counts.select(F.lit(source).alias("source"), "reason", "row_count", "amount")
        result = counts if result is None else result.union(counts)
    names = [row.country for row in spark.read.parquet(f"{folder}/geo_nations").select("country").collect()]
    if names:
        log.warning("countries without a map code: %s", ", ".join(sorted(names)))
    return result
