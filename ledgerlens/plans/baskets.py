"""Products bought together in one order: pairs and larger bundles."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.relational import date_range_filter
from ledgerlens.session import shared_dir
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.tables import Tables

# The five best partners of each product, in DuckDB's dialect.
BOUGHT_TOGETHER_SQL = """
WITH basket AS (
    SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM order_lines
    WHERE l_partkey IN (SELECT p_partkey FROM catalog_parts) AND l_orderkey IN (
        SELECT o_orderkey FROM sales_orders
        WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00')
),
held AS (SELECT p, COUNT(*) AS n FROM basket GROUP BY p),
pair AS (
    SELECT a.p AS product_id, b.p AS partner_id, COUNT(*) AS orders_together
    FROM basket a JOIN basket b ON a.o = b.o AND a.p <> b.p GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS INTEGER)
              AS partner_rank FROM pair
)
SELECT product_id, partner_rank, partner_id, orders_together, 100.0 * orders_together::DOUBLE / a.n AS confidence_pct,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT o) FROM basket) / (a.n::DOUBLE * b.n) AS lift
FROM ranked JOIN held a ON a.p = product_id JOIN held b ON b.p = partner_id WHERE partner_rank <= 5
"""

# All sets of three or more products that at least three orders hold, in DuckDB's dialect.
PRODUCT_BUNDLES_SQL = """
WITH RECURSIVE basket AS (
    SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM order_lines
    WHERE l_partkey IN (SELECT p_partkey FROM catalog_parts) AND l_orderkey IN (
        SELECT o_orderkey FROM sales_orders
        WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00')
),
held AS (
    SELECT o, [p] AS parts FROM basket
    UNION ALL SELECT held.o, list_append(parts, p) FROM held JOIN basket ON basket.o = held.o AND p > parts[-1]
)
SELECT array_to_string(parts, ',') AS products, CAST(len(parts) AS INTEGER) AS product_count, COUNT(*) AS order_count
FROM held WHERE len(parts) >= 3 GROUP BY parts HAVING COUNT(*) >= 3
"""


def parts_in_orders(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``order, part``: the known parts of each order in ``[start, end)``, each once however many lines name it."""
    orders = date_range_filter(t.orders.select("o_orderkey", "o_orderdate"), "o_orderdate", start, end)
    return (
        t.lines.select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct()
        .join(orders, F.col("order") == F.col("o_orderkey"), "left_semi")
        .join(t.parts.select("p_partkey"), F.col("part") == F.col("p_partkey"), "left_semi"))


def product_bundles(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, min_orders: int = 3,
                    min_products: int = 3) -> DataFrame:
    """Every set of at least ``min_products`` products that at least ``min_orders`` orders hold together.

    Sets grow by one product at a time. Two sets that an order holds and that differ only in their last
    product make a longer one, and only sets that enough orders hold are grown further, so most sets that
    are too rare are never built. Orders and sets stay in joins and aggregates, which move to disk what
    exceeds the memory.
    """
    shared_dir(spark)
    held = parts_in_orders(Tables(spark, location), start, end).select("order", F.lit("").alias("others"), F.col("part").alias("last"))
    found = []
    for size in count(1):
        sets = held.groupBy("others", "last").agg(F.count(F.lit(1)).alias("order_count")).where(F.col("order_count") >= min_orders).checkpoint()
        done = sets.isEmpty()
        if done or size >= min_products:
            found.append(sets.select(F.concat("others", F.col("last").cast("string")).alias("products"),
                                     F.lit(size).alias("product_count"), "order_count"))
        if done:
            return reduce(DataFrame.union, found)
        held = held.join(sets, ["others", "last"], "left_semi").checkpoint()
        longer = held.select("order", "others", F.col("last").alias("next"))
        held = held.join(longer, ["order", "others"]).where(F.col("last") < F.col("next")).select(
            "order", F.concat("others", F.col("last").cast("string"), F.lit(",")).alias("others"), F.col("next").alias("last"))


def bought_together(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product, with confidence and lift.

    An order is joined to itself on its key, so the pairs of an order grow
    with its own few lines only. Each pair is counted once, smaller id first,
    and turned round afterwards. Popularity is joined to the ranked rows, not
    to all pairs.
    """
    shared_dir(spark)
    t = Tables(spark, location)
    baskets = parts_in_orders(t, start, end).checkpoint()
    others = baskets.select(F.col("order").alias("same_order"), F.col("part").alias("other"))
    pairs = (baskets.join(others, (F.col("order") == F.col("same_order")) & (F.col("part") < F.col("other")))
             .groupBy("part", "other").agg(F.count(F.lit(1)).alias("orders_together")))
    both_ways = pairs.select("orders_together", F.inline(F.array(
        F.struct(F.col("part").alias("product_id"), F.col("other").alias("partner_id")),
        F.struct(F.col("other").alias("product_id"), F.col("part").alias("partner_id")))))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    ranked = both_ways.withColumn("partner_rank", F.row_number().over(best)).where(F.col("partner_rank") <= k)

    held = baskets.groupBy("part").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    all_orders = baskets.select(F.count_distinct("order")).first()[0]
    of_product = held.select(F.col("part").alias("product_id"), F.col("orders").alias("product_orders"))
    of_partner = held.select(F.col("part").alias("partner_id"), F.col("orders").alias("partner_orders"))
    together = F.col("orders_together").cast("double")
    return ranked.join(of_product, "product_id").join(of_partner, "partner_id").select(
        "product_id", "partner_rank", "partner_id", "orders_together",
        (100.0 * together / F.col("product_orders")).alias("confidence_pct"),
        (together * F.lit(float(all_orders)) / (F.col("product_orders") * F.col("partner_orders"))).alias("lift"))
