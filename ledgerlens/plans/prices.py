"""Each sale's price against the part's last earlier sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_bucket
from ledgerlens.functions.numbers import safe_ratio
from ledgerlens.operators.relational import distinct_lines, distinct_orders
from ledgerlens.sources.tables import Tables

# Every line with the last earlier priced sale of its part, in DuckDB's dialect.
PRICE_SINCE_LAST_SALE_SQL = """
WITH s AS (
    SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, o_orderdate,
           CASE WHEN l_quantity <> 0 THEN l_extendedprice * (1 - l_discount) / l_quantity END AS price
    FROM order_lines JOIN (SELECT DISTINCT o_orderkey, o_orderdate FROM sales_orders) ON l_orderkey = o_orderkey
    WHERE l_partkey IS NOT NULL
),
last_of AS (
    SELECT l_partkey AS part, o_orderdate AS sold, arg_max({'o': l_orderkey, 'p': price}, {'o': l_orderkey, 'l': l_linenumber}) AS sale
    FROM s WHERE price IS NOT NULL GROUP BY ALL
)
SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS product_id, price AS unit_price,
       sale.o AS previous_order_id, sale.p AS previous_unit_price,
       CASE WHEN sale.p <> 0 THEN round(100 * (price / sale.p - 1), 6) END AS price_change_pct
FROM s ASOF LEFT JOIN last_of ON l_partkey = part AND o_orderdate > sold
"""


def price_since_last_sale(spark: SparkSession, location: str) -> DataFrame:
    """Every order line's unit price, the one of the same part's last earlier sale, and the change between them.

    Lines are sorted by time within a part and month, so one pass finds the last sale before each, and the many
    lines of a best seller are spread over as many tasks as it has months. A month's first sales look
    back to the last sale of an earlier month, which comes from a table of one row per part and month.
    Sales at the very same time don't see each other; of several at the latest earlier time, the one with the
    greatest order id and line number counts.
    """
    t = Tables(spark, location)
    columns = ("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "l_discount")
    lines = distinct_lines(t.lines.select(*columns).where(F.col("l_partkey").isNotNull()), t.prepartitioned)
    orders = distinct_orders(t.orders.select("o_orderkey", "o_orderdate"))
    price = safe_ratio(F.col("l_extendedprice") * (1 - F.col("l_discount")), "l_quantity")
    sales = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        "l_orderkey", "l_linenumber", "l_partkey", "o_orderdate", month_bucket("o_orderdate").alias("month"), price.alias("unit_price"))
    sales = sales.withColumn("sale", F.when(F.col("unit_price").isNotNull(), F.struct("o_orderdate", "l_orderkey", "l_linenumber", "unit_price")))

    months = sales.groupBy("l_partkey", "month").agg(F.max("sale").alias("last_sale"))
    before = Window.partitionBy("l_partkey").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("l_partkey", "month", F.max("last_sale").over(before).alias("carried"))
    same_month = F.expr("max(sale) OVER (PARTITION BY l_partkey, month ORDER BY o_orderdate "
                        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    found = sales.withColumn("same_month", same_month).join(carried, ["l_partkey", "month"]) \
        .withColumn("previous", F.coalesce("same_month", "carried"))
    change = F.round(100 * (safe_ratio("unit_price", "previous.unit_price") - 1), 6)
    return found.select(
        F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").alias("line_number"), F.col("l_partkey").alias("product_id"), "unit_price",
        F.col("previous.l_orderkey").alias("previous_order_id"), F.col("previous.unit_price").alias("previous_unit_price"),
        change.alias("price_change_pct"))
