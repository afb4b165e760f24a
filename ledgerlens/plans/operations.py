"""Order handling: the daily backlog and delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import MONEY_RESUM, money, money_sum
from ledgerlens.operators.joins import buyer_geography, dimension_join
from ledgerlens.operators.relational import distinct_orders
from ledgerlens.plans.common import orders_for_reports
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.tables import Tables

# Backlog at the end of each day, in DuckDB's dialect.
OPEN_ORDERS_DAILY_SQL = """
WITH closed AS (
    SELECT l_orderkey, CASE WHEN COUNT(*) = COUNT(l_receiptdate) THEN CAST(MAX(l_receiptdate) AS DATE) END AS received
    FROM order_lines GROUP BY l_orderkey
),
o AS (
    SELECT DISTINCT o_orderkey, CAST(o_totalprice AS DECIMAL(18, 2)) AS price, CAST(o_orderdate AS DATE) AS opened,
           CASE WHEN received IS NOT NULL THEN greatest(received, CAST(o_orderdate AS DATE)) END AS closed
    FROM sales_orders LEFT JOIN closed ON l_orderkey = o_orderkey
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '1995-01-01', DATE '1998-08-01', INTERVAL 1 DAY) t(d))
SELECT day, COUNT(*) FILTER (opened = day) AS opened_orders, COUNT(*) FILTER (closed = day) AS closed_orders,
       COUNT(*) FILTER (opened <= day AND (closed IS NULL OR closed > day)) AS open_orders,
       COALESCE(SUM(price) FILTER (opened <= day AND (closed IS NULL OR closed > day)), 0)::DOUBLE AS open_value
FROM days LEFT JOIN o ON opened <= day AND (closed IS NULL OR closed >= day) GROUP BY day
"""

# Deliveries by order month and nation, in DuckDB's dialect.
DELIVERY_PERFORMANCE_SQL = """
WITH delivered AS (
    SELECT l_orderkey, MAX(l_receiptdate) AS received, BOOL_AND(l_receiptdate <= l_commitdate) AS on_time FROM order_lines
    GROUP BY l_orderkey HAVING COUNT(*) = COUNT(l_receiptdate) AND COUNT(*) = COUNT(l_commitdate)
),
o AS (
    SELECT DISTINCT o_orderkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, n_nationkey AS country_key, o_totalprice, on_time,
           date_diff('day', CAST(o_orderdate AS DATE), CAST(received AS DATE)) AS days
    FROM sales_orders JOIN delivered ON l_orderkey = o_orderkey JOIN buyers ON o_custkey = c_custkey
         JOIN geo_nations ON c_nationkey = n_nationkey JOIN geo_regions ON n_regionkey = r_regionkey
    WHERE o_orderdate >= TIMESTAMP '1995-01-01' AND o_orderdate < TIMESTAMP '1998-08-01'
)
SELECT month, country_key, COUNT(*) AS order_count, COUNT(*) FILTER (on_time) AS on_time_orders,
       100.0::DOUBLE * COUNT(*) FILTER (on_time) / COUNT(*) AS on_time_pct, MEDIAN(days)::DOUBLE AS median_days,
       COALESCE(SUM(CAST(o_totalprice AS DECIMAL(18, 2))) FILTER (NOT on_time), 0)::DOUBLE AS late_value
FROM o GROUP BY ALL
"""


def open_orders_daily(spark: SparkSession, location: str, start="1995-01-01", end="1998-08-01") -> DataFrame:
    """How many orders are open at the end of each day of ``[start, end)``, and what they are worth.

    An order is open from its order date until its last line is received; one without lines, or with
    a line not yet received, stays open. Instead of joining days to the intervals that cover them, each
    order adds one on its first day and takes it away on its last. The days' balances, one row a day, are then summed up
    in time; everything before ``start`` is one balance carried in. Copies of lines change neither the latest receipt nor whether
    one is missing, so lines need no de-duplication.
    """
    t = Tables(spark, location)
    first, last = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    received = t.lines.groupBy("l_orderkey").agg(F.max("l_receiptdate").cast("date").alias("received"),
                                                 F.count_if(F.col("l_receiptdate").isNull()).alias("awaited"))
    orders = distinct_orders(t.orders.select("o_orderkey", "o_orderdate", "o_totalprice").where(F.col("o_orderdate") < last.cast("timestamp_ntz")))
    opened = F.col("o_orderdate").cast("date")
    closed = F.when(F.col("awaited") == 0, F.greatest("received", opened))
    value = F.coalesce(money("o_totalprice"), F.lit(0))
    moves = orders.join(received, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(F.inline(F.array(
        F.struct(opened.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), value.alias("value")),
        F.struct(closed.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), (-value).alias("value")))))
    balances = moves.where(F.col("day") < last).groupBy(F.greatest("day", F.date_sub(first, 1)).alias("day")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("value").cast(MONEY_RESUM).alias("value"))
    days = spark.range(1).select(F.explode(F.sequence(F.date_sub(first, 1), F.date_sub(last, 1))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(balances, "day", "left").na.fill(0, ["opened", "closed"]).select(
        "day", F.col("opened").alias("opened_orders"), F.col("closed").alias("closed_orders"),
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_orders"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("double").alias("open_value")).where(F.col("day") >= first)


def delivery_performance(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders delivered as promised, typical delivery time and value delivered late, by order month and buyer nation.

    Orders without lines, or with a line that has no receipt or promised date, are left out. Days of
    delivery have few distinct values, so the exact median needs little memory however many orders there are.
    """
    t = Tables(spark, location)
    dated = F.col("l_receiptdate").isNotNull() & F.col("l_commitdate").isNotNull()
    delivered = t.lines.groupBy("l_orderkey").agg(
        F.max("l_receiptdate").cast("date").alias("received"), F.bool_and(dated).alias("complete"),
        F.bool_and(F.col("l_receiptdate") <= F.col("l_commitdate")).alias("on_time")).where("complete")
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"))
    placed = dimension_join(orders, buyer_geography(t.buyers, t.nations, t.regions), "o_custkey", "c_custkey")
    on_time = F.count_if("on_time")
    return placed.join(delivered, F.col("o_orderkey") == F.col("l_orderkey")).groupBy("month", F.col("n_nationkey").alias("country_key")).agg(
        F.count(F.lit(1)).alias("order_count"), on_time.alias("on_time_orders"), (100.0 * on_time / F.count(F.lit(1))).alias("on_time_pct"),
        F.percentile(F.date_diff("received", F.col("o_orderdate").cast("date")), 0.5).alias("median_days"),
        F.coalesce(money_sum(F.when(~F.col("on_time"), F.col("o_totalprice"))), F.lit(0)).cast("double").alias("late_value"))
