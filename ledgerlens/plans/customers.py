"""Buyer analysis: retention by month of the first order, and recency, frequency and value scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import safe_ratio
from ledgerlens.operators.aggregates import orders_by_buyer
from ledgerlens.operators.quantiles import order_statistics
from ledgerlens.plans.common import orders_for_reports
from ledgerlens.session import shared_dir
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.tables import Tables

ORDER_VALUE_COLUMNS = ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")

# Retention of each month's new buyers, in DuckDB's dialect.
CUSTOMER_RETENTION_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, CAST(o_totalprice AS DECIMAL(18, 2)) AS price,
           CAST(date_trunc('month', o_orderdate) AS DATE) AS month
    FROM sales_orders WHERE o_orderdate < TIMESTAMP '1998-08-01 00:00:00' AND o_custkey IS NOT NULL
),
first_month AS (SELECT o_custkey, MIN(month) AS cohort_month FROM o GROUP BY ALL),
cohort AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first_month GROUP BY ALL),
grid AS (
    SELECT c.*, m.month, CAST(date_diff('month', cohort_month, m.month) AS INTEGER) AS months_since
    FROM cohort c JOIN (SELECT CAST(unnest(generate_series(
        (SELECT MIN(month) FROM o), (SELECT MAX(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month) m
        ON m.month >= cohort_month
),
active AS (
    SELECT cohort_month, month, COUNT(DISTINCT o_custkey) AS buyers, SUM(price) AS revenue
    FROM o JOIN first_month USING (o_custkey) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, COALESCE(buyers, 0) AS active_buyers,
       100.0 * COALESCE(buyers, 0)::DOUBLE / cohort_size AS retention_pct,
       COALESCE(revenue, 0)::DOUBLE AS revenue,
       SUM(COALESCE(revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_size
           AS revenue_per_buyer_to_date
FROM grid LEFT JOIN active USING (cohort_month, month)
"""

# Recency, frequency and value scores of each buyer, in DuckDB's dialect.
CUSTOMER_RFM_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, CAST(o_totalprice AS DECIMAL(18, 2)) AS price, o_orderdate
    FROM sales_orders WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00'
),
b AS (
    SELECT c_custkey AS customer_id, CAST(MAX(o_orderdate) AS DATE) AS last_day, COUNT(*) AS order_count,
           SUM(price) AS revenue
    FROM o JOIN buyers ON o_custkey = c_custkey GROUP BY ALL
)
SELECT customer_id, CAST(MAX(last_day) OVER () - last_day AS INTEGER) AS recency_days, order_count,
       revenue::DOUBLE AS total_revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_day) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS value_score
FROM b
"""


def customer_retention(spark: SparkSession, location: str, end=DEFAULT_END) -> DataFrame:
    """How many buyers of each first-order month order again in each later month, and what they bring in.

    Orders are rolled up per buyer and month first. What follows is bounded by
    months: one row per cohort and month, months without orders filled in.
    """
    orders = orders_for_reports(Tables(spark, location), None, end, ORDER_VALUE_COLUMNS)
    per_buyer = orders_by_buyer(orders.where(F.col("o_custkey").isNotNull()))
    per_buyer = per_buyer.withColumn("cohort_month", F.min("month").over(Window.partitionBy("o_custkey")))
    active = per_buyer.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    active = active.withColumn("latest", F.max("month").over(Window.partitionBy()))

    def months_after(month: str) -> Column:
        return F.months_between(month, "cohort_month").cast("int")

    cohorts = active.groupBy("cohort_month").agg(
        F.max(months_after("latest")).alias("span"),
        F.map_from_entries(F.collect_list(F.struct(months_after("month"), F.struct("buyers", "revenue"))))
        .alias("by_month"))
    grid = cohorts.select("cohort_month", "by_month", F.explode(F.sequence(F.lit(0), "span")).alias("months_since"))
    month = F.try_element_at("by_month", F.col("months_since"))
    to_date = Window.partitionBy("cohort_month").orderBy("months_since")
    return grid.select(
        "cohort_month", "months_since",
        F.try_element_at("by_month", F.lit(0))["buyers"].alias("cohort_size"),
        F.coalesce(month["buyers"], F.lit(0).cast("bigint")).alias("active_buyers"),
        F.coalesce(month["revenue"], F.lit(0)).alias("revenue"),
    ).select(
        "cohort_month", "months_since", "cohort_size", "active_buyers",
        safe_ratio("active_buyers", "cohort_size", 100.0).alias("retention_pct"),
        F.col("revenue").cast("double").alias("revenue"),
        safe_ratio(F.sum("revenue").over(to_date), "cohort_size").alias("revenue_per_buyer_to_date"))


# Stands for the revenue of buyers whose orders all lack a value: below every number.
NO_REVENUE = -2**62


def customer_rfm(spark: SparkSession, location: str, start=DEFAULT_START) -> DataFrame:
    """Scores from 1 (worst fifth) to 5 of every buyer's recency, frequency and value of orders.

    A score counts how many fifths of all buyers are strictly worse. That
    depends only on the values at four ranks of each measure, so buyers are
    compared with four constants instead of being ranked in one task. Buyers
    that are equal in a measure share its score.
    """
    shared_dir(spark)
    t = Tables(spark, location)
    orders = orders_for_reports(t, start, None, ORDER_VALUE_COLUMNS, with_month=False)
    per_buyer = orders_by_buyer(orders, (), with_dates=True)
    buyers = per_buyer.join(t.buyers.select("c_custkey"), F.col("o_custkey") == F.col("c_custkey")).select(
        F.col("c_custkey").alias("customer_id"),
        F.unix_date(F.to_date("last_order")).cast("bigint").alias("last_day"),
        F.col("n_orders").alias("order_count"),
        "revenue",
        F.coalesce((F.col("revenue") * 100).cast("bigint"), F.lit(NO_REVENUE)).alias("cents"),
    ).checkpoint()
    total, latest = buyers.agg(F.count(F.lit(1)), F.max("last_day")).first()
    ranks = [-(-fifth * total // 5) for fifth in range(1, 5)] if total else []

    def score(measure: str) -> Column:
        value = F.lit(1)
        for bound in order_statistics(buyers, measure, ranks):
            value = value + (F.col(measure) > bound).cast("int")
        return value

    return buyers.select(
        "customer_id",
        (F.lit(latest) - F.col("last_day")).cast("int").alias("recency_days"),
        "order_count",
        F.col("revenue").cast("double").alias("total_revenue"),
        score("last_day").alias("recency_score"),
        score("order_count").alias("frequency_score"),
        score("cents").alias("value_score"))
