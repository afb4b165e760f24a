"""Monthly order revenue: the trend report, its views, fulfillment and distinct-buyer estimates.

All of these reduce the orders to one row per month early, so every window
below runs over a few dozen rows however large the order table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_label
from ledgerlens.functions.numbers import currency_label, fixed_decimals, money_resum, money_sum, safe_ratio
from ledgerlens.operators.aggregates import monthly_totals
from ledgerlens.operators.relational import (
    date_range_filter, preview, select_existing, table_profile, trailing_range, with_position,
)
from ledgerlens.operators.windows import growth_pct, mask_warmup, moving_average, previous_value
from ledgerlens.plans import schemas
from ledgerlens.plans.common import orders_for_reports, report_dir, save_and_reload
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.files import csv_scan, csv_sink, load_report
from ledgerlens.sources.sql import register_tables, sql_query
from ledgerlens.sources.tables import Tables, table_scan

# The revenue trend in SQL, with the window bounds as bound parameters. Copies
# of an order are identical rows, so DISTINCT over its columns keeps one.
REVENUE_TREND_PARAMETERIZED_SQL = """
WITH orders_in_range AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice, o_orderdate
    FROM sales_orders
    WHERE o_orderdate >= CAST(:start AS TIMESTAMP_NTZ)
      AND o_orderdate < CAST(:end AS TIMESTAMP_NTZ)
),
monthly AS (
    SELECT trunc(o_orderdate, 'MM') AS month,
           CAST(SUM(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
           COUNT(*) AS order_count,
           COUNT(DISTINCT o_custkey) AS unique_customers
    FROM orders_in_range
    GROUP BY trunc(o_orderdate, 'MM')
),
with_previous AS (
    SELECT month, revenue, order_count, unique_customers,
           AVG(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_ma3,
           LAG(revenue, 1) OVER (ORDER BY month) AS prev_month_revenue
    FROM monthly
)
SELECT month, revenue, order_count, unique_customers, revenue_ma3, prev_month_revenue,
       try_divide(revenue - prev_month_revenue, prev_month_revenue) * 100 AS mom_growth_pct
FROM with_previous
"""

# Monthly revenue trend over the default window, in DuckDB's dialect; used to
# check the DataFrame plan against an independent engine.
REVENUE_TREND_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice, o_orderdate FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00'
), m AS (
    SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, SUM(o_totalprice) AS revenue,
           CAST(COUNT(*) AS BIGINT) AS order_count, CAST(COUNT(DISTINCT o_custkey) AS BIGINT) AS unique_customers
    FROM o GROUP BY 1
)
SELECT month, revenue, order_count, unique_customers,
       AVG(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_ma3,
       LAG(revenue) OVER (ORDER BY month) AS prev_month_revenue,
       (revenue - LAG(revenue) OVER (ORDER BY month)) / NULLIF(LAG(revenue) OVER (ORDER BY month), 0) * 100
           AS mom_growth_pct
FROM m
"""

# Monthly order counts by status and priority, in DuckDB's dialect.
FULFILLMENT_METRICS_SQL = """
WITH o AS (
    SELECT DISTINCT * FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00'
)
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
       CAST(SUM(CASE WHEN o_orderstatus = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS fulfilled_orders,
       CAST(SUM(CASE WHEN o_orderstatus = 'O' THEN 1 ELSE 0 END) AS BIGINT) AS open_orders,
       CAST(SUM(CASE WHEN o_orderstatus = 'P' THEN 1 ELSE 0 END) AS BIGINT) AS pending_orders,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       100.0 * SUM(CASE WHEN o_orderstatus = 'F' THEN 1 ELSE 0 END) / COUNT(*) AS fulfillment_rate,
       CAST(SUM(CASE WHEN o_orderpriority = '1-URGENT' THEN 1 ELSE 0 END) AS BIGINT) AS urgent_orders,
       CAST(SUM(CASE WHEN o_orderpriority = '2-HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS high_priority_orders,
       COALESCE(SUM(CASE WHEN o_orderstatus = 'F' THEN o_totalprice END), 0) AS fulfilled_revenue,
       COALESCE(SUM(CASE WHEN o_orderstatus = 'O' THEN o_totalprice END), 0) AS open_revenue
FROM o GROUP BY 1
"""

# Orders kept by the default half-open date window, in DuckDB's dialect.
ORDERS_IN_RANGE_SQL = """
SELECT * FROM sales_orders
WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00'
"""

TREND_COLUMNS = schemas.REVENUE_TREND.fieldNames()


def trend_sql(select: str, tail: str = "") -> str:
    """DuckDB SQL selecting ``select`` from the default revenue trend, then ``tail``."""
    return f"WITH trend AS ({REVENUE_TREND_SQL}) SELECT {select} FROM trend {tail}"


# The trend for browsing, newest month first, in DuckDB's dialect.
TREND_EXPLORER_SQL = trend_sql(
    "CAST(ROW_NUMBER() OVER (ORDER BY month DESC) AS INTEGER) AS position, month, revenue, order_count, "
    "unique_customers, revenue_ma3, mom_growth_pct")
# The first three months of the trend, in DuckDB's dialect.
TREND_PREVIEW_SQL = trend_sql(
    "CAST(ROW_NUMBER() OVER (ORDER BY month) AS INTEGER) AS position, *", "QUALIFY position <= 3")
# The whole trend with the moving average hidden on the first two months, in DuckDB's dialect.
TREND_VIEW_SQL = trend_sql(
    "month, revenue, order_count, unique_customers, "
    "CASE WHEN ROW_NUMBER() OVER (ORDER BY month) > 2 THEN revenue_ma3 END AS revenue_ma3, "
    "prev_month_revenue, mom_growth_pct")
# Headline figures of the whole trend, in DuckDB's dialect.
KPI_SUMMARY_SQL = trend_sql(
    "SUM(revenue) AS total_revenue, CAST(SUM(order_count) AS BIGINT) AS total_orders, "
    "AVG(revenue) AS avg_monthly_revenue, AVG(mom_growth_pct) AS avg_mom_growth, "
    "COUNT(mom_growth_pct) > 0 AS has_growth, MIN(month) AS first_month, MAX(month) AS last_month, "
    "strftime(MIN(month), '%b %Y') || ' - ' || strftime(MAX(month), '%b %Y') AS period_label",
    "HAVING COUNT(*) > 0")
# Revenue and growth labels per month, in DuckDB's dialect.
REVENUE_LABELS_SQL = trend_sql(
    "month, CASE WHEN revenue >= 1e9 THEN '$' || format('{:.2f}', revenue / 1e9) || 'B' "
    "WHEN revenue >= 1e6 THEN '$' || format('{:.1f}', revenue / 1e6) || 'M' "
    "WHEN revenue IS NOT NULL THEN '$' || format('{:,.0f}', revenue) END AS revenue_label, "
    "format('{:.1f}', mom_growth_pct) || '%' AS growth_label")
# The trend projected to the requested columns that exist, in DuckDB's dialect.
TREND_COLUMNS_SQL = trend_sql("month, revenue, order_count, unique_customers, revenue_ma3, mom_growth_pct")
# Number of months and the first and last month of the trend, in DuckDB's dialect.
TREND_PROFILE_SQL = trend_sql(
    "CAST(COUNT(*) AS BIGINT) AS row_count, MIN(month) AS first_month, MAX(month) AS last_month")
# Every stored order row, in DuckDB's dialect.
TABLE_SCAN_SQL = "SELECT * FROM sales_orders"
BROWSE_COLUMNS = ("month", "revenue", "order_count", "unique_customers", "revenue_ma3", "mom_growth_pct")


def compute_revenue_trend(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly revenue, orders and buyers, with moving average, previous month and growth.

    Missing months are not filled: the windows count rows, so after a gap the
    previous row is the last month that had orders.
    """
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"))
    monthly = monthly_totals(orders)
    trend = monthly.select(
        "month", "revenue", "order_count", "unique_customers",
        moving_average("revenue", "month", 3).alias("revenue_ma3"),
        previous_value("revenue", "month").alias("prev_month_revenue"),
    )
    return trend.withColumn("mom_growth_pct", growth_pct("revenue", "prev_month_revenue"))


def revenue_trend(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                  out_dir: str | None = None) -> DataFrame:
    """Compute the revenue trend, save it over any earlier copy, and return the saved report."""
    df = compute_revenue_trend(Tables(spark, location), start, end)
    return save_and_reload(df, f"{report_dir(spark, location, out_dir, start, end)}/revenue_trend", schemas.REVENUE_TREND)


def table_scan_orders(spark: SparkSession, location: str, name: str = "sales_orders") -> DataFrame:
    """Every stored row of a base table (the orders by default), with its declared types."""
    return table_scan(spark, location, name)


def orders_in_range(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The stored orders placed in ``[start, end)``, copies kept as stored."""
    return date_range_filter(Tables(spark, location).orders, "o_orderdate", start, end)


def parameterized_trend_sql(spark: SparkSession, location: str, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    """The revenue trend run as SQL text, with the window bounds bound as parameters."""
    register_tables(spark, location, ["sales_orders"])
    return sql_query(spark, REVENUE_TREND_PARAMETERIZED_SQL, {"start": str(start), "end": str(end)})


def _trend(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """The revenue trend: the saved copy at ``report`` if given, else derived from the base tables."""
    if report:
        return load_report(spark, report, schemas.REVENUE_TREND)
    return compute_revenue_trend(Tables(spark, location))


def trend_columns(spark: SparkSession, location: str,
                  columns: Sequence[str] = BROWSE_COLUMNS + ("no_such_column",),
                  report: str | None = None) -> DataFrame:
    """The revenue trend projected to the requested columns that exist, in that order."""
    return select_existing(_trend(spark, location, report), columns)


def trend_view(spark: SparkSession, location: str, timerange: str = "All", report: str | None = None) -> DataFrame:
    """Trailing slice of the trend for a range code, with the moving average's warm-up hidden."""
    trend = _trend(spark, location, report)
    sliced = trailing_range(trend, timerange, "month")
    return mask_warmup(sliced, "revenue_ma3", "month", 2).select(*TREND_COLUMNS)


def trend_profile(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Size and span of the revenue trend: months covered, first and last month."""
    return table_profile(_trend(spark, location, report), [], "month")


def trend_explorer(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """The trend for browsing: newest month first, without the previous-month column."""
    trend = _trend(spark, location, report)
    return with_position(trend, F.col("month").desc()).select("position", *BROWSE_COLUMNS)


def trend_preview(spark: SparkSession, location: str, n: int = 3, report: str | None = None) -> DataFrame:
    """The first ``n`` months of the trend, numbered in month order."""
    first = preview(_trend(spark, location, report), [F.col("month")], n)
    return with_position(first, F.col("month")).select("position", *TREND_COLUMNS)


def kpi_summary(spark: SparkSession, location: str, timerange: str = "All",
                report: str | None = None) -> DataFrame:
    """Headline figures of a trend slice; no row when the slice is empty."""
    view = trend_view(spark, location, timerange, report)
    summary = view.agg(
        F.count(F.lit(1)).alias("n_months"),
        money_resum("revenue").alias("total_revenue"),
        F.sum("order_count").alias("total_orders"),
        (money_resum("revenue") / F.count("revenue")).alias("avg_monthly_revenue"),
        F.avg("mom_growth_pct").alias("avg_mom_growth"),
        (F.count("mom_growth_pct") > 0).alias("has_growth"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    label = F.concat(period_label("first_month", short=True), F.lit(" - "), period_label("last_month", short=True))
    return summary.where(F.col("n_months") > 0).select(
        "total_revenue", "total_orders", "avg_monthly_revenue", "avg_mom_growth", "has_growth",
        "first_month", "last_month", label.alias("period_label"),
    )


def revenue_labels(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Display labels of monthly revenue (B/M suffixes) and growth percentages."""
    trend = _trend(spark, location, report)
    growth = F.when(F.col("mom_growth_pct").isNotNull(),
                    F.concat(fixed_decimals("mom_growth_pct", 1), F.lit("%")))
    return trend.select("month", currency_label("revenue").alias("revenue_label"), growth.alias("growth_label"))


def compute_fulfillment_metrics(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly order counts by status and priority, fulfillment rate and revenue by status."""
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_orderstatus", "o_orderpriority",
                                                "o_totalprice", "o_orderdate"))
    status, priority = F.col("o_orderstatus"), F.col("o_orderpriority")
    monthly = orders.groupBy("month").agg(
        F.count_if(status == "F").alias("fulfilled_orders"),
        F.count_if(status == "O").alias("open_orders"),
        F.count_if(status == "P").alias("pending_orders"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(priority == "1-URGENT").alias("urgent_orders"),
        F.count_if(priority == "2-HIGH").alias("high_priority_orders"),
        money_sum(F.when(status == "F", F.col("o_totalprice"))).alias("fulfilled_exact"),
        money_sum(F.when(status == "O", F.col("o_totalprice"))).alias("open_exact"),
    )
    return monthly.select(
        "month", "fulfilled_orders", "open_orders", "pending_orders", "total_orders",
        safe_ratio("fulfilled_orders", "total_orders", 100.0).alias("fulfillment_rate"),
        "urgent_orders", "high_priority_orders",
        F.coalesce(F.col("fulfilled_exact").cast("double"), F.lit(0.0)).alias("fulfilled_revenue"),
        F.coalesce(F.col("open_exact").cast("double"), F.lit(0.0)).alias("open_revenue"),
    )


def fulfillment_metrics(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                        out_dir: str | None = None) -> DataFrame:
    """Compute the fulfillment report, save it over any earlier copy, and return it."""
    df = compute_fulfillment_metrics(Tables(spark, location), start, end)
    return save_and_reload(df, f"{report_dir(spark, location, out_dir, start, end)}/fulfillment_metrics",
                           schemas.FULFILLMENT_METRICS)


def approx_monthly_customers(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                             rsd: float = 0.01) -> DataFrame:
    """Exact monthly order counts with a HyperLogLog++ estimate of distinct buyers.

    The estimate merges fixed-size sketches, so it needs no shuffle keyed by
    buyer; ``rsd`` is the relative standard deviation of the estimate.
    """
    orders = orders_for_reports(Tables(spark, location), start, end, ("o_orderkey", "o_custkey", "o_orderdate"))
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("o_custkey", rsd).cast("double").alias("approx_unique_customers"),
    )


def report_csv_roundtrip(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Export the trend as a headed CSV report and read it back with the declared schema."""
    path = f"{report_dir(spark, location, out_dir)}/revenue_trend_csv"
    csv_sink(compute_revenue_trend(Tables(spark, location)), path)
    return csv_scan(spark, path, schemas.REVENUE_TREND)

