"""Aggregations over orders: buyer-month rollups, monthly totals and the nation panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_bucket
from ledgerlens.functions.numbers import money_resum, money_sum, safe_ratio


def orders_by_buyer(orders: DataFrame, keys: tuple[str, ...] = ("month",),
                    with_dates: bool = False) -> DataFrame:
    """Roll distinct orders up to one row per buyer (and ``keys``).

    This is the pre-aggregation every buyer-level report starts from. The
    partial aggregate runs before the shuffle, so a buyer with a huge share of
    the orders leaves each map task as one row per group instead of
    overloading one reducer, and the later join to the buyer table sees at
    most one row per buyer and group.

    Output: ``keys, o_custkey, n_orders, revenue (exact decimal), n_priced,
    n_fulfilled, n_open`` (the last two when the status column is present) and
    with ``with_dates`` ``first_order, last_order``.
    """
    if "month" in keys and "month" not in orders.columns:
        orders = orders.withColumn("month", month_bucket("o_orderdate"))
    aggs = [
        F.count(F.lit(1)).alias("n_orders"),
        money_sum("o_totalprice").alias("revenue"),
        F.count("o_totalprice").alias("n_priced"),
    ]
    if "o_orderstatus" in orders.columns:
        aggs += [F.count_if(F.col("o_orderstatus") == "F").alias("n_fulfilled"),
                 F.count_if(F.col("o_orderstatus") == "O").alias("n_open")]
    if with_dates:
        aggs += [F.min("o_orderdate").alias("first_order"), F.max("o_orderdate").alias("last_order")]
    return orders.groupBy(*keys, "o_custkey").agg(*aggs)


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Per month of distinct orders: ``revenue``, ``order_count`` and ``unique_customers``.

    ``unique_customers`` counts distinct non-NULL buyer ids, whether or not
    the buyer exists in the buyer table.
    """
    per_buyer = orders_by_buyer(orders)
    return per_buyer.groupBy("month").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("n_orders").alias("order_count"),
        F.count("o_custkey").alias("unique_customers"),
    )


def entity_period_panel(per_buyer: DataFrame, buyer_geo: DataFrame) -> DataFrame:
    """The nation-month panel from a buyer-month rollup and the buyers' geography.

    Rows of buyers that are missing, or whose nation or region is unknown,
    are dropped by the inner join. Because the rollup holds one row per buyer
    and month, ``unique_customers`` is a plain row count and the panel needs
    no distinct-count shuffle.
    """
    joined = per_buyer.join(buyer_geo, F.col("o_custkey") == F.col("c_custkey"))
    agg = joined.groupBy(
        "month",
        F.col("n_nationkey").alias("country_key"),
        F.col("n_name").alias("country"),
        F.col("r_name").alias("region"),
    ).agg(
        F.sum("n_orders").alias("order_count"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("revenue").alias("revenue_exact"),
        F.sum("n_priced").alias("n_priced"),
        F.sum("n_fulfilled").alias("fulfilled_orders"),
        F.sum("n_open").alias("open_orders"),
    )
    return agg.select(
        "month", "country", "country_key", "region", "order_count", "unique_customers",
        F.col("revenue_exact").cast("double").alias("total_revenue"),
        safe_ratio(F.col("revenue_exact"), "n_priced").alias("avg_order_value"),
        "fulfilled_orders", "open_orders",
        safe_ratio("order_count", "unique_customers").alias("orders_per_customer"),
    )


def shares_in_bounded_table(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Percentages of the column totals on a small, dimension-bounded result.

    One unpartitioned window computes all totals in a single pass; use it only
    on results with a handful of rows (nations, segments).
    """
    w = Window.partitionBy()
    return df.withColumns({out: safe_ratio(F.col(v), F.sum(v).over(w), 100.0) for v, out in pairs.items()})


def regroup_sum(df: DataFrame, keys: tuple[str, ...], value: str = "revenue") -> DataFrame:
    """Re-sum money ``value`` exactly to coarser ``keys`` (e.g. part level to product type).

    The aggregate is partial on the map side, so the shuffle carries one row
    per group and map task.
    """
    return df.groupBy(*keys).agg(money_resum(value).alias(value))


def attach_group_stats(df: DataFrame, keys: tuple[str, ...], stats: dict,
                       order: tuple[str, ...] = ()) -> DataFrame:
    """Add aggregates of each row's group as columns, without joining the table to itself.

    ``stats`` maps output names to aggregate Columns, evaluated over the whole
    group (``Window.partitionBy(keys)``): one shuffle by ``keys``, no second
    scan. With ``order``, rows are aggregated in that order, which makes
    floating-point results identical from run to run.
    """
    return df.withColumns({name: agg.over(whole_group(keys, order)) for name, agg in stats.items()})


def whole_group(keys: tuple[str, ...], order: tuple[str, ...] = (), last: int = Window.unboundedFollowing) -> Window:
    """A window over each whole group, optionally visited in ``order`` and then only up to row ``last``."""
    w = Window.partitionBy(*keys)
    if order:
        w = w.orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    return w
