"""Declared schemas of the saved reports."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "date": T.DateType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A StructType from ``"name type, name type"`` text."""
    fields = []
    for item in ddl.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


REVENUE_TREND = schema_of(
    "month date, revenue double, order_count bigint, unique_customers bigint, revenue_ma3 double, "
    "prev_month_revenue double, mom_growth_pct double")
PRODUCT_REVENUE = schema_of(
    "month date, country string, product_type string, product_id bigint, revenue double")
COUNTRY_PANEL = schema_of(
    "month date, country string, country_key int, region string, order_count bigint, "
    "unique_customers bigint, total_revenue double, avg_order_value double, fulfilled_orders bigint, "
    "open_orders bigint, orders_per_customer double")
GEOGRAPHIC_ANOMALIES = schema_of(
    "month date, country string, country_key int, region string, order_count bigint, "
    "unique_customers bigint, total_revenue double, avg_order_value double, fulfilled_orders bigint, "
    "open_orders bigint, orders_per_customer double, avg_revenue double, stddev_revenue double, "
    "q1_revenue double, q3_revenue double, avg_orders double, stddev_orders double, "
    "avg_customers double, stddev_customers double, avg_aov double, stddev_aov double, "
    "avg_fulfillment_rate double, stddev_fulfillment_rate double, revenue_zscore double, "
    "orders_zscore double, customers_zscore double, aov_zscore double, revenue_upper_fence double, "
    "revenue_lower_fence double, revenue_iqr_outlier int, revenue_mom_change double, "
    "orders_mom_change double, revenue_spike boolean, orders_spike boolean, expected_revenue double, "
    "revenue_deviation_pct double, correlation_breakdown boolean, fulfillment_rate double, "
    "fulfillment_anomaly boolean, revenue_anomaly boolean, orders_anomaly boolean, "
    "customers_anomaly boolean, aov_anomaly boolean, revenue_component double, "
    "orders_component double, customers_component double, aov_component double, "
    "mom_component double, deviation_component double, anomaly_score double, "
    "anomaly_severity string, anomaly_types string, country_code string")
GEOGRAPHIC_REVENUE = schema_of(
    "region string, nation string, order_count bigint, customer_count bigint, total_revenue double, "
    "avg_order_value double, revenue_pct double")
CUSTOMER_SEGMENTS = schema_of(
    "market_segment string, customer_count bigint, order_count bigint, total_revenue double, "
    "avg_order_value double, revenue_per_customer double, orders_per_customer double, "
    "revenue_share_pct double, customer_share_pct double")
TOP_CUSTOMERS = schema_of(
    "revenue_rank int, customer_id bigint, customer_name string, market_segment string, nation string, "
    "region string, order_count bigint, total_revenue double, avg_order_value double, "
    "first_order_date date, last_order_date date, cumulative_revenue_pct double, "
    "revenue_contribution_pct double")
FULFILLMENT_METRICS = schema_of(
    "month date, fulfilled_orders bigint, open_orders bigint, pending_orders bigint, total_orders bigint, "
    "fulfillment_rate double, urgent_orders bigint, high_priority_orders bigint, "
    "fulfilled_revenue double, open_revenue double")
