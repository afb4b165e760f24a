"""Each query with reference SQL matches an independent DuckDB run over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import (audit, baskets, customers, geography, operations, outlook, prices, products, refresh,
                              trend)
from ledgerlens.streaming import orders as streams
from tests.conftest import assert_same_rows, duck

CASES = [
    ("revenue_trend", trend.revenue_trend, trend.REVENUE_TREND_SQL, ["month"]),
    ("parameterized_trend_sql", trend.parameterized_trend_sql, trend.REVENUE_TREND_SQL, ["month"]),
    ("report_csv_roundtrip", trend.report_csv_roundtrip, trend.REVENUE_TREND_SQL, ["month"]),
    ("fulfillment_metrics", trend.fulfillment_metrics, trend.FULFILLMENT_METRICS_SQL, ["month"]),
    ("date_range_filter", trend.orders_in_range, trend.ORDERS_IN_RANGE_SQL, None),
    ("country_month_metrics", geography.country_month_metrics, geography.COUNTRY_MONTH_METRICS_SQL,
     ["month", "country_key"]),
    ("sql_table_load", geography.sql_table_load, geography.COUNTRY_MONTH_METRICS_SQL, ["month", "country_key"]),
    ("country_baselines", geography.country_baselines, geography.COUNTRY_BASELINES_SQL, ["country_key"]),
    ("geographic_revenue", geography.geographic_revenue, geography.GEOGRAPHIC_REVENUE_SQL, ["region", "nation"]),
    ("customer_segments", geography.customer_segments, geography.CUSTOMER_SEGMENTS_SQL, ["market_segment"]),
    ("top_customers", geography.top_customers, geography.TOP_CUSTOMERS_SQL, ["revenue_rank"]),
    ("order_geography", geography.order_geography, geography.ORDER_GEOGRAPHY_SQL, ["o_orderkey"]),
    ("product_revenue_by_country", products.product_revenue_by_country,
     products.PRODUCT_REVENUE_BY_COUNTRY_SQL, ["month", "country", "product_id"]),
    ("report_csv_fallback_load", products.report_csv_fallback_load,
     products.PRODUCT_REVENUE_BY_COUNTRY_SQL, ["month", "country", "product_id"]),
    ("sales_line_country", products.sales_line_country, products.SALES_LINE_COUNTRY_SQL,
     ["l_orderkey", "l_linenumber"]),
    ("sales_line_product", products.sales_line_product, products.SALES_LINE_PRODUCT_SQL,
     ["l_orderkey", "l_linenumber"]),
    ("revenue_trend_stream", streams.revenue_trend_stream, streams.REVENUE_TREND_STREAM_SQL, ["month"]),
    ("monthly_refresh", refresh.monthly_refresh, refresh.MONTHLY_REFRESH_SQL, ["report"]),
    ("country_metrics_stream", streams.country_metrics_stream, geography.COUNTRY_MONTH_METRICS_SQL,
     ["month", "country_key"]),
    ("refresh_audit", audit.refresh_audit, audit.REFRESH_AUDIT_SQL, ["source", "reason"]),
    ("bought_together", baskets.bought_together, baskets.BOUGHT_TOGETHER_SQL, ["product_id", "partner_rank"]),
    ("customer_retention", customers.customer_retention, customers.CUSTOMER_RETENTION_SQL,
     ["cohort_month", "months_since"]),
    ("customer_rfm", customers.customer_rfm, customers.CUSTOMER_RFM_SQL, ["customer_id"]),
    ("anomaly_drivers", outlook.anomaly_drivers, outlook.ANOMALY_DRIVERS_SQL,
     ["month", "country_key", "driver_rank"]),
    ("revenue_forecast", outlook.revenue_forecast, outlook.REVENUE_FORECAST_SQL, ["month", "country_key"]),
    ("open_orders_daily", operations.open_orders_daily, operations.OPEN_ORDERS_DAILY_SQL, ["day"]),
    ("delivery_performance", operations.delivery_performance, operations.DELIVERY_PERFORMANCE_SQL, ["month", "country_key"]),
    ("product_bundles", baskets.product_bundles, baskets.PRODUCT_BUNDLES_SQL, ["products"]),
    ("price_since_last_sale", prices.price_since_last_sale, prices.PRICE_SINCE_LAST_SALE_SQL, ["order_id", "line_number"]),
]


@pytest.mark.parametrize("where", ["sf01", "odd"])
@pytest.mark.parametrize("name,query,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb(spark, request, where, name, query, sql, keys):
    location = request.getfixturevalue(where)
    actual = query(spark, location).toPandas()
    expected = duck(sql, location)
    assert len(actual) > 0
    assert_same_rows(actual, expected, keys)
