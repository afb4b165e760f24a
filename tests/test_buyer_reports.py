"""Buyer, segment, nation and fulfillment reports over a few orders, compared with values worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.plans import geography, trend
from ledgerlens.sources.tables import Tables
from tests.builders import buyer, month_start, nation, order, write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    """Five buyers in two nations: two tie at 300, one has only an order without a value, one has no order."""
    when = month_start(1996, 1)
    folder = write_tables(
        spark, str(tmp_path_factory.mktemp("buyers")),
        geo_nations=[nation(1, "FRANCE"), nation(2, "GERMANY")],
        buyers=[buyer(1, 1, "BUILDING"), buyer(2, 1, "MACHINERY"), buyer(3, 2, "BUILDING"), buyer(4, 2, "MACHINERY"),
                buyer(5, 2, "MACHINERY")],
        sales_orders=[order(1, 2, when, 300.0, "F", "1-URGENT"), order(2, 1, when, 100.0, "F", "2-HIGH"),
                      order(3, 1, month_start(1996, 2), 200.0, "O"), order(4, 3, when, 400.0, "P"),
                      order(5, 4, when, None, "O"), order(5, 4, when, None, "O")])
    return Tables(spark, folder)


def test_top_customers(tables):
    rows = geography.compute_top_customers(tables).orderBy("revenue_rank").collect()
    assert [(r.customer_id, r.total_revenue, r.order_count) for r in rows] == [
        (3, 400.0, 1), (1, 300.0, 2), (2, 300.0, 1), (4, None, 1)]
    assert [r.revenue_contribution_pct for r in rows] == [40.0, 30.0, 30.0, None]
    assert [r.cumulative_revenue_pct for r in rows[:3]] == [40.0, 70.0, 100.0]
    best = geography.compute_top_customers(tables, n=1).collect()
    assert [(r.customer_id, r.cumulative_revenue_pct) for r in best] == [(3, 40.0)]


def test_geographic_revenue(tables):
    rows = {r.nation: r for r in geography.compute_geographic_revenue(tables).collect()}
    assert {n: (r.order_count, r.customer_count, r.total_revenue, r.revenue_pct) for n, r in rows.items()} == {
        "FRANCE": (3, 2, 600.0, 60.0), "GERMANY": (2, 2, 400.0, 40.0)}


def test_customer_segments(tables):
    rows = {r.market_segment: r for r in geography.compute_customer_segments(tables).collect()}
    assert {s: (r.customer_count, r.order_count, r.total_revenue, r.revenue_share_pct, r.customer_share_pct)
            for s, r in rows.items()} == {
        "BUILDING": (2, 3, 700.0, 70.0, 50.0), "MACHINERY": (2, 2, 300.0, 30.0, 50.0)}
    assert rows["BUILDING"].revenue_per_customer == 350.0 and rows["MACHINERY"].orders_per_customer == 1.0


def test_fulfillment_metrics(tables):
    first, second = trend.compute_fulfillment_metrics(tables).orderBy("month").collect()
    assert (first.fulfilled_orders, first.open_orders, first.pending_orders, first.total_orders) == (2, 1, 1, 4)
    assert (first.fulfillment_rate, first.urgent_orders, first.high_priority_orders) == (50.0, 1, 1)
    assert (first.fulfilled_revenue, first.open_revenue) == (400.0, 0.0)
    assert (second.total_orders, second.fulfillment_rate, second.open_revenue) == (1, 0.0, 200.0)
