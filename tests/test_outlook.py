"""Alert backtest, forecast, buyer analysis and baskets over small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import order_statistics
from ledgerlens.plans import audit, baskets, customers, geography, outlook
from ledgerlens.sources.tables import Tables
from tests.builders import buyer, month_start, months, nation, order, write_tables


def test_backtest_equals_scoring_without_later_months(spark, sf01):
    """Each month's old scores are those of a panel that ends with it."""
    replay = outlook.alert_backtest(spark, sf01).toPandas()
    for end in ("1995-03-01", "1996-11-01", "1998-08-01"):
        month = (dt.date.fromisoformat(end) - dt.timedelta(days=1)).replace(day=1)
        panel = geography.compute_scored_panel(Tables(spark, sf01), end=f"{end} 00:00:00")
        expected = {r.country_key: (r.anomaly_score, r.anomaly_severity)
                    for r in panel.where(F.col("month") == F.lit(month)).collect()}
        rows = replay[replay.month == month].astype(object)
        rows = rows.where(rows.notna(), None)
        assert expected and dict(zip(rows.country_key, zip(rows.score_then, rows.severity_then))) == expected
        if end == "1998-08-01":
            assert list(rows.score_then) == list(rows.score_now)


def test_forecast_ignores_later_orders_and_beats_a_short_mean(spark, sf01, scratch):
    rows = outlook.revenue_forecast(spark, sf01).toPandas()
    past = rows[rows.actual_revenue.notna()]
    panel = geography.country_month_metrics(spark, sf01).toPandas()
    recent = panel[(panel.month >= dt.date(1997, 11, 1)) & (panel.month < dt.date(1998, 2, 1))]
    short_mean = past.country_key.map(recent.groupby("country_key").total_revenue.sum() / 3).fillna(0)
    assert (past.forecast_revenue - past.actual_revenue).abs().sum() <= (short_mean - past.actual_revenue).abs().sum()

    def forecast(last_price):
        orders = [order(i, 1, month_start(y, m), 120.0) for i, (y, m) in enumerate(months(count=12))]
        orders.append(order(99, 1, month_start(1995, 12), last_price))
        folder = write_tables(spark, f"{scratch}/{last_price}", geo_nations=[nation(1, "FRANCE")],
                              buyers=[buyer(1, 1)], sales_orders=orders)
        return [r.forecast_revenue for r in outlook.revenue_forecast(spark, folder).orderBy("month").collect()]

    assert forecast(0.0) == [120.0] * 9
    assert forecast(1200.0) == [120.0] * 6 + [220.0] * 3


def test_order_statistics_are_exact(spark):
    rng = random.Random(5)
    values = [7] * 3000 + [rng.randrange(-10**6, 10**12) for _ in range(5000)] + [-2**62]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    ranks = [1, 2, 1600, 3200, 4800, 6400, len(values)]
    assert order_statistics(df, "v", ranks) == [sorted(values)[r - 1] for r in ranks]
    assert order_statistics(df, "v", []) == []


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Three buyers; the second buys again after a gap, the third has no value; products 1 and 2 sell together."""
    first, later = month_start(1996, 1), month_start(1996, 3)

    def line(order_key, number, part):
        return {"l_orderkey": order_key, "l_linenumber": number, "l_partkey": part, "l_extendedprice": 10.0}

    return write_tables(
        spark, str(tmp_path_factory.mktemp("shop")),
        geo_nations=[nation(1, "FRANCE"), nation(2, "ATLANTIS")],
        buyers=[buyer(1, 1), buyer(2, 2), buyer(3, 1), buyer(4, None)],
        catalog_parts=[{"p_partkey": k} for k in (1, 2, 3)],
        sales_orders=[order(1, 1, first, 100.0), order(2, 2, first, 50.0), order(3, 2, later, 70.0),
                      order(3, 2, later, 70.0), order(4, 3, later, None), order(5, 4, later, 5.0),
                      order(6, None, later, 6.0), order(7, 77, later, 7.0)],
        order_lines=[line(1, 1, 1), line(1, 2, 2), line(1, 3, 2), line(2, 1, 1), line(2, 1, 1), line(2, 2, 2),
                     line(2, 3, 3), line(3, 1, 1), line(4, 1, 9), line(4, 2, None), line(88, 1, 1)])


def test_retention_fills_months_without_orders(spark, shop):
    rows = customers.customer_retention(spark, shop).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, r.months_since, r.cohort_size, r.active_buyers, r.revenue) for r in rows] == [
        (1, 0, 2, 2, 150.0), (1, 1, 2, 0, 0.0), (1, 2, 2, 1, 70.0), (3, 0, 3, 3, 12.0)]
    assert [r.revenue_per_buyer_to_date for r in rows] == [75.0, 75.0, 110.0, 4.0]


def test_scores_are_shared_by_equal_buyers(spark, shop):
    rows = {r.customer_id: r for r in customers.customer_rfm(spark, shop).collect()}
    assert {k: (r.recency_days, r.order_count, r.total_revenue) for k, r in rows.items()} == {
        1: (60, 1, 100.0), 2: (0, 2, 120.0), 3: (0, 1, None), 4: (0, 1, 5.0)}
    assert {k: (r.recency_score, r.frequency_score, r.value_score) for k, r in rows.items()} == {
        1: (1, 1, 3), 2: (2, 4, 4), 3: (2, 1, 1), 4: (2, 1, 2)}


def test_partners_of_each_product(spark, shop):
    rows = baskets.bought_together(spark, shop, k=1).orderBy("product_id").collect()
    assert [(r.product_id, r.partner_id, r.orders_together) for r in rows] == [(1, 2, 2), (2, 1, 2), (3, 1, 1)]
    assert [r.confidence_pct for r in rows] == [pytest.approx(200 / 3), 100.0, 100.0]
    assert [r.lift for r in rows] == [1.0, 1.0, 1.0]


def test_audit_keeps_left_out_records_and_warns(spark, shop, scratch, caplog):
    for _ in range(2):
        rows = audit.refresh_audit(spark, shop, out_dir=scratch).collect()
        assert {(r.source, r.reason): (r.row_count, r.amount) for r in rows} == {
            ("sales_orders", "no buyer id"): (1, 6.0), ("sales_orders", "unknown buyer"): (1, 7.0),
            ("sales_orders", "no nation"): (1, 5.0), ("order_lines", "unknown order"): (1, 10.0),
            ("order_lines", "no part id"): (1, 10.0), ("order_lines", "unknown part"): (1, 10.0),
            ("geo_nations", "no country code"): (1, 120.0)}
    assert "ATLANTIS" in caplog.text
    assert {r.o_orderkey for r in spark.read.parquet(f"{scratch}/sales_orders").collect()} == {5, 6, 7}


def test_reports_of_empty_tables_are_empty(spark, scratch):
    folder = write_tables(spark, scratch)
    for query in (customers.customer_retention, customers.customer_rfm, baskets.bought_together, audit.refresh_audit,
                  outlook.alert_backtest, outlook.anomaly_drivers, outlook.revenue_forecast):
        assert query(spark, folder).count() == 0
