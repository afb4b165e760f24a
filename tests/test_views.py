"""Views over the reports: trailing ranges, product mix, choices and trend tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.relational import trailing_range
from ledgerlens.plans import geography, products, trend
from ledgerlens.sources.tables import Tables
from tests.builders import buyer, month_start, months, nation, order, write_tables


def test_trailing_ranges(spark):
    days = [dt.date(y, m, 1) for y, m in months((1995, 1), 43)]
    df = spark.createDataFrame([(d,) for d in days], "month date")
    got = {code: trailing_range(df, code).count() for code in ("1M", "3M", "6M", "1Y", "2Y", "All", "9Q")}
    assert got == {"1M": 2, "3M": 4, "6M": 7, "1Y": 13, "2Y": 25, "All": 43, "9Q": 43}


@pytest.fixture(scope="module")
def product_case(spark, tmp_path_factory):
    """One part and month: a line of 10 from a known buyer and one of 5 from an unknown one."""
    folder = str(tmp_path_factory.mktemp("product"))
    return write_tables(
        spark, folder,
        geo_nations=[nation(1, "KENYA")], buyers=[buyer(1, 1)],
        catalog_parts=[{"p_partkey": 9, "p_type": "SMALL PLATED TIN ", "p_retailprice": 1.0},
                       {"p_partkey": 8, "p_type": "LARGE BRUSHED OAK", "p_retailprice": 1.0},
                       {"p_partkey": 7, "p_type": "ECONOMY ANODIZED STEEL", "p_retailprice": 1.0}],
        sales_orders=[order(1, 1, month_start(1996, 5), 10.0), order(2, 99, month_start(1996, 5), 5.0),
                      order(3, None, month_start(1996, 5), 100.0),
                      order(3, None, month_start(1996, 5), 100.0)],
        order_lines=[{"l_orderkey": 1, "l_linenumber": 1, "l_partkey": 9, "l_extendedprice": 10.0},
                     {"l_orderkey": 2, "l_linenumber": 1, "l_partkey": 9, "l_extendedprice": 5.0},
                     {"l_orderkey": 3, "l_linenumber": 1, "l_partkey": 8, "l_extendedprice": 30.0},
                     {"l_orderkey": 3, "l_linenumber": 1, "l_partkey": 8, "l_extendedprice": 30.0},
                     {"l_orderkey": 3, "l_linenumber": 2, "l_partkey": 7, "l_extendedprice": 60.0},
                     {"l_orderkey": 3, "l_linenumber": 3, "l_partkey": 404, "l_extendedprice": 1.0},
                     {"l_orderkey": 77, "l_linenumber": 1, "l_partkey": 9, "l_extendedprice": 1.0}],
    )


def test_world_keeps_unknown_buyers(spark, product_case, scratch):
    rows = products.product_revenue_by_country(spark, product_case, out_dir=scratch).collect()
    got = {(r.country, r.product_id): (r.product_type, r.revenue) for r in rows}
    assert got == {("KENYA", 9): ("TIN", 10.0), ("World", 9): ("TIN", 15.0), ("World", 8): ("OAK", 30.0),
                   ("World", 7): ("STEEL", 60.0)}


def test_product_mix_shares_use_selected_types(spark, product_case):
    shares = products.product_mix_share(spark, product_case, "World", ["OAK", "STEEL"]).collect()
    assert sorted((r.product_type, r.revenue_pct) for r in shares) == [
        ("OAK", pytest.approx(100 * 30 / 90)), ("STEEL", pytest.approx(100 * 60 / 90))]
    assert products.product_mix(spark, product_case, "World", []).count() == 0
    mix = {r.product_type: r.revenue for r in products.product_mix(spark, product_case).collect()}
    assert mix == {"TIN": 15.0, "OAK": 30.0, "STEEL": 60.0}


def test_choices_pin_world_first(spark, product_case):
    assert [r.country for r in products.country_choices(spark, product_case).orderBy("position").collect()] == [
        "World", "KENYA"]
    choices = products.product_type_choices(spark, product_case).orderBy("position").collect()
    assert [r.product_type for r in choices] == ["OAK", "STEEL", "TIN"]
    profile = products.report_profile(spark, product_case).collect()[0]
    assert (profile.row_count, profile.country_count, profile.product_type_count) == (4, 2, 3)


def test_sales_lines_drop_orphans_and_copies(spark, product_case):
    lines = products.sales_line_product(spark, product_case).collect()
    assert sorted((r.l_orderkey, r.l_linenumber) for r in lines) == [(1, 1), (2, 1), (3, 1), (3, 2)]
    country = products.sales_line_country(spark, product_case).collect()
    assert [(r.l_orderkey, r.n_name) for r in country] == [(1, "KENYA")]


def test_trend_views(spark, sf01):
    full = trend.trend_view(spark, sf01, "All").orderBy("month").collect()
    three = trend.trend_view(spark, sf01, "3M").orderBy("month").collect()
    assert len(three) == 4
    assert three[0].revenue_ma3 is None and three[1].revenue_ma3 is None
    assert three[2].revenue_ma3 == pytest.approx(full[-2].revenue_ma3)
    assert three[0].mom_growth_pct == full[-4].mom_growth_pct
    kpi = trend.kpi_summary(spark, sf01, "1Y").collect()[0]
    assert kpi.period_label == "Jul 1997 - Jul 1998"
    assert kpi.total_orders == sum(r.order_count for r in full[-13:])
    preview = trend.trend_preview(spark, sf01).orderBy("position").collect()
    assert [r.month for r in preview] == [r.month for r in full[:3]]
    explorer = trend.trend_explorer(spark, sf01).orderBy("position").collect()
    assert explorer[0].month == full[-1].month and "prev_month_revenue" not in explorer[0].asDict()
    labels = {r.month: r for r in trend.revenue_labels(spark, sf01).collect()}
    assert labels[full[0].month].growth_label is None
    picked = trend.trend_columns(spark, sf01).columns
    assert picked == ["month", "revenue", "order_count", "unique_customers", "revenue_ma3", "mom_growth_pct"]


def test_kpi_summary_empty_slice(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("empty")),
                          sales_orders=[order(1, 1, month_start(1990, 1), 5.0)])
    assert trend.kpi_summary(spark, folder).count() == 0


def test_month_index_and_codes(spark, sf01):
    idx = geography.month_index(spark, sf01).orderBy("month_index").collect()
    assert idx[0].month_index == 0 and idx[-1].is_default and not idx[0].is_default
    assert idx[-1].label == "July 1998"
    codes = {r.country: r.country_code for r in geography.country_codes(spark, sf01).collect()}
    unmapped = {r.country for r in geography.unmapped_countries(spark, sf01).collect()}
    assert unmapped == {c for c, code in codes.items() if code is None} & unmapped
    assert all(codes[c] is None for c in unmapped)


def test_approx_counts_within_tolerance(spark, sf01):
    exact = {r.month: r.unique_customers for r in trend.compute_revenue_trend(Tables(spark, sf01)).collect()}
    for r in trend.approx_monthly_customers(spark, sf01).collect():
        assert abs(r.approx_unique_customers - exact[r.month]) <= 0.05 * exact[r.month]
    panel = {(r.month, r.country_key): r.unique_customers
             for r in geography.country_month_metrics(spark, sf01).collect()}
    approx = geography.approx_country_customers(spark, sf01).collect()
    assert len(approx) == len(panel)
    for r in approx:
        assert abs(r.approx_unique_customers - panel[(r.month, r.country_key)]) <= 0.05 * panel[
            (r.month, r.country_key)]
