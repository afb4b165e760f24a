"""Physical plans: pushdown, single scans and shuffles, no Python evaluation, and dimension joins."""

from __future__ import annotations

import re

import pytest

from ledgerlens.operators.joins import dimension_join
from ledgerlens.plans import geography, products, trend
from ledgerlens.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_anomaly_report_scans_orders_once(spark, sf01):
    plan = optimized_text(geography.compute_scored_panel(Tables(spark, sf01)))
    assert len(re.findall(r"Relation \[o_orderkey", plan)) == 1


def test_lines_collapse_copies_before_any_shuffle(spark, sf01):
    plan = plan_text(products.compute_product_revenue(Tables(spark, sf01)))
    assert "REPARTITION_BY_COL" not in plan
    exchange_over_partial = (r"Exchange hashpartitioning\(l_orderkey#\d+L, l_linenumber#\d+, l_partkey#\d+L, "
                             r"l_extendedprice#\d+, \d+\)[^\n]*\n[\s:]*\+- HashAggregate")
    assert re.search(exchange_over_partial, plan)
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in plan


@pytest.mark.parametrize("query", [
    trend.revenue_trend, geography.geographic_anomalies, products.product_revenue_by_country,
    geography.top_customers, products.product_mix_share, trend.kpi_summary,
])
def test_no_python_in_plans(spark, sf01, scratch, query):
    kwargs = {"out_dir": scratch} if "out_dir" in query.__code__.co_varnames else {}
    plan = plan_text(query(spark, sf01, **kwargs))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_dimension_join_with_a_hot_key(spark):
    # Made-up facts: key 1 holds over a third of the rows; key 99 has no dimension row; one key is NULL.
    facts = ([(i, 1) for i in range(400)] + [(1000 + i, i % 50 + 2) for i in range(700)]
             + [(5000, 99), (5001, None)])
    fact = spark.createDataFrame(facts, "fact_id long, k long").repartition(7)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 60)], "dk long, name string")
    matched = {(i, k, k, f"name{k}") for i, k in facts if k is not None and k < 60}
    unmatched = {(5000, 99, None, None), (5001, None, None, None)}
    assert {tuple(r) for r in dimension_join(fact, dim, "k", "dk").collect()} == matched
    assert {tuple(r) for r in dimension_join(fact, dim, "k", "dk", "left").collect()} == matched | unmatched


@pytest.mark.parametrize("query, table", [
    (products.sales_line_country, "l_orderkey"), (products.sales_line_product, "l_orderkey"),
    (geography.order_geography, "o_orderkey")])
def test_facts_are_scanned_once(spark, sf01, query, table):
    assert len(re.findall(rf"Relation \[{table}", optimized_text(query(spark, sf01)))) == 1


def test_bucketed_layout_removes_fact_shuffles(spark, sf01, scratch):
    from ledgerlens.sources.layout import write_bucketed_tables
    write_bucketed_tables(spark, sf01, "ledgerlens_bucketed_test", scratch, 4)
    bucketed = Tables(spark, sf01, catalog="ledgerlens_bucketed_test")
    df = products.compute_product_revenue(bucketed)
    plan = plan_text(df)
    assert not re.findall(r"hashpartitioning\((l_orderkey|o_orderkey)", plan)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted((tuple(r) for r in products.compute_product_revenue(Tables(spark, sf01)).collect()), key=repr)
    assert got == want
    panel = sorted((tuple(r) for r in geography.compute_country_panel(bucketed).collect()), key=repr)
    assert panel == sorted((tuple(r) for r in geography.compute_country_panel(Tables(spark, sf01)).collect()),
                           key=repr)


def test_orders_are_rolled_up_per_buyer_before_any_buyer_shuffle(spark, sf01):
    plan = plan_text(geography.compute_country_panel(Tables(spark, sf01)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    buyer_keyed = [e for e in exchanges if "o_custkey" in e]
    # A buyer-keyed shuffle either carries per-(month, buyer) partial sums, or is the
    # de-duplication, whose hash also covers the unique order key and so spreads a hot buyer.
    assert buyer_keyed and all("month" in e or "o_orderkey" in e for e in buyer_keyed)
    assert re.search(r"HashAggregate\(keys=\[month#\d+, o_custkey#\d+L\], functions=\[partial_count\(1\)", plan)


def test_hot_buyer_panel_matches_duckdb(spark, tmp_path_factory):
    from tests.builders import buyer, month_start, nation, order, write_tables
    from tests.conftest import assert_same_rows, duck
    # Made-up orders: buyer 1 places 40% of them; buyer 3 has no nation; buyer 9 does not exist.
    rows, key = [], 1
    for i in range(500):
        cust = 1 if i % 5 < 2 else (2 if i % 5 == 2 else (3 if i % 5 == 3 else 9))
        status = "FOP"[i % 3]
        rows.append(order(key, cust, month_start(1995 + i % 3, 1 + i % 12, 1 + i % 27), 10.0 + i, status))
        key += 1
    rows += rows[:20]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("hot")),
                          geo_nations=[nation(1, "BRAZIL"), nation(2, "Kenya")],
                          buyers=[buyer(1, 1), buyer(2, 2), buyer(3, None)], sales_orders=rows)
    actual = geography.country_month_metrics(spark, folder).toPandas()
    assert_same_rows(actual, duck(geography.COUNTRY_MONTH_METRICS_SQL, folder), ["month", "country_key"])
    order_rows = geography.order_geography(spark, folder).toPandas()
    assert_same_rows(order_rows, duck(geography.ORDER_GEOGRAPHY_SQL, folder), ["o_orderkey"])
