"""Incremental refresh, revenue levels, buyers of periods, backlog and prices on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import pytest

from ledgerlens.plans import incremental, levels, operations, prices, reach
from ledgerlens.plans.geography import compute_country_panel
from ledgerlens.plans.products import compute_product_revenue
from ledgerlens.sources.tables import Tables
from tests.builders import buyer, month_start, nation, order, write_table, write_tables
from tests.conftest import assert_same_rows, duck


def line(key: int, number: int, part: int | None = 1, price: float | None = 10.0, **more) -> dict:
    return {"l_orderkey": key, "l_linenumber": number, "l_partkey": part, "l_extendedprice": price, "l_quantity": 1.0, "l_discount": 0.0,
            "l_tax": 0.0, "l_shipdate": month_start(1996, 1), **more}


ORDERS = [order(i, 1 + i % 3, month_start(1996, 1 + i % 4, 1 + i), 100.0 + i) for i in range(24)]


@pytest.fixture()
def sales(spark, scratch):
    return write_tables(spark, f"{scratch}/tables", geo_nations=[nation(1, "PERU"), nation(2, "IRAN")], sales_orders=ORDERS,
                        buyers=[buyer(1, 1), buyer(2, 2), buyer(3, 2)], catalog_parts=[{"p_partkey": 1, "p_type": "FINE TIN", "p_retailprice": 1.0}],
                        order_lines=[line(i, 1, price=float(i)) for i in range(24)])


def stored_files(folder: str) -> set[tuple[str, float]]:
    return {(os.path.join(at, f), os.path.getmtime(os.path.join(at, f))) for at, _, files in os.walk(folder) for f in files if "month=" in at}


def equals_full_refresh(spark, sales: str, folder: str) -> None:
    for name, compute in incremental.REPORTS.items():
        full = compute(Tables(spark, sales)).toPandas()
        assert_same_rows(incremental.stored_report(spark, folder, name).select(*full.columns).toPandas(), full)


def test_update_replaces_changed_months_only(spark, sales, scratch):
    def update():
        return {r.month.month: r.status for r in incremental.update_reports(spark, sales, folder=f"{scratch}/reports").collect()}

    assert update() == {m: "added" for m in (1, 2, 3, 4)}
    before = stored_files(f"{scratch}/reports")
    assert update() == {m: "kept" for m in (1, 2, 3, 4)} and stored_files(f"{scratch}/reports") == before

    late, changed = order(90, 1, month_start(1996, 5), 7.0), {**ORDERS[1], "o_totalprice": 1.0}
    write_table(spark, sales, "sales_orders", [late, *ORDERS[::-1], ORDERS[2]])
    assert update() == {1: "kept", 2: "kept", 3: "kept", 4: "kept", 5: "added"}
    write_table(spark, sales, "sales_orders", [late, changed, *ORDERS[2:], *ORDERS[5:9]])
    # The order left out was in January; the changed one lies in February.
    assert update() == {1: "replaced", 2: "replaced", 3: "kept", 4: "kept", 5: "kept"}
    equals_full_refresh(spark, sales, f"{scratch}/reports")
    assert before <= stored_files(f"{scratch}/reports")

    write_table(spark, sales, "sales_orders", ORDERS[2:])
    assert 5 not in update()
    equals_full_refresh(spark, sales, f"{scratch}/reports")


def test_stopped_update_is_completed(spark, sales, scratch, monkeypatch):
    folder = f"{scratch}/reports"
    incremental.update_reports(spark, sales, folder=folder)
    write_table(spark, sales, "sales_orders", ORDERS[1:])

    def stop(*_):
        raise InterruptedError

    monkeypatch.setitem(incremental.REPORTS, "product_revenue_by_country", stop)
    with pytest.raises(InterruptedError):
        incremental.update_reports(spark, sales, folder=folder)
    assert incremental.stored_report(spark, folder, "country_month_metrics").agg({"order_count": "sum"}).first()[0] == 24
    monkeypatch.undo()
    found = {r.month.month: r.status for r in incremental.update_reports(spark, sales, folder=folder).collect()}
    assert found == {1: "replaced", 2: "kept", 3: "kept", 4: "kept"}
    equals_full_refresh(spark, sales, folder)


def test_segments_equal_exhaustive_search():
    draw = random.Random(8)
    for n in (1, 2, 5, 6, 7, 9, 11, 13):
        for _ in range(6):
            values = [float(draw.choice([10, 11, 12]) + draw.choice([0, 0, 30]) * (i > n // 2)) for i in range(n)]
            noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (2 * max(1, n - 1))

            def cost(ends):
                parts = [values[a:b] for a, b in zip([0, *ends], ends)]
                return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * math.log(n) * noise * (len(ends) - 1)

            options = [[*cuts, n] for k in range(n // 3 + 1) for cuts in itertools.combinations(range(3, n - 2), k)
                       if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts, n]))] or [[n]]
            least = min(map(cost, options))
            found = levels.segment_ends(values)
            assert found == next(o for o in options if cost(o) <= least + 1e-7), values
            assert levels.segment_ends([v * 0.25 for v in values]) == found


def test_planted_shift_is_found(spark, scratch):
    rows = [order(i, 1, month_start(1995 + i // 12, 1 + i % 12), (100.0 if i < 17 else 180.0) + i % 3) for i in range(30)]
    sales = write_tables(spark, scratch, geo_nations=[nation(1, "PERU")], buyers=[buyer(1, 1)], sales_orders=rows)
    found = levels.revenue_changepoints(spark, sales).orderBy("segment").collect()
    assert [(r.segment, r.month_count, r.first_month) for r in found] == [(1, 17, dt.date(1995, 1, 1)), (2, 13, dt.date(1996, 6, 1))]
    assert found[0].level_change_pct is None and found[1].level_change_pct == pytest.approx(79.2, abs=0.5)
    assert levels.revenue_changepoints(spark, write_tables(spark, f"{scratch}/none")).count() == 0


def test_period_buyers_within_five_percent(spark, scratch):
    draw = random.Random(3)
    rows = [order(i, draw.randint(1, 6000), month_start(1995 + i % 24 // 12, 1 + i % 12), 1.0) for i in range(20_000)]
    sales = write_tables(spark, scratch, geo_nations=[nation(1, "PERU"), nation(2, "IRAN")], sales_orders=rows + rows[:50],
                         buyers=[buyer(i, 1 if i % 10 else 2) for i in range(1, 6001)])
    found = {(r.country_key, r.first_month, r.last_month): r.unique_customers for r in reach.period_buyers(spark, sales, out_dir=f"{scratch}/out").collect()}
    assert len(found) == 2 * 24 * 25 // 2
    for (country, first, last), estimate in found.items():
        exact = len({r["o_custkey"] for r in rows if first <= r["o_orderdate"].date().replace(day=1) <= last
                     and (r["o_custkey"] % 10 == 0) == (country == 2)})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_backlog_of_single_orders(spark, scratch):
    def received(key, day):
        return line(key, day or 1, l_receiptdate=dt.datetime(1996, 1, day) if day else None)

    jan = [dt.datetime(1996, 1, d, 15) for d in range(1, 10)]
    sales = write_tables(spark, scratch, sales_orders=[order(1, 1, jan[0], 10.0), order(2, 1, jan[2], 0.5), order(2, 1, jan[2], 0.5),
                                                       order(3, 1, jan[3], None), order(4, 1, jan[3], 3.0), order(5, None, jan[4], 1.0)],
                         order_lines=[received(1, 4), received(1, 5), received(1, 5), received(3, 2), received(4, 6), received(4, None)])
    found = operations.open_orders_daily(spark, sales, "1996-01-03", "1996-01-07").orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 0, 2, 10.5), (2, 1, 3, 13.5), (1, 1, 3, 4.5), (0, 0, 3, 4.5)]


def test_price_looks_back_over_ties_and_months(spark, scratch):
    rows = [order(1, 1, dt.datetime(1996, 1, 5), 1.0), order(2, 1, dt.datetime(1996, 3, 5), 1.0), order(3, 1, dt.datetime(1996, 3, 5), 1.0),
            order(4, 1, dt.datetime(1996, 3, 6), 1.0)]
    sales = write_tables(spark, scratch, sales_orders=[*rows, rows[0]], order_lines=[
        line(1, 1, price=10.0), line(1, 1, price=10.0), line(1, 2, price=None), line(2, 1, price=12.0), line(3, 1, price=15.0), line(3, 2, price=0.0),
        line(4, 1, price=30.0), line(4, 2, part=2), line(4, 3, part=None), line(9, 1)])
    found = {(r.order_id, r.line_number): (r.previous_order_id, r.previous_unit_price, r.price_change_pct)
             for r in prices.price_since_last_sale(spark, sales).collect()}
    assert found == {(1, 1): (None, None, None), (1, 2): (None, None, None), (2, 1): (1, 10.0, 20.0), (3, 1): (1, 10.0, 50.0),
                     (3, 2): (1, 10.0, -100.0), (4, 1): (3, 0.0, None), (4, 2): (None, None, None)}
