"""Notices of orders without lines: once per order, withdrawn by late lines, whatever the order of arrival. All rows are made up."""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.tables import TABLE_SCHEMAS
from ledgerlens.streaming import notices
from tests.builders import order
from tests.conftest import assert_same_rows, duck


def test_notices_match_duckdb(spark, scratch, sf01, odd):
    for location in (sf01, odd):
        found = notices.orders_without_lines(spark, location, state_dir=f"{scratch}/{location[-3:]}")
        assert_same_rows(found.toPandas(), duck(notices.ORDERS_WITHOUT_LINES_SQL, location), ["order_id"])


def test_one_notice_per_order_and_withdrawal(spark, scratch):
    def arrive(part: int, orders: list[dict], lines: list[tuple[int, dt.datetime]]) -> list[int]:
        for name, rows in (("sales_orders", orders), ("order_lines", [{"l_orderkey": k, "l_linenumber": 1, "l_shipdate": day} for k, day in lines])):
            schema = TABLE_SCHEMAS[name]
            spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).write.parquet(f"{scratch}/{name}/part={part}")
        found = notices.orders_without_lines(spark, scratch, orders=f"{scratch}/sales_orders", lines=f"{scratch}/order_lines", state_dir=f"{scratch}/state")
        return sorted(r.order_id for r in found.collect())

    def log() -> list[tuple[int, int]]:
        return sorted((r.order_id, r.change) for r in notices.notice_log(spark, f"{scratch}/state").collect())

    jan, may = dt.datetime(1996, 1, 1, 9), dt.datetime(1996, 5, 1)
    first = [order(1, 7, jan, 1.0), order(2, None, jan, 1.0), order(3, 7, jan, 1.0)]
    assert arrive(1, first, [(3, jan), (9, jan), (2, may)]) == [] == log()
    assert arrive(2, [order(4, 7, jan + dt.timedelta(days=90), 1.0)], []) == [1, 2]
    assert log() == [(1, 1), (2, 1)]
    # Copies, a rerun without new rows, and a line in time for order 2 that comes late.
    assert arrive(3, first, [(2, may), (3, jan)]) == [1, 2] and log() == [(1, 1), (2, 1)]
    assert arrive(4, [], [(2, jan + dt.timedelta(days=90))]) == [1]
    assert log() == [(1, 1), (2, -1), (2, 1)]
    assert arrive(5, [order(9, 7, jan, 1.0)], []) == [1]
