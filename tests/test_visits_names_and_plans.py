"""Visits as stream and batch, similar names, bundles, coherent forecasts and the refresh audit on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth

from ledgerlens.plans import audit, baskets, duplicates
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming import visits
from tests.builders import buyer, month_start, nation, order, write_tables
from tests.conftest import DATA_DIR, assert_same_rows


def event(number: int, minute: float, user: int | None = 1, kind: str = "view", value: float | None = 1.0) -> tuple:
    return number, dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=minute), user, kind, value, "{}"


def test_late_event_joins_two_visits_across_restarts(spark, scratch):
    def arrive(part: int, rows: list) -> list:
        spark.createDataFrame(rows, visits.EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/events/part={part}")
        found = visits.event_visits(spark, scratch, source=f"{scratch}/events", state_dir=f"{scratch}/state").orderBy("user_id", "visit_start")
        assert_same_rows(found.toPandas(), visits.stored_visits(spark, f"{scratch}/events").toPandas(), ["user_id", "visit_start"])
        return [(r.user_id, r.event_count, r.purchase_value) for r in found.collect()]

    first = [event(1, 0), event(2, 30, kind="purchase", value=5.0), event(3, 90), event(4, 90), event(5, 10, None), event(6, 0, 2, "purchase", None)]
    assert arrive(1, first) == [(1, 2, 5.0), (1, 2, 0.0), (2, 1, 0.0)]
    # A copy of an earlier event changes nothing; the late one lies exactly half an hour from both visits.
    assert arrive(2, [first[1], event(7, 60)]) == [(1, 5, 5.0), (2, 1, 0.0)]
    assert arrive(3, [event(8, 121), first[0]]) == [(1, 5, 5.0), (1, 1, 0.0), (2, 1, 0.0)]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_visits_match_duckdb(spark, scratch, where):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{DATA_DIR}/{where}/events.parquet')")
    found = visits.event_visits(spark, f"{DATA_DIR}/{where}", state_dir=f"{scratch}/state")
    assert_same_rows(found.toPandas(), con.execute(visits.EVENT_VISITS_SQL).df(), ["user_id", "visit_start"])


def test_names_compare_without_case_accents_and_space():
    assert duplicates.plain_name("  Nølé  SUPPLY\tCo ") == "nøle supply co"
    assert duplicates.plain_name("é") == "e" and duplicates.plain_name(" \t") is None is duplicates.plain_name(None)


def test_similar_buyers_by_comparing_all_pairs(spark, scratch):
    draw = random.Random(7)
    base = ["".join(draw.choices("abcde", k=draw.randint(1, 25))) + " trading co" for _ in range(60)]
    names = base + [n[:-1] + draw.choice("xyz") for n in base] + [n.upper() for n in base[:9]] + ["a", "A ", "ab", None, "", "same", "same"]
    sales = write_tables(spark, scratch, buyers=[{**buyer(i, 1), "c_name": n} for i, n in enumerate(names)])
    plain = [n for n in map(duplicates.plain_name, names) if n]
    pieces = {n: {n[i:i + 3] for i in range(max(1, len(n) - 2))} for n in plain}
    expected = set()
    for name, own in pieces.items():
        near = [(-len(own & p) / len(own | p), other) for other, p in pieces.items() if other != name and 5 * len(own & p) >= 4 * len(own | p)]
        if near or plain.count(name) > 1:
            expected.add((name, plain.count(name), len(near), min(near)[1] if near else None, -min(near)[0] if near else None))
    assert len(expected) > 40 and {tuple(r) for r in duplicates.similar_buyers(spark, sales, out_dir=f"{scratch}/out").collect()} == expected


def test_bundles_of_an_empty_feed(spark, scratch):
    assert baskets.product_bundles(spark, write_tables(spark, scratch)).count() == 0


def test_bundles_by_brute_force_without_trees_in_memory(spark, scratch, monkeypatch):
    monkeypatch.setattr(FPGrowth, "fit", lambda *_: pytest.fail("the prefix trees of a large feed don't fit into memory"))
    draw = random.Random(3)
    held = {o: sorted(draw.sample([2, 3, 10, 11, 25, 100, 101, 1000], draw.randint(0, 6))) for o in range(60)}
    lines = [{"l_orderkey": o, "l_partkey": p, "l_linenumber": i} for o, parts in held.items() for i, p in enumerate([*parts, *parts[:2], None])]
    sales = write_tables(spark, scratch, order_lines=lines, sales_orders=[order(o, 1, month_start(1996, 5), 1.0) for o in [*held, 0]],
                         catalog_parts=[{"p_partkey": p} for p in (2, 3, 10, 11, 25, 100, 101)])
    for least, size in ((3, 3), (7, 2), (1, 1)):
        sets = Counter(s for parts in held.values() for n in range(size, 7) for s in combinations([p for p in parts if p != 1000], n))
        expected = {(",".join(map(str, s)), len(s), n) for s, n in sets.items() if n >= least}
        found = baskets.product_bundles(spark, sales, min_orders=least, min_products=size).collect()
        assert len(found) == len(expected) > 10 and set(map(tuple, found)) == expected


def test_audit_does_not_multiply_copies(spark, scratch):
    stray = {"l_orderkey": 1, "l_linenumber": 1, "l_partkey": None, "l_extendedprice": 2.0}
    sales = write_tables(spark, scratch, sales_orders=[order(1, 1, month_start(1996, 1), 1.0)] * 3000, order_lines=[stray] * 3000)
    judged = audit.left_out_lines(Tables(spark, sales))
    assert judged.count() == 1
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [o_orderkey") == 1


