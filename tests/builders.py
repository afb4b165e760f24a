"""Write small base tables for tests: every row below is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlens.sources.tables import TABLE_SCHEMAS


def write_table(spark: SparkSession, folder: str, name: str, rows: list[dict]) -> None:
    """Write ``rows`` (dicts; missing columns are NULL) as ``folder/name.parquet``."""
    schema = TABLE_SCHEMAS[name]
    records = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(records, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def write_tables(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write the six base tables (empty where not given) and return ``folder``."""
    defaults = {
        "geo_regions": [{"r_regionkey": 0, "r_name": "EUROPE", "r_comment": "x"}],
        "geo_nations": [],
        "buyers": [],
        "catalog_parts": [],
        "sales_orders": [],
        "order_lines": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        write_table(spark, folder, name, rows)
    return folder


def month_start(year: int, month: int, day: int = 1, hour: int = 12) -> dt.datetime:
    return dt.datetime(year, month, day, hour, 0)


def months(first=(1995, 1), count: int = 43):
    """``count`` consecutive (year, month) pairs starting at ``first``."""
    y, m = first
    out = []
    for _ in range(count):
        out.append((y, m))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def order(key: int, cust: int | None, when: dt.datetime, price: float | None, status: str | None = "O",
          priority: str | None = "3-MEDIUM") -> dict:
    return {"o_orderkey": key, "o_custkey": cust, "o_orderdate": when, "o_totalprice": price,
            "o_orderstatus": status, "o_orderpriority": priority}


def nation(key: int, name: str, region: int = 0) -> dict:
    return {"n_nationkey": key, "n_name": name, "n_regionkey": region, "n_comment": "x"}


def buyer(key: int, nation_key: int | None, segment: str | None = "BUILDING", name: str | None = None) -> dict:
    return {"c_custkey": key, "c_nationkey": nation_key, "c_mktsegment": segment,
            "c_name": name or f"Buyer#{key}", "c_acctbal": 0.0}
