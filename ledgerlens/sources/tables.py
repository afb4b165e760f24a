"""Base tables of the order-to-cash feed, read with declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "geo_regions": T.StructType([
        T.StructField("r_regionkey", T.IntegerType()),
        T.StructField("r_name", T.StringType()),
        T.StructField("r_comment", T.StringType()),
    ]),
    "geo_nations": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
        T.StructField("n_comment", T.StringType()),
    ]),
    "buyers": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_address", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_phone", T.StringType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
        T.StructField("c_comment", T.StringType()),
    ]),
    "catalog_parts": T.StructType([
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_mfgr", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_container", T.StringType()),
        T.StructField("p_retailprice", T.DoubleType()),
        T.StructField("p_comment", T.StringType()),
    ]),
    "sales_orders": T.StructType([
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
        T.StructField("o_clerk", T.StringType()),
        T.StructField("o_shippriority", T.IntegerType()),
        T.StructField("o_comment", T.StringType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
        T.StructField("l_commitdate", T.TimestampNTZType()),
        T.StructField("l_receiptdate", T.TimestampNTZType()),
        T.StructField("l_shipmode", T.StringType()),
        T.StructField("l_comment", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``name.parquet`` if present, else ``name``.

    On a remote store (a URI location) ``name.parquet`` is assumed; the scan
    falls back to ``name`` if it is missing.
    """
    candidate = f"{location.rstrip('/')}/{name}.parquet"
    if "://" in location or os.path.exists(candidate):
        return candidate
    return f"{location.rstrip('/')}/{name}"


def table_scan(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read base table ``name`` stored as Parquet under ``location``.

    The declared schema is applied, so no file footers are sampled to infer
    one and a file with a drifted schema fails instead of silently changing
    types. Rows are returned as stored: copies, NULLs and padding are kept.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    path = table_path(location, name)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "://" not in location or (error.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        return reader.parquet(f"{location.rstrip('/')}/{name}")


class Tables:
    """The six base tables, each read on first use.

    By default they are the Parquet files under ``location``. With
    ``catalog`` set to a schema written by
    :func:`ledgerlens.sources.layout.write_bucketed_tables`, they are that
    schema's tables instead, and ``prepartitioned`` tells the plans that the
    fact tables arrive de-duplicated and hash-partitioned by order key.
    """

    def __init__(self, spark: SparkSession, location: str, catalog: str | None = None):
        self.spark = spark
        self.location = location
        self.catalog = catalog
        self.prepartitioned = catalog is not None
        self.staged_orders: dict[tuple[str, str], DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if self.catalog:
            return self.spark.table(f"`{self.catalog}`.`{name}`").select(*TABLE_SCHEMAS[name].fieldNames())
        return table_scan(self.spark, self.location, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("sales_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def parts(self) -> DataFrame:
        return self.table("catalog_parts")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.table("buyers")

    @cached_property
    def nations(self) -> DataFrame:
        return self.table("geo_nations")

    @cached_property
    def regions(self) -> DataFrame:
        return self.table("geo_regions")
