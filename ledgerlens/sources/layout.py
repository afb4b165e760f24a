"""A bucketed layout of the fact tables for repeated reporting runs.

Orders and order lines are joined on the order key and both are
de-duplicated by rows that share it. Writing both tables once into the same
number of buckets by order key lets every later run read them already
hash-partitioned: the de-duplications and the line-to-order join then need no
shuffle of either fact table, which at large scale is the dominant cost of
the product report and the monthly refresh.

The fact tables are written de-duplicated (copies of an order or a line are
identical rows, and every report counts them once), so no bucket can be
swollen by one repeatedly delivered order.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.sources.sql import create_schema
from ledgerlens.sources.tables import TABLE_NAMES, table_scan

BUCKET_KEYS = {"sales_orders": "o_orderkey", "order_lines": "l_orderkey"}


def write_bucketed_tables(spark: SparkSession, location: str, schema: str, folder: str,
                          buckets: int) -> None:
    """Copy the six base tables into catalog ``schema``, the fact tables bucketed by order key.

    Each fact table is de-duplicated (map-side first), then hash-partitioned
    into ``buckets`` partitions on its bucket key, so every bucket is written
    as one file. Dimension tables are copied as they are. Existing tables of
    the same names are replaced.
    """
    create_schema(spark, schema, f"{folder}/{schema}.db")
    for name in TABLE_NAMES:
        df = table_scan(spark, location, name)
        writer_df = df.distinct().repartition(buckets, BUCKET_KEYS[name]) if name in BUCKET_KEYS else df
        writer = writer_df.write.mode("overwrite").option("path", f"{folder}/{name}")
        if name in BUCKET_KEYS:
            writer = writer.bucketBy(buckets, BUCKET_KEYS[name]).sortBy(BUCKET_KEYS[name])
        writer.saveAsTable(f"`{schema}`.`{name}`")
