"""SQL entry points: parameterised queries, statements and catalog listings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import TABLE_NAMES, table_path, table_scan


def register_tables(spark: SparkSession, location: str, names: Iterable[str] = TABLE_NAMES) -> None:
    """Register the base tables under ``location`` as temporary views named after them."""
    for name in names:
        table_scan(spark, location, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a query, with named ``:markers`` bound to ``params`` as values, not spliced text."""
    return spark.sql(sql, args=dict(params)) if params else spark.sql(sql)


def sql_execute(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None) -> None:
    """Run a statement that returns no rows (DDL, ``INSERT``); it executes immediately."""
    sql_query(spark, sql, params)


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a schema (database) if missing, with its folder under ``location`` if given."""
    where = f" LOCATION '{location}'" if location else ""
    sql_execute(spark, f"CREATE DATABASE IF NOT EXISTS `{schema}`{where}")


def register_external_tables(spark: SparkSession, schema: str, location: str,
                             names: Iterable[str] = TABLE_NAMES) -> None:
    """Register the Parquet base tables under ``location`` as tables of ``schema``.

    The tables are external: dropping them leaves the data where it is.
    """
    for name in names:
        sql_execute(spark, f"CREATE TABLE IF NOT EXISTS `{schema}`.`{name}` USING parquet "
                           f"LOCATION '{table_path(location, name)}'")


def list_tables(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Names of the tables of ``schema`` (the current one by default), in lower case.

    Session-local temporary views, which every listing would otherwise
    include, are left out.
    """
    listing = spark.sql(f"SHOW TABLES IN `{schema}`") if schema else spark.sql("SHOW TABLES")
    return listing.where(~F.col("isTemporary")).select(F.lower("tableName").alias("table_name"))
