"""Saved reports: Parquet copies, headed CSV exports and their typed reload."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself, on whatever file system it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def save_report(df: DataFrame, path: str) -> None:
    """Write a report as Parquet, replacing any earlier copy at ``path`` once the new one is computed.

    The report is computed into a new folder beside ``path`` and copied from
    there, so a failing computation leaves the earlier copy as it was. If the
    copying itself fails, the complete new report stays in that folder.
    """
    fresh = f"{path}.new-{uuid.uuid4().hex}"
    df.write.parquet(fresh)
    df.sparkSession.read.schema(df.schema).parquet(fresh).write.mode("overwrite").parquet(path)
    remove_folder(df.sparkSession, fresh)


def load_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved Parquet report with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def csv_sink(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a headed CSV report (no index column), replacing any earlier copy.

    Several part files are written in parallel; gzip files cannot be split on
    read, so a compressed report stays in as many parts as it was written.
    Leading and trailing spaces of values are kept (Spark trims them by
    default), since names such as ``'PERU '`` differ from ``'PERU'``.
    """
    writer = (df.write.mode("overwrite").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV report with a declared schema.

    Empty fields read as NULL. Dates must be ISO ``yyyy-MM-dd``: a malformed
    value fails the read instead of turning into NULL.
    """
    return (
        spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd").option("enforceSchema", False)
        .csv(path)
    )


def path_missing(error: AnalysisException) -> bool:
    """Whether an analysis error says the input path does not exist."""
    return (error.getCondition() or "") == "PATH_NOT_FOUND"


def csv_scan_fallback(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read the first of ``paths`` that exists, e.g. a gzip export before the plain one.

    Only a missing path moves on to the next candidate; any other error, such
    as a malformed value, is raised.
    """
    last: AnalysisException | None = None
    for path in paths:
        try:
            return csv_scan(spark, path, schema)
        except AnalysisException as error:
            if not path_missing(error):
                raise
            last = error
    raise last if last else ValueError("no paths given")
