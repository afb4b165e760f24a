"""Pieces that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    while base.lower() in {c.lower() for c in df.columns}:
        base += "_"
    return base


def work_dir(spark: SparkSession, job: str) -> str:
    """The path of a folder of its own for one run of ``job``, under the folder that all executors share."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Write a small result to the shared folder and reread it, so that Spark plans with its true size.

    Spark then broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold`` and joins
    it by a shuffle beyond.
    """
    path = work_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and read it from there.

    Later steps survive lost executors without recomputing ``df``. Spark removes
    the files once nothing refers to them when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_bucket(doc_id: str, modulus: int) -> Column:
    """The CRC-32 of the id written as text, modulo ``modulus``; tells training rows from held-out ones."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, label`` of about ``rows`` labelled documents outside the held-out fifth.

    The sample follows from a hash of the ids, so reruns agree. Its ids, whose number the
    parameter bounds, are broadcast to the documents; the texts are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & (id_bucket(doc_id, 5) != 0)) \
        .groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max(label).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(F.lit("training rows"), "labelled_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")
