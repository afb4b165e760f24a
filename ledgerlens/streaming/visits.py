"""Group each user's events into visits while they arrive, late ones included.

A visit is a run of events in which each comes at most a gap after the one before. Every micro-batch
turns its new events into pieces of visits and writes them to a folder of its own, which a repeated batch replaces.
Pieces that overlap, or lie at most a gap apart, belong to one visit; so a late event can join two earlier
visits, whatever the order of arrival, and no watermark drops any.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import job_dir
from ledgerlens.sources.files import path_missing
from ledgerlens.streaming.orders import file_stream, unseen_rows

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")
EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
PIECE_SCHEMA = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint, purchase_value double"

# Visits of all stored events, in DuckDB's dialect.
EVENT_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT *, COALESCE(ts - LAG(ts) OVER w > INTERVAL 30 MINUTE, true) AS new_visit FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, SUM(new_visit::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM starts)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS event_count,
       COALESCE(SUM(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM numbered GROUP BY user_id, visit
"""


def join_pieces(pieces: DataFrame, gap_minutes: int, *within: str) -> DataFrame:
    """Merge pieces of visits (``PIECE_SCHEMA``) that overlap or lie at most the gap apart, for each value of ``within``."""
    order = Window.partitionBy(*within).orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("visit_start") > reached + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"), F.lit(True))
    numbered = pieces.withColumn("apart", apart.cast("int")).withColumn("visit", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("event_count").alias("event_count"), F.sum("purchase_value").alias("purchase_value")).drop("visit")


def visit_pieces(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Pieces of visits from distinct events, one day of a user at a time, so that a very busy user is spread over many tasks."""
    bought = F.when(F.col("event_type") == "purchase", F.coalesce("value", F.lit(0.0))).otherwise(0.0)
    single = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", F.col("ts").cast("date").alias("day"), F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end"),
        F.lit(1).cast("bigint").alias("event_count"), bought.alias("purchase_value"))
    return join_pieces(single, gap_minutes, "user_id", "day").drop("day")


def visits(pieces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit, from pieces of any batches and days."""
    return join_pieces(pieces, gap_minutes, "user_id").select("user_id", "visit_start", "visit_end", "event_count", "purchase_value")


def stored_visits(spark: SparkSession, path: str, gap_minutes: int = 30) -> DataFrame:
    """The visits of a stored event table, read as a batch."""
    events = spark.read.schema(EVENT_SCHEMA).parquet(path)
    return visits(visit_pieces(events.select(*EVENT_COLUMNS).distinct(), gap_minutes), gap_minutes)


def event_visits(spark: SparkSession, location: str, gap_minutes: int = 30, source: str | None = None, state_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all event files that have arrived since the last call and return the visits so far.

    Events without a user or time are left out, and rows equal in every column count once, also when the copy comes in a
    later batch. ``source`` defaults to the event table under ``location``, ``state_dir`` to a folder in the shared directory;
    it holds the stream's checkpoint and the pieces.
    """
    state = state_dir or f"{job_dir(spark, 'streams', location)}/event_visits_{int(gap_minutes)}"
    stream = file_stream(spark, source or f"{location.rstrip('/')}/events.parquet", EVENT_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        visit_pieces(batch, gap_minutes).write.mode("overwrite").parquet(f"{state}/pieces/epoch={epoch_id}")

    (unseen_rows(stream, EVENT_COLUMNS).writeStream.outputMode("update").foreachBatch(write_batch)
     .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    try:
        pieces = spark.read.schema(PIECE_SCHEMA).parquet(f"{state}/pieces")
    except AnalysisException as error:
        if not path_missing(error):
            raise
        pieces = spark.createDataFrame([], PIECE_SCHEMA)
    return visits(pieces.drop("epoch"), gap_minutes)
