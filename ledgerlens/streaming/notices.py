"""Notices of orders that got no line shipped in time, while orders and lines arrive as streams.

Both feeds form one stream of facts about order ids. Its state keeps, for each id, the order's date and buyer and the
earliest shipment of its lines; repeated, late or early rows can't change these wrongly, so nothing needs de-duplication
or a watermark. Each micro-batch writes the orders that it changed to a folder of its own, which a repeated
batch replaces.

A log lists when a notice was issued or withdrawn. Each run compares the orders that are overdue now with the log and
adds only the differences, so no order gets a second notice while the first one stands.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import job_dir
from ledgerlens.sources.files import path_missing
from ledgerlens.sources.tables import TABLE_SCHEMAS, table_path
from ledgerlens.streaming.orders import file_stream

FACTS = "order_id bigint, customer_id bigint, order_date date, first_ship_date date"
LOG = "order_id bigint, change int, logged_at timestamp"

# Orders without a line shipped within 90 days, in DuckDB's dialect.
ORDERS_WITHOUT_LINES_SQL = """
WITH shipped AS (SELECT l_orderkey, CAST(MIN(l_shipdate) AS DATE) AS first_ship_date FROM order_lines GROUP BY l_orderkey),
o AS (SELECT DISTINCT o_orderkey AS order_id, o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS order_date FROM sales_orders)
SELECT order_id, customer_id, order_date, order_date + 90 AS due_date, first_ship_date FROM o LEFT JOIN shipped ON l_orderkey = order_id
WHERE (first_ship_date IS NULL OR first_ship_date > order_date + 90) AND order_date + 90 <= (SELECT MAX(order_date) FROM o)
"""


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


def merged_facts(facts: DataFrame) -> DataFrame:
    """What is known of each order id, from facts in any order and number."""
    return facts.groupBy("order_id").agg(F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"),
                                         F.min("first_ship_date").alias("first_ship_date"))


def overdue_orders(facts: DataFrame, days: int = 90) -> DataFrame:
    """The orders without a line shipped within ``days``, once the feed has reached that day."""
    orders = facts.where(F.col("order_date").isNotNull()).withColumn("due_date", F.date_add("order_date", days))
    today = facts.agg(F.max("order_date").alias("today"))
    late = F.col("first_ship_date").isNull() | (F.col("first_ship_date") > F.col("due_date"))
    return orders.where(late).join(F.broadcast(today), F.col("due_date") <= F.col("today")).select(
        "order_id", "customer_id", "order_date", "due_date", "first_ship_date")


def log_changes(spark: SparkSession, overdue: DataFrame, path: str) -> None:
    """Add a line to the log for each order that became overdue (1) or no longer is (-1) since the last run."""
    open_notices = _stored(spark, path, LOG).groupBy("order_id").agg(F.sum("change").alias("open")).where("open > 0")
    changes = overdue.select("order_id", F.lit(1).alias("due")).join(open_notices, "order_id", "full") \
        .select("order_id", (F.coalesce("due", F.lit(0)) - F.coalesce("open", F.lit(0))).cast("int").alias("change")).where("change != 0")
    changes.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(path)


def notice_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """``order_id, change, logged_at``: every notice issued (1) and withdrawn (-1)."""
    return _stored(spark, f"{state_dir}/log", LOG)


def orders_without_lines(spark: SparkSession, location: str, days: int = 90, orders: str | None = None, lines: str | None = None,
                         state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all order and line files that have arrived since the last call and return the notices that stand.

    A notice is withdrawn when a line shipped in time arrives after all. ``orders`` and ``lines`` default to the tables under
    ``location``; ``state_dir`` holds the stream's checkpoint, the facts and the log. The state keeps every order id, since
    copies may arrive at any time.
    """
    state = state_dir or f"{job_dir(spark, 'streams', location)}/orders_without_lines_{int(days)}"
    placed = file_stream(spark, orders or table_path(location, "sales_orders"), TABLE_SCHEMAS["sales_orders"], max_files_per_trigger).select(
        F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer_id"), F.col("o_orderdate").cast("date").alias("order_date"),
        F.lit(None).cast("date").alias("first_ship_date"))
    shipped = file_stream(spark, lines or table_path(location, "order_lines"), TABLE_SCHEMAS["order_lines"], max_files_per_trigger).select(
        F.col("l_orderkey").alias("order_id"), F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("date").alias("order_date"),
        F.col("l_shipdate").cast("date").alias("first_ship_date"))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/facts/epoch={epoch_id}")

    (merged_facts(placed.union(shipped)).writeStream.outputMode("update").foreachBatch(write_batch)
     .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    overdue = overdue_orders(merged_facts(_stored(spark, f"{state}/facts", FACTS)), days)
    log_changes(spark, overdue, f"{state}/log")
    return overdue
