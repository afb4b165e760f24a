"""Keep monthly order totals and the nation-month panel current as order files arrive.

Orders can arrive months late and copies of an order can arrive again later,
so no event-time watermark may drop anything. Each order is turned into two
de-duplication events: one keyed by the order (its money and status count
once) and one keyed by (month, buyer) (the buyer counts once per month).
A streaming aggregate keeps the seen events in the checkpointed state store,
so every micro-batch handles only its own rows and restarts neither lose nor
double-count anything.

Each micro-batch writes additive partial sums into its own ``epoch=N``
folder, replacing that folder if the batch is replayed after a failure; the
result is the sum of all partials. Distinct counts stay exact because a
(month, buyer) event passes the de-duplication only the first time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_bucket
from ledgerlens.functions.numbers import money_sum, safe_ratio
from ledgerlens.operators.joins import buyer_geography
from ledgerlens.operators.relational import date_range_filter
from ledgerlens.plans.trend import trend_sql
from ledgerlens.session import job_dir, range_tag
from ledgerlens.settings import DEFAULT_END, DEFAULT_START
from ledgerlens.sources.files import path_missing
from ledgerlens.sources.tables import TABLE_SCHEMAS, Tables, table_path


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from Parquet files at ``source`` (a folder or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isFile():
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def order_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of order rows from Parquet files at ``source``."""
    return file_stream(spark, source, TABLE_SCHEMAS["sales_orders"], max_files_per_trigger)


def unseen_rows(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The distinct rows of a stream that no earlier micro-batch has seen.

    Rows are grouped by all they hold, so copies collapse before the shuffle
    however many there are. The state keeps when each row was first and last
    seen; every row of a micro-batch, also of a repeated one, has the same time.
    """
    seen = rows.withColumn("seen", F.current_timestamp()).groupBy(*columns).agg(
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    now = F.current_timestamp()
    return seen.where((F.col("first_seen") == now) & (F.col("last_seen") == now)).drop("first_seen", "last_seen")


def dedup_events(orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders in range as ``order`` and ``buyer`` events that no earlier micro-batch has seen."""
    ranged = date_range_filter(orders, "o_orderdate", start, end).withColumn("month", month_bucket("o_orderdate"))
    is_order = F.col("kind") == "order"
    events = ranged.withColumn("kind", F.explode(F.array(F.lit("order"), F.lit("buyer")))).where(
        is_order | F.col("o_custkey").isNotNull())
    key = ["kind", "month", "o_custkey", *[F.when(is_order, F.col(c)).alias(c)
                                           for c in ("o_orderkey", "o_totalprice", "o_orderstatus")]]
    return unseen_rows(events.select(*key), ("kind", "month", "o_custkey", "o_orderkey", "o_totalprice", "o_orderstatus"))


def _partial_sums(batch: DataFrame, keys: list) -> DataFrame:
    is_order = F.col("kind") == "order"
    return batch.groupBy(*keys).agg(
        money_sum(F.when(is_order, F.col("o_totalprice"))).cast(_REVENUE).alias("revenue"),
        F.count_if(is_order).alias("order_count"),
        F.count_if(is_order & F.col("o_totalprice").isNotNull()).alias("n_priced"),
        F.count_if(is_order & (F.col("o_orderstatus") == "F")).alias("fulfilled_orders"),
        F.count_if(is_order & (F.col("o_orderstatus") == "O")).alias("open_orders"),
        F.count_if(F.col("kind") == "buyer").alias("unique_customers"),
    )


def _run(events: DataFrame, partials: str, checkpoint: str, to_partials) -> None:
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        to_partials(batch).write.mode("overwrite").parquet(f"{partials}/epoch={epoch_id}")

    query = (events.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _read_partials(spark: SparkSession, partials: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(partials)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


# Monthly totals the stream converges to, in DuckDB's dialect.
REVENUE_TREND_STREAM_SQL = trend_sql("month, revenue, order_count, unique_customers")

# Version of the state layout (checkpoint and partial sums). A new version
# starts from fresh folders instead of reading state written in another shape.
STATE_VERSION = "v3"

# Partial revenue sums are stored in the widest money type, so re-summing
# them across batches never changes their type.
_REVENUE = "decimal(38,2)"
_SUMMED = ("revenue", "order_count", "n_priced", "fulfilled_orders", "open_orders", "unique_customers")
_PARTIAL_SUMS = ("revenue decimal(38,2), order_count bigint, n_priced bigint, fulfilled_orders bigint, "
                 "open_orders bigint, unique_customers bigint")


def revenue_trend_stream(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                         source: str | None = None, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all order files that have arrived and return the current monthly totals.

    ``source`` defaults to the order table under ``location``; ``state_dir``
    holds the checkpoint and the partial sums and defaults to a folder in the
    shared directory.
    """
    state = state_dir or f"{job_dir(spark, 'streams', location)}/revenue_trend_{STATE_VERSION}_{range_tag(start, end)}"
    source = source or table_path(location, "sales_orders")
    events = dedup_events(order_file_stream(spark, source, max_files_per_trigger), start, end)
    _run(events, f"{state}/partials", f"{state}/checkpoint", lambda b: _partial_sums(b, ["month"]))
    partials = _read_partials(spark, f"{state}/partials", "month date, " + _PARTIAL_SUMS)
    return partials.groupBy("month").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("order_count").alias("order_count"),
        F.sum("unique_customers").alias("unique_customers"),
    )


def country_metrics_stream(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                           source: str | None = None, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all order files that have arrived and return the current nation-month panel.

    Buyers, nations and regions are stored tables joined to each micro-batch;
    the de-duplication runs before that join on order and (month, buyer)
    keys, which the buyer's nation cannot change.
    """
    t = Tables(spark, location)
    state = state_dir or f"{job_dir(spark, 'streams', location)}/country_metrics_{STATE_VERSION}_{range_tag(start, end)}"
    source = source or table_path(location, "sales_orders")
    events = dedup_events(order_file_stream(spark, source, max_files_per_trigger), start, end)
    keys = ["month", F.col("n_nationkey").alias("country_key"), F.col("n_name").alias("country"),
            F.col("r_name").alias("region")]

    def to_partials(batch: DataFrame) -> DataFrame:
        # Sum each buyer's events per month first, so the join to the buyer
        # table sees one row per buyer and month however many orders it has.
        per_buyer = _partial_sums(batch.where(F.col("o_custkey").isNotNull()), ["month", "o_custkey"])
        geo = buyer_geography(t.buyers, t.nations, t.regions)
        joined = per_buyer.join(geo, F.col("o_custkey") == F.col("c_custkey"))
        return joined.groupBy(*keys).agg(*[F.sum(c).cast(_REVENUE if c == "revenue" else "bigint").alias(c)
                                           for c in _SUMMED])

    _run(events, f"{state}/partials", f"{state}/checkpoint", to_partials)
    schema = "month date, country_key int, country string, region string, " + _PARTIAL_SUMS
    partials = _read_partials(spark, f"{state}/partials", schema)
    panel = partials.groupBy("month", "country", "country_key", "region").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("unique_customers").alias("unique_customers"),
        F.sum("revenue").alias("revenue_exact"),
        F.sum("n_priced").alias("n_priced"),
        F.sum("fulfilled_orders").alias("fulfilled_orders"),
        F.sum("open_orders").alias("open_orders"),
    )
    return panel.select(
        "month", "country", "country_key", "region", "order_count", "unique_customers",
        F.col("revenue_exact").cast("double").alias("total_revenue"),
        safe_ratio(F.col("revenue_exact"), "n_priced").alias("avg_order_value"),
        "fulfilled_orders", "open_orders",
        safe_ratio("order_count", "unique_customers").alias("orders_per_customer"),
    )
