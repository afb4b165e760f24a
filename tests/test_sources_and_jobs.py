"""Sources, sinks and jobs with side effects: CSV, SQL, catalog tables, refresh and streams."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from ledgerlens.plans import geography, refresh, schemas, trend
from ledgerlens.sources.files import csv_scan, csv_scan_fallback, save_report
from ledgerlens.sources.sql import list_tables
from ledgerlens.sources.tables import TABLE_NAMES, TABLE_SCHEMAS, Tables, table_path, table_scan
from ledgerlens.streaming import orders as streams
from tests.builders import buyer, month_start, nation, order, write_tables


def test_table_scan_keeps_every_row(spark, odd):
    df = table_scan(spark, odd, "sales_orders")
    assert df.count() == pq.ParquetFile(table_path(odd, "sales_orders")).metadata.num_rows
    assert dict(df.dtypes)["o_orderdate"] == "timestamp_ntz"


def test_date_filter_reaches_the_scan(spark, sf01):
    plan = trend.orders_in_range(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in plan


def test_csv_read_fails_on_malformed_month(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write("month,revenue,order_count,unique_customers,revenue_ma3,prev_month_revenue,mom_growth_pct\n")
        f.write("July 1998,1.0,1,1,1.0,,\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING"):
        csv_scan(spark, path, schemas.REVENUE_TREND).collect()


def test_csv_fallback_only_on_missing_path(spark, sf01, scratch):
    plain = f"{scratch}/plain"
    trend.compute_revenue_trend(Tables(spark, sf01)).write.option("header", True).csv(plain)
    got = csv_scan_fallback(spark, [f"{scratch}/missing_gz", plain], schemas.REVENUE_TREND)
    assert got.count() == 43
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part.csv", "w") as f:
        f.write("month,revenue,order_count,unique_customers,revenue_ma3,prev_month_revenue,mom_growth_pct\n")
        f.write("not-a-date,1.0,1,1,1.0,,\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING"):
        csv_scan_fallback(spark, [bad, plain], schemas.REVENUE_TREND).collect()
    with pytest.raises(AnalysisException):
        csv_scan_fallback(spark, [f"{scratch}/nope1", f"{scratch}/nope2"], schemas.REVENUE_TREND)


def test_list_tables_in_fresh_schema(spark, sf01):
    names = sorted(r.table_name for r in geography.list_base_tables(spark, sf01).collect())
    assert names == sorted(TABLE_NAMES)


def test_sql_table_load_overwrites(spark, sf01):
    first = geography.sql_table_load(spark, sf01, schema="ledgerlens_test").count()
    second = geography.sql_table_load(spark, sf01, schema="ledgerlens_test").count()
    assert first == second == geography.country_month_metrics(spark, sf01).count()
    assert "country_month_metrics" in {r.table_name for r in list_tables(spark, "ledgerlens_test").collect()}


def test_monthly_refresh_is_repeatable(spark, sf01, scratch):
    outbox = f"{scratch}/outbox"
    first = {r.report: r.row_count for r in
             refresh.monthly_refresh(spark, sf01, out_dir=scratch, outbox=outbox).collect()}
    second = {r.report: r.row_count for r in
              refresh.monthly_refresh(spark, sf01, out_dir=scratch, outbox=outbox).collect()}
    assert first == second
    assert first["revenue_trend"] == 43
    assert first["geographic_anomalies"] == geography.country_month_metrics(spark, sf01).count()
    assert not glob.glob(f"{scratch}/*staged*") and not glob.glob(f"{scratch}/*.new-*")
    stored = spark.read.parquet(outbox).groupBy("month").count().collect()
    assert all(r["count"] == 1 for r in stored)


def test_failed_save_keeps_the_earlier_report(spark, scratch):
    path = f"{scratch}/report"
    save_report(spark.range(3), path)
    with pytest.raises(PySparkException):
        save_report(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
                                          .alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    save_report(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2


def test_refresh_warns_of_nations_without_a_code(spark, scratch, caplog):
    tables = write_tables(spark, f"{scratch}/tables", geo_nations=[nation(1, "ATLANTIS"), nation(2, "FRANCE")],
                          buyers=[buyer(1, 1), buyer(2, 2)],
                          sales_orders=[order(1, 1, month_start(1996, 1), 10.0), order(2, 2, month_start(1996, 1), 20.0)])
    refresh.monthly_refresh(spark, tables, out_dir=f"{scratch}/out", outbox=f"{scratch}/outbox")
    assert "ATLANTIS" in caplog.text and "FRANCE" not in caplog.text
    assert [r.country for r in spark.read.parquet(f"{scratch}/out/unmapped_countries").collect()] == ["ATLANTIS"]


def test_stream_matches_batch_across_restarts(spark, sf01, scratch):
    """Feed the orders in several files, stopping between them; totals must equal the batch report."""
    source = f"{scratch}/feed"
    orders = table_scan(spark, sf01, "sales_orders").withColumn("part", F.monotonically_increasing_id() % 3)
    for part in range(3):
        (orders.where(F.col("part") == part).drop("part").coalesce(1).write.mode("overwrite")
         .parquet(f"{source}/batch{part}"))
    feed = f"{scratch}/incoming"
    os.makedirs(feed)
    state = f"{scratch}/state"
    batch = {r.month: r for r in trend.compute_revenue_trend(
        Tables(spark, sf01)).collect()}
    for part in range(3):
        for f in glob.glob(f"{source}/batch{part}/*.parquet"):
            os.link(f, f"{feed}/part{part}-{os.path.basename(f)}")
        got = streams.revenue_trend_stream(spark, sf01, source=feed, state_dir=state).collect()
    got = {r.month: r for r in got}
    assert set(got) == set(batch)
    for month, row in batch.items():
        assert got[month].order_count == row.order_count
        assert got[month].unique_customers == row.unique_customers
        assert got[month].revenue == pytest.approx(row.revenue, rel=1e-12)
    again = streams.revenue_trend_stream(spark, sf01, source=feed, state_dir=state).collect()
    assert {r.month: r.order_count for r in again} == {m: r.order_count for m, r in got.items()}


def test_panel_stream_matches_batch_across_restarts(spark, odd, scratch):
    """The nation panel kept by the stream equals the batch panel after each restart."""
    source = f"{scratch}/feed"
    orders = table_scan(spark, odd, "sales_orders").withColumn("part", F.monotonically_increasing_id() % 3)
    for part in range(3):
        (orders.where(F.col("part") == part).drop("part").coalesce(1).write.mode("overwrite")
         .parquet(f"{source}/batch{part}"))
    feed = f"{scratch}/incoming"
    os.makedirs(feed)
    state = f"{scratch}/state"
    for part in range(3):
        for f in glob.glob(f"{source}/batch{part}/*.parquet"):
            os.link(f, f"{feed}/part{part}-{os.path.basename(f)}")
        got = streams.country_metrics_stream(spark, odd, source=feed, state_dir=state).toPandas()
    want = geography.country_month_metrics(spark, odd).toPandas()
    keys = ["month", "country_key"]
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert list(got.columns) == list(want.columns)
    assert got[["month", "country_key", "order_count", "unique_customers", "fulfilled_orders",
                "open_orders"]].equals(want[["month", "country_key", "order_count", "unique_customers",
                                             "fulfilled_orders", "open_orders"]])
    assert ((got.total_revenue - want.total_revenue).abs().fillna(0) < 1e-6).all()
    assert ((got.avg_order_value - want.avg_order_value).abs().fillna(0) < 1e-6).all()


def test_sql_parameters_are_bound_values(spark, sf01):
    assert "1995-01-01" not in trend.REVENUE_TREND_PARAMETERIZED_SQL
    got = trend.parameterized_trend_sql(spark, sf01, start="1996-03-01 00:00:00", end="1997-02-01 00:00:00")
    want = trend.compute_revenue_trend(Tables(spark, sf01), "1996-03-01 00:00:00", "1997-02-01 00:00:00")
    got_rows = {r.month: r for r in got.collect()}
    want_rows = {r.month: r for r in want.collect()}
    assert set(got_rows) == set(want_rows) and len(got_rows) == 11
    for month, row in want_rows.items():
        assert got_rows[month].order_count == row.order_count
        assert got_rows[month].revenue == pytest.approx(row.revenue)
        if row.mom_growth_pct is None:
            assert got_rows[month].mom_growth_pct is None
        else:
            assert got_rows[month].mom_growth_pct == pytest.approx(row.mom_growth_pct)


def test_date_window_is_half_open_on_the_full_timestamp(spark, tmp_path_factory):
    import datetime as dt

    stamps = [dt.datetime(1994, 12, 31, 23, 59), dt.datetime(1995, 1, 1, 0, 0), dt.datetime(1998, 7, 31, 23, 59),
              dt.datetime(1998, 8, 1, 0, 0), dt.datetime(1998, 8, 2, 10, 0)]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("window")),
                          sales_orders=[order(i + 1, 1, ts, 1.0) for i, ts in enumerate(stamps)])
    kept = sorted(r.o_orderkey for r in trend.orders_in_range(spark, folder).collect())
    assert kept == [2, 3]
    later = sorted(r.o_orderkey for r in trend.orders_in_range(spark, folder, start="1998-08-01 00:00:00",
                                                               end=None).collect())
    assert later == [4, 5]


def test_jdbc_partitioned_read_needs_bounds(spark):
    from ledgerlens.sources.jdbc import jdbc_scan
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:unused://nowhere", "t", partition_column="id", num_partitions=4)


def test_fallback_prefers_the_gzip_copy(spark, sf01, scratch):
    from ledgerlens.plans import products
    df = products.report_csv_fallback_load(spark, sf01, out_dir=scratch)
    files = {r.f for r in df.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert glob.glob(f"{scratch}/product_revenue_csv/*.csv")


def test_stream_replays_a_stopped_batch_with_copies_once(spark, scratch):
    """Copies within a batch, in a later batch and in a batch that is run again count once."""
    feed, state = f"{scratch}/feed", f"{scratch}/state"
    january = month_start(1996, 1)
    schema = TABLE_SCHEMAS["sales_orders"]

    def deliver(*orders):
        rows = [tuple(o.get(f.name) for f in schema.fields) for o in orders]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(feed)

    def totals():
        row = streams.revenue_trend_stream(spark, scratch, source=feed, state_dir=state).first()
        return row.revenue, row.order_count, row.unique_customers

    first, second = order(1, 7, january, 10.0), order(2, 7, january, 5.0)
    deliver(*[first] * 50)
    assert totals() == (10.0, 1, 1)
    deliver(first, second, second)
    assert totals() == (15.0, 2, 1)
    # A job that stopped before it could record its last batch.
    for name in ("1", ".1.crc"):
        os.remove(f"{state}/checkpoint/commits/{name}")
    assert totals() == (15.0, 2, 1)
