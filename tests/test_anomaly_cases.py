"""Hand-computed cases of the anomaly detectors, scoring, reasons and alerts."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.anomaly import severity_band, with_baselines, with_iqr_outliers, with_mom_changes
from ledgerlens.plans import geography, trend
from ledgerlens.streaming import orders as streams
from tests.builders import buyer, month_start, months, nation, order, write_tables


@pytest.fixture(scope="module")
def severe_case(spark, tmp_path_factory):
    """One nation with one order of 100 a month, then ten buyers ordering 1,000 each in July 1998."""
    folder = str(tmp_path_factory.mktemp("severe"))
    rows, key = [], 1
    for y, m in months((1995, 1), 42):
        rows.append(order(key, 1, month_start(y, m), 100.0))
        key += 1
    for c in range(10):
        rows.append(order(key, 100 + c, month_start(1998, 7, 5 + c), 1000.0))
        key += 1
    buyers = [buyer(1, 7)] + [buyer(100 + c, 7) for c in range(10)]
    return write_tables(spark, folder, geo_nations=[nation(7, "FRANCE")], buyers=buyers, sales_orders=rows)


def test_severe_case_scores(spark, severe_case, scratch):
    rows = geography.geographic_anomalies(spark, severe_case, out_dir=scratch).orderBy("month").collect()
    assert len(rows) == 43
    z_low, z_high = -1 / math.sqrt(43), 42 / math.sqrt(43)
    first, middle, last = rows[0], rows[20], rows[-1]
    for r in (first, middle):
        for c in ("revenue_zscore", "orders_zscore", "customers_zscore", "aov_zscore"):
            assert r[c] == pytest.approx(z_low, abs=1e-4)
        assert r.revenue_deviation_pct == pytest.approx(-17.3077, abs=1e-4)
        assert r.revenue_iqr_outlier == 0
        assert r.anomaly_types == "None"
        assert r.country_code == "FRA"
    assert first.anomaly_score is None and first.anomaly_severity is None
    assert first.revenue_mom_change is None
    assert middle.revenue_mom_change == pytest.approx(0.0)
    assert middle.anomaly_score == pytest.approx(3.1529, abs=1e-4)
    assert middle.anomaly_severity == "Normal"
    for c in ("revenue_zscore", "orders_zscore", "customers_zscore", "aov_zscore"):
        assert last[c] == pytest.approx(z_high, abs=1e-4)
    assert last.revenue_mom_change == pytest.approx(9900.0)
    assert last.revenue_deviation_pct == pytest.approx(726.9231, abs=1e-4)
    assert last.revenue_iqr_outlier == 1
    assert last.anomaly_score == pytest.approx(100.0)
    assert last.anomaly_severity == "Severe"
    assert last.anomaly_types == (
        "Revenue spike (Z=6.4), Order volume spike (Z=6.4), Customer count increase, AOV shift, "
        "Revenue MoM: 9900.0%, Rev-orders correlation breakdown")


def test_severity_edges(spark):
    df = spark.createDataFrame([(25.0,), (25.01,), (50.0,), (75.0,), (75.01,), (None,)], "s double")
    got = [r.band for r in df.select(severity_band(F.col("s")).alias("band")).collect()]
    assert got == ["Normal", "Minor", "Minor", "Moderate", "Severe", None]


def test_one_month_entity(spark, tmp_path_factory, scratch):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("one")), geo_nations=[nation(1, "PERU")],
                          buyers=[buyer(1, 1)], sales_orders=[order(1, 1, month_start(1996, 3), 50.0)])
    r = geography.geographic_anomalies(spark, folder, out_dir=scratch).collect()[0]
    assert r.stddev_revenue is None and r.stddev_orders is None
    assert (r.revenue_zscore, r.orders_zscore, r.customers_zscore, r.aov_zscore) == (0.0, 0.0, 0.0, 0.0)
    assert not any([r.revenue_anomaly, r.orders_anomaly, r.customers_anomaly, r.aov_anomaly,
                    r.revenue_spike, r.correlation_breakdown, r.fulfillment_anomaly])
    assert r.anomaly_score is None and r.anomaly_severity is None
    assert r.country_code == "PER"


def test_quartiles_and_fences(spark):
    panel = spark.createDataFrame(
        [(1, f"1995-0{i}-01", float(i), 1, 1, float(i), 1) for i in range(1, 5)],
        "country_key int, month string, total_revenue double, order_count bigint, unique_customers bigint, "
        "avg_order_value double, fulfilled_orders bigint").withColumn("month", F.col("month").cast("date"))
    r = with_iqr_outliers(with_baselines(panel)).collect()[0]
    assert r.avg_revenue == pytest.approx(2.5)
    assert r.stddev_revenue == pytest.approx(1.290994, abs=1e-6)
    assert (r.q1_revenue, r.q3_revenue) == (1.75, 3.25)
    assert (r.revenue_lower_fence, r.revenue_upper_fence) == (-0.5, 5.5)
    assert r.revenue_iqr_outlier == 0


def test_thresholds_are_strict(spark, tmp_path_factory, scratch):
    from ledgerlens.operators.anomaly import strictly_above
    df = spark.createDataFrame([(30.0, 20.0, 2.0, -2.0)], "chg double, dev double, z double, nz double")
    r = df.select(strictly_above(F.abs("chg"), 30.0).alias("a"), strictly_above(F.abs("dev"), 20.0).alias("b"),
                  strictly_above(F.abs("z"), 2.0).alias("c"),
                  strictly_above(F.abs("nz"), 2.0).alias("d")).collect()[0]
    assert not any(r)


def test_changes_skip_gaps_and_zero_previous(spark):
    panel = spark.createDataFrame(
        [(1, "1995-01-01", 100.0, 1), (1, "1995-03-01", 150.0, 2), (2, "1995-01-01", 0.0, 0),
         (2, "1995-02-01", 5.0, 3), (3, "1995-01-01", 0.0, 1), (3, "1995-02-01", 0.0, 1)],
        "country_key int, month string, total_revenue double, order_count bigint",
    ).withColumn("month", F.col("month").cast("date"))
    rows = {(r.country_key, str(r.month)): r for r in with_mom_changes(panel).collect()}
    assert rows[(1, "1995-03-01")].revenue_mom_change == pytest.approx(50.0)
    assert rows[(1, "1995-03-01")].orders_mom_change == pytest.approx(100.0)
    assert rows[(2, "1995-02-01")].revenue_mom_change == math.inf
    assert rows[(2, "1995-02-01")].revenue_spike
    assert rows[(3, "1995-02-01")].revenue_mom_change is None
    assert not rows[(3, "1995-02-01")].revenue_spike
    assert rows[(1, "1995-01-01")].revenue_mom_change is None


def test_infinite_change_saturates_component(spark, tmp_path_factory, scratch):
    """Revenue 0 then 5 gives an infinite change and a full month-over-month component."""
    folder = write_tables(
        spark, str(tmp_path_factory.mktemp("zero")), geo_nations=[nation(1, "CHINA")], buyers=[buyer(1, 1)],
        sales_orders=[order(1, 1, month_start(1996, 1), 0.0), order(2, 1, month_start(1996, 2), 5.0)])
    rows = geography.geographic_anomalies(spark, folder, out_dir=scratch).orderBy("month").collect()
    assert rows[1].revenue_mom_change == math.inf
    assert rows[1].revenue_spike
    assert rows[1].mom_component == pytest.approx(15.0)
    assert "Revenue MoM: inf%" in rows[1].anomaly_types


def test_mean_order_value_is_unweighted(spark, tmp_path_factory):
    folder = write_tables(
        spark, str(tmp_path_factory.mktemp("aov")), geo_nations=[nation(1, "EGYPT")], buyers=[buyer(1, 1)],
        sales_orders=[order(1, 1, month_start(1996, 1), 100.0)] + [
            order(k, 1, month_start(1996, 2, k), 200.0) for k in (2, 3, 4)])
    base = geography.country_baselines(spark, folder).collect()[0]
    assert base.avg_aov == pytest.approx(150.0)
    dev = {str(r.month): r for r in geography.expected_revenue_deviation(spark, folder).collect()}
    assert dev["1996-02-01"].expected_revenue == pytest.approx(450.0)
    assert dev["1996-02-01"].revenue_deviation_pct == pytest.approx(33.333333, abs=1e-5)


def test_rounding_is_no_anomaly(spark, scratch):
    """A constant order value and a constant rate of one in three stay at 0 and unflagged, whatever the number of orders."""
    rows, key = [], 1
    for i, (y, m) in enumerate(months((1995, 1), 12)):
        for n in range(3 * (i % 4 + 1)):
            rows.append(order(key, 1, month_start(y, m, 1 + n), 100.10, "F" if n % 3 == 0 else "O"))
            key += 1
    folder = write_tables(spark, f"{scratch}/tables", geo_nations=[nation(7, "FRANCE")], buyers=[buyer(1, 7)], sales_orders=rows)
    for r in geography.geographic_anomalies(spark, folder, out_dir=f"{scratch}/out").collect():
        assert r.aov_zscore == 0 and not r.aov_anomaly and not r.fulfillment_anomaly


def test_results_of_other_ranges_and_places_stay(spark, severe_case, scratch):
    one = write_tables(spark, f"{scratch}/one", geo_nations=[nation(7, "FRANCE")], buyers=[buyer(1, 7)],
                       sales_orders=[order(1, 1, month_start(1996, 1), 5.0)])
    early = trend.revenue_trend(spark, severe_case, end="1995-07-01 00:00:00")
    late = trend.revenue_trend(spark, severe_case, start="1998-01-01 00:00:00")
    assert (early.count(), late.count()) == (6, 7)
    loaded = geography.sql_table_load(spark, severe_case)
    assert (geography.sql_table_load(spark, one).count(), loaded.count()) == (1, 43)


def test_stream_reads_a_folder_given_as_uri(spark, severe_case, scratch):
    got = streams.revenue_trend_stream(spark, f"file://{severe_case}", state_dir=f"{scratch}/a")
    assert got.count() == 43
    half = streams.revenue_trend_stream(spark, severe_case, end="1995-07-01 00:00:00")
    assert (half.count(), streams.revenue_trend_stream(spark, severe_case).count()) == (6, 43)
