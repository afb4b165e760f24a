"""Column expressions: text, number labels, dates and guarded ratios."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.functions import (
    currency_label, fixed_decimals, grouped_number, last_token, month_bucket, pct_change, period_label,
    safe_ratio, scaled_magnitude,
)


def test_last_token(spark):
    values = ["SMALL PLATED TIN ", "HEAVY\tFORGED OAK", "GLASS", "", "   ", None, "POLISHED BRASS",
              "lower case steel", "DOUBLE  SPACE"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.w for r in df.select(last_token("t").alias("w")).collect()]
    assert got == ["TIN", "OAK", "GLASS", None, None, None, "BRASS", "steel", "SPACE"]


def test_fixed_decimals_round_half_even_on_binary_value(spark):
    values = [0.25, 0.35, 2.45, -0.04, 9900.0, math.inf, -math.inf, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(fixed_decimals("x", 1).alias("s")).collect()]
    assert got == [f"{v:.1f}" if v is not None else None for v in values]


def test_grouped_number(spark):
    df = spark.createDataFrame([(1234567.5,), (999.4,), (-2000000.0,), (0.0,)], "x double")
    got = [r.s for r in df.select(grouped_number("x", 0).alias("s")).collect()]
    assert got == ["1,234,568", "999", "-2,000,000", "0"]


def test_currency_label(spark):
    values = [1e9, 999999999.0, 1e6, 1234.5, -2e6, 2.5e12]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(currency_label("x").alias("s")).collect()]
    assert got == ["$1.00B", "$1000.0M", "$1.0M", "$1,234", "$-2,000,000", "$2500.00B"]


def test_pct_change_and_ratios(spark):
    df = spark.createDataFrame([(150.0, 100.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0)],
                               "x double, p double")
    rows = df.select(pct_change("x", "p").alias("c"), safe_ratio("x", "p", 100.0).alias("r")).collect()
    assert rows[0].c == 50.0 and rows[0].r == 150.0
    assert rows[1].c == math.inf and rows[1].r is None
    assert rows[2].c == -math.inf
    assert rows[3].c is None and rows[4].c is None


def test_scaled_magnitude_keeps_null_and_clips(spark):
    df = spark.createDataFrame([(None,), (-7.0,), (1.0,), (math.inf,)], "z double")
    got = [r.c for r in df.select(scaled_magnitude("z", 20.0).alias("c")).collect()]
    assert got == [None, 100.0, 20.0, 100.0]


def test_dates(spark):
    df = spark.createDataFrame([("1998-07-31 23:59:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    r = df.select(month_bucket("t").alias("m")).select(
        "m", period_label("m").alias("long"), period_label("m", short=True).alias("short")).collect()[0]
    assert str(r.m) == "1998-07-01" and r.long == "July 1998" and r.short == "Jul 1998"


def test_trend_windows_on_a_published_series(spark):
    """Moving average and growth of five monthly revenues, against values printed to 5-6 decimals."""
    import datetime as dt

    import pytest

    from ledgerlens.operators.windows import growth_pct, moving_average, previous_value
    revenue = [2946587345.85, 2689142056.26, 2910048327.04, 2853296779.70, 2898401832.47]
    df = spark.createDataFrame([(dt.date(1995, m + 1, 1), r) for m, r in enumerate(revenue)],
                               "month date, revenue double")
    rows = df.select("month", moving_average("revenue", "month").alias("ma3"),
                     previous_value("revenue", "month").alias("prev"), "revenue") \
        .withColumn("growth", growth_pct("revenue", "prev")).orderBy("month").collect()
    assert [r.ma3 for r in rows] == pytest.approx(
        [2946587345.85, 2817864701.055, 2848592576.38333, 2817495721.0, 2887248979.73666], abs=1e-5)
    assert rows[0].growth is None
    assert [r.growth for r in rows[1:]] == pytest.approx([-8.737066, 8.214749, -1.950193, 1.580805], abs=1e-6)
