"""Views on top of the nation-month panel: how far alerts can be trusted, what drives them, and what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import MONEY_RESUM, safe_ratio
from ledgerlens.operators.aggregates import entity_period_panel, orders_by_buyer
from ledgerlens.operators.anomaly import score_panel
from ledgerlens.operators.joins import buyer_geography
from ledgerlens.plans.common import orders_for_reports
from ledgerlens.plans.geography import COUNTRY_MONTH_METRICS_SQL, compute_country_panel, scored_panel_sql
from ledgerlens.session import shared_dir
from ledgerlens.settings import DEFAULT_END, DEFAULT_SPEC, DEFAULT_START, ScoringSpec
from ledgerlens.sources.tables import Tables

BACKTEST_MONTHS = 6
FORECAST_MONTHS = 3
# A year of history evens out the seasons.
HISTORY_MONTHS = 12

# The buyers behind each anomaly, in DuckDB's dialect.
ANOMALY_DRIVERS_SQL = f"""
WITH panel AS ({scored_panel_sql("month, country_key, total_revenue, anomaly_severity")}),
flagged AS (
    SELECT * FROM (
        SELECT *, LAG(month) OVER w AS previous_month,
               CAST(COALESCE(total_revenue, 0) AS DECIMAL(28, 2))
               - CAST(COALESCE(LAG(total_revenue) OVER w, 0) AS DECIMAL(28, 2)) AS total_change
        FROM panel WINDOW w AS (PARTITION BY country_key ORDER BY month))
    WHERE anomaly_severity IN ('Minor', 'Moderate', 'Severe')
),
o AS (
    SELECT DISTINCT o_orderkey, o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS ordered,
           CAST(o_totalprice AS DECIMAL(18, 2)) AS price
    FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00'
),
moved AS (
    SELECT month, country_key, c_custkey AS customer_id, c_name AS customer_name, total_change,
           COALESCE(SUM(price) FILTER (ordered = month), 0) AS revenue,
           COALESCE(SUM(price) FILTER (ordered = previous_month), 0) AS previous_revenue
    FROM flagged JOIN buyers ON c_nationkey = country_key
         JOIN o ON o_custkey = c_custkey AND ordered IN (month, previous_month)
    GROUP BY ALL
),
ranked AS (
    SELECT *, revenue - previous_revenue AS change, CAST(ROW_NUMBER() OVER (
        PARTITION BY month, country_key ORDER BY abs(revenue - previous_revenue) DESC, customer_id) AS INTEGER)
        AS driver_rank
    FROM moved
)
SELECT month, country_key, driver_rank, customer_id, customer_name, revenue::DOUBLE AS revenue,
       previous_revenue::DOUBLE AS previous_revenue, change::DOUBLE AS revenue_change,
       CASE WHEN total_change <> 0 THEN 100 * change::DOUBLE / total_change::DOUBLE END AS change_share_pct
FROM ranked WHERE driver_rank <= 5
"""

# Forecast and actual revenue of each nation, in DuckDB's dialect.
REVENUE_FORECAST_SQL = f"""
WITH panel AS ({COUNTRY_MONTH_METRICS_SQL}),
bounds AS (SELECT MIN(month) AS first, MAX(month) AS latest FROM panel),
grid AS (
    SELECT country_key, CAST(latest + to_months(CAST(step AS INTEGER)) AS DATE) AS month, latest, first,
           CAST(latest + to_months(CASE WHEN step > 0 THEN 1 ELSE -5 END) AS DATE) AS cutoff
    FROM (SELECT DISTINCT country_key FROM panel), bounds, range(-5, 4) AS steps(step)
)
SELECT g.month, g.country_key,
       CASE WHEN g.month <= latest THEN COALESCE(SUM(total_revenue) FILTER (p.month = g.month), 0) END
           AS actual_revenue,
       greatest(0, COALESCE(SUM(total_revenue) FILTER (p.month < cutoff AND p.month >= cutoff - INTERVAL 12 MONTH), 0)
           / greatest(1, least(12, date_diff('month', first, cutoff)))) AS forecast_revenue
FROM grid g JOIN panel p USING (country_key) GROUP BY g.month, g.country_key, latest, first, cutoff
"""


def alert_backtest(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                   spec: ScoringSpec = DEFAULT_SPEC) -> DataFrame:
    """Each nation-month's score as it stood at the month's end beside today's score.

    Later months change a nation's baselines and so the scores of earlier
    months. ``confirmed`` alerts were severe then and still are, ``withdrawn``
    ones no longer are, and ``missed`` ones only became severe in hindsight.
    """
    panel = compute_country_panel(Tables(spark, location), start, end)
    then = score_panel(panel, spec, as_it_stood=True).select(
        *panel.columns, F.col("anomaly_score").alias("score_then"), F.col("anomaly_severity").alias("severity_then"))
    both = score_panel(then, spec)
    severe_then = F.coalesce(F.col("severity_then") == "Severe", F.lit(False))
    severe_now = F.coalesce(F.col("anomaly_severity") == "Severe", F.lit(False))
    return both.select(
        "month", "country_key", "country", "score_then", "severity_then",
        F.col("anomaly_score").alias("score_now"), F.col("anomaly_severity").alias("severity_now"),
        F.when(severe_then & severe_now, "confirmed").when(severe_then, "withdrawn").when(severe_now, "missed")
        .otherwise("quiet").alias("outcome"))


def anomaly_drivers(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                    spec: ScoringSpec = DEFAULT_SPEC, k: int = 5) -> DataFrame:
    """The ``k`` buyers that moved each anomalous nation-month's revenue most against its previous month.

    The buyers' monthly sums are stored once and serve both the scoring and
    the search for drivers. The flagged months are bounded by nations and
    months, so they are broadcast; a buyer's sums are only added up for months
    that are flagged or precede a flagged one.
    """
    shared_dir(spark)
    t = Tables(spark, location)
    geo = buyer_geography(t.buyers, t.nations, t.regions, extra=("c_name",))
    per_buyer = orders_by_buyer(orders_for_reports(t, start, end)).checkpoint()

    by_month = Window.partitionBy("country_key").orderBy("month")
    revenue = F.coalesce(F.col("total_revenue").cast(MONEY_RESUM), F.lit(0))
    flagged = (
        score_panel(entity_period_panel(per_buyer, geo), spec)
        .withColumns({"previous_month": F.lag("month").over(by_month),
                      "total_change": revenue - F.lag(revenue).over(by_month)})
        .where(F.col("anomaly_severity").isin("Minor", "Moderate", "Severe")))
    compared = flagged.select("month", "country_key", "total_change", F.inline(F.array(
        F.struct(F.col("month").alias("ordered"), F.lit(1).alias("sign")),
        F.struct(F.col("previous_month").alias("ordered"), F.lit(-1).alias("sign")))))

    buyers = per_buyer.select(F.col("month").alias("ordered"), "o_custkey", F.col("revenue").alias("amount")).join(
        geo, F.col("o_custkey") == F.col("c_custkey")).withColumnRenamed("n_nationkey", "country_key")
    amount = F.coalesce("amount", F.lit(0))
    moved = (
        buyers.join(F.broadcast(compared), ["country_key", "ordered"])
        .groupBy("month", "country_key", "total_change", F.col("c_custkey").alias("customer_id"),
                 F.col("c_name").alias("customer_name"))
        .agg(F.sum(F.when(F.col("sign") > 0, amount).otherwise(0)).alias("revenue"),
             F.sum(F.when(F.col("sign") < 0, amount).otherwise(0)).alias("previous_revenue"))
        .withColumn("revenue_change", F.col("revenue") - F.col("previous_revenue")))
    largest = Window.partitionBy("month", "country_key").orderBy(F.abs("revenue_change").desc(), "customer_id")
    ranked = moved.withColumn("driver_rank", F.row_number().over(largest)).where(F.col("driver_rank") <= k)
    return ranked.select(
        "month", "country_key", "driver_rank", "customer_id", "customer_name",
        *[F.col(c).cast("double").alias(c) for c in ("revenue", "previous_revenue", "revenue_change")],
        safe_ratio("revenue_change", "total_change", 100.0).alias("change_share_pct"))


def revenue_forecast(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each nation's expected revenue for the next three months, and for the last six as they were expected.

    The forecast is the nation's mean monthly revenue over the year before, or
    over the panel's length if that is shorter; months without revenue count as
    0. The last six months are forecast from the months before them only.
    """
    panel = compute_country_panel(Tables(spark, location), start, end).select("month", "country_key", "total_revenue")
    everything = Window.partitionBy()
    panel = panel.withColumns({"first": F.min("month").over(everything), "latest": F.max("month").over(everything)})
    revenue = F.col("total_revenue").cast(MONEY_RESUM)

    def mean_before(shift: int):
        """Mean monthly revenue of the year before the month ``shift`` months from the latest."""
        cutoff = F.add_months("latest", shift)
        known = (F.col("month") < cutoff) & (F.col("month") >= F.add_months(cutoff, -HISTORY_MONTHS))
        months = F.greatest(F.lit(1), F.least(F.lit(HISTORY_MONTHS), F.months_between(cutoff, "first").cast("int")))
        total = F.coalesce(F.sum(F.when(known, revenue)), F.lit(0)).cast("double")
        return F.greatest(total / F.max(months), F.lit(0.0))

    nations = panel.groupBy("country_key").agg(
        F.max("latest").alias("latest"),
        F.map_from_entries(F.collect_list(F.struct("month", "total_revenue"))).alias("by_month"),
        mean_before(1 - BACKTEST_MONTHS).alias("expected_then"),
        mean_before(1).alias("expected_now"))
    steps = F.sequence(F.lit(1 - BACKTEST_MONTHS), F.lit(FORECAST_MONTHS))
    rows = nations.withColumn("step", F.explode(steps)).withColumn("month", F.add_months("latest", F.col("step")))
    actual = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0.0))
    return rows.select(
        "month", "country_key", F.when(F.col("step") <= 0, actual).alias("actual_revenue"),
        F.when(F.col("step") <= 0, F.col("expected_then")).otherwise(F.col("expected_now")).alias("forecast_revenue"))
