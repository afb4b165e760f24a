"""Buyer-nation reports: the nation-month panel, its anomaly scoring and the buyer rankings.

Orders are first rolled up per buyer (and month) with a partial aggregate and
only then joined to the buyer table, so a buyer with a huge share of orders
never concentrates raw rows in one task. Nations and regions are fixed-size
geography and are broadcast.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_bucket
from ledgerlens.functions.numbers import safe_ratio
from ledgerlens.operators.aggregates import (
    entity_period_panel, orders_by_buyer, shares_in_bounded_table,
)
from ledgerlens.operators.anomaly import (
    baselines, hover_text, score_panel,
)
from ledgerlens.operators.joins import (
    buyer_geography, dimension_join, lookup_codes, unmapped_keys,
)
from ledgerlens.operators.relational import date_range_filter, distinct_orders, period_index, top_n
from ledgerlens.operators.windows import cumulative_share, rank_by
from ledgerlens.plans import schemas
from ledgerlens.plans.common import orders_for_reports, report_dir, save_and_reload
from ledgerlens.sources.files import load_report
from ledgerlens.session import job_dir
from ledgerlens.settings import DEFAULT_END, DEFAULT_SPEC, DEFAULT_START, ISO3_CODES, ScoringSpec
from ledgerlens.sources.sql import create_schema, list_tables, register_external_tables, sql_execute
from ledgerlens.sources.tables import TABLE_NAMES, Tables

log = logging.getLogger(__name__)

# The nation-month panel over the default window, in DuckDB's dialect. Money
# is summed exactly, as decimals, like the DataFrame plan does.
COUNTRY_MONTH_METRICS_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice, o_orderdate, o_orderstatus FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00'
)
SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month, n.n_name AS country,
       n.n_nationkey AS country_key, r.r_name AS region,
       CAST(COUNT(DISTINCT o.o_orderkey) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT c.c_custkey) AS BIGINT) AS unique_customers,
       SUM(o.o_totalprice::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       SUM(o.o_totalprice::DECIMAL(18, 2))::DOUBLE / COUNT(o.o_totalprice) AS avg_order_value,
       CAST(SUM(CASE WHEN o.o_orderstatus = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS fulfilled_orders,
       CAST(SUM(CASE WHEN o.o_orderstatus = 'O' THEN 1 ELSE 0 END) AS BIGINT) AS open_orders,
       COUNT(DISTINCT o.o_orderkey) / COUNT(DISTINCT c.c_custkey) AS orders_per_customer
FROM o JOIN buyers c ON o.o_custkey = c.c_custkey
       JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
       JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2, 3, 4
"""

# Whole-history baselines per nation over the panel, in DuckDB's dialect.
COUNTRY_BASELINES_SQL = """
WITH p AS (""" + COUNTRY_MONTH_METRICS_SQL + """)
SELECT country_key, country, region,
       AVG(total_revenue) AS avg_revenue, STDDEV_SAMP(total_revenue) AS stddev_revenue,
       quantile_cont(total_revenue, 0.25) AS q1_revenue, quantile_cont(total_revenue, 0.75) AS q3_revenue,
       AVG(order_count) AS avg_orders, STDDEV_SAMP(order_count) AS stddev_orders,
       AVG(unique_customers) AS avg_customers, STDDEV_SAMP(unique_customers) AS stddev_customers,
       AVG(avg_order_value) AS avg_aov, STDDEV_SAMP(avg_order_value) AS stddev_aov,
       AVG(100.0 * fulfilled_orders / order_count) AS avg_fulfillment_rate,
       STDDEV_SAMP(100.0 * fulfilled_orders / order_count) AS stddev_fulfillment_rate
FROM p GROUP BY 1, 2, 3
"""

# Orders, buyers and revenue per nation for orders from 1995 on, in DuckDB's dialect.
GEOGRAPHIC_REVENUE_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00'
), g AS (
    SELECT r.r_name AS region, n.n_name AS nation,
           CAST(COUNT(DISTINCT o.o_orderkey) AS BIGINT) AS order_count,
           CAST(COUNT(DISTINCT c.c_custkey) AS BIGINT) AS customer_count,
           SUM(o.o_totalprice) AS total_revenue
    FROM o JOIN buyers c ON o.o_custkey = c.c_custkey
           JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
           JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
    GROUP BY n.n_nationkey, 1, 2
)
SELECT region, nation, order_count, customer_count, total_revenue,
       total_revenue / order_count AS avg_order_value,
       100.0 * total_revenue / SUM(total_revenue) OVER () AS revenue_pct
FROM g
"""

# Buyers, orders and revenue per market segment for orders from 1995 on, in DuckDB's dialect.
CUSTOMER_SEGMENTS_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00'
), s AS (
    SELECT c.c_mktsegment AS market_segment,
           CAST(COUNT(DISTINCT c.c_custkey) AS BIGINT) AS customer_count,
           CAST(COUNT(DISTINCT o.o_orderkey) AS BIGINT) AS order_count,
           SUM(o.o_totalprice) AS total_revenue
    FROM o JOIN buyers c ON o.o_custkey = c.c_custkey
    GROUP BY 1
)
SELECT market_segment, customer_count, order_count, total_revenue,
       total_revenue / order_count AS avg_order_value,
       total_revenue / customer_count AS revenue_per_customer,
       order_count / customer_count AS orders_per_customer,
       100.0 * total_revenue / SUM(total_revenue) OVER () AS revenue_share_pct,
       100.0 * customer_count / SUM(customer_count) OVER () AS customer_share_pct
FROM s
"""

# The 100 buyers with the most order revenue since 1995, in DuckDB's dialect.
TOP_CUSTOMERS_SQL = """
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_totalprice, o_orderdate FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00'
), b AS (
    SELECT c.c_custkey AS customer_id, c.c_name AS customer_name, c.c_mktsegment AS market_segment,
           n.n_name AS nation, r.r_name AS region,
           CAST(COUNT(*) AS BIGINT) AS order_count, SUM(o.o_totalprice) AS total_revenue,
           CAST(MIN(o.o_orderdate) AS DATE) AS first_order_date,
           CAST(MAX(o.o_orderdate) AS DATE) AS last_order_date
    FROM o JOIN buyers c ON o.o_custkey = c.c_custkey
           JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
           JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
    GROUP BY 1, 2, 3, 4, 5
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id) AS INTEGER)
                  AS revenue_rank,
           SUM(total_revenue) OVER () AS grand_total
    FROM b
)
SELECT revenue_rank, customer_id, customer_name, market_segment, nation, region, order_count,
       total_revenue, total_revenue / order_count AS avg_order_value, first_order_date, last_order_date,
       100.0 * SUM(total_revenue) OVER (ORDER BY revenue_rank ROWS UNBOUNDED PRECEDING) / grand_total
           AS cumulative_revenue_pct,
       100.0 * total_revenue / grand_total AS revenue_contribution_pct
FROM ranked WHERE revenue_rank <= 100
"""

# Distinct matching orders with buyer nation and region, in DuckDB's dialect.
ORDER_GEOGRAPHY_SQL = """
SELECT DISTINCT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice, o.o_orderstatus,
       n.n_nationkey, n.n_name, r.r_name
FROM sales_orders o JOIN buyers c ON o.o_custkey = c.c_custkey
     JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
     JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
"""

SCORED_COLUMNS = schemas.GEOGRAPHIC_ANOMALIES.fieldNames()

# The ISO lookup as a SQL CASE over the same fixed map.
ISO3_CASE_SQL = "CASE country " + " ".join(
    f"WHEN '{name}' THEN '{code}'" for name, code in ISO3_CODES.items()) + " END"

# The full 53-column scored nation-month panel, in DuckDB's dialect.
# DuckDB's LEAST and GREATEST skip NULLs, so each component guards NULL
# inputs explicitly; zero denominators are spelled out as infinities.
GEOGRAPHIC_ANOMALIES_SQL = """
WITH p AS (""" + COUNTRY_MONTH_METRICS_SQL + """),
b AS (
    SELECT country_key,
           AVG(total_revenue) AS avg_revenue, STDDEV_SAMP(total_revenue) AS stddev_revenue,
           quantile_cont(total_revenue, 0.25) AS q1_revenue, quantile_cont(total_revenue, 0.75) AS q3_revenue,
           AVG(order_count) AS avg_orders, STDDEV_SAMP(order_count) AS stddev_orders,
           AVG(unique_customers) AS avg_customers, STDDEV_SAMP(unique_customers) AS stddev_customers,
           AVG(avg_order_value) AS avg_aov, STDDEV_SAMP(avg_order_value) AS stddev_aov,
           AVG(100.0 * fulfilled_orders / order_count) AS avg_fulfillment_rate,
           STDDEV_SAMP(100.0 * fulfilled_orders / order_count) AS stddev_fulfillment_rate
    FROM p GROUP BY country_key
),
j AS (
    SELECT p.*, b.* EXCLUDE (country_key),
           LAG(p.total_revenue) OVER (PARTITION BY p.country_key ORDER BY p.month) AS prev_revenue,
           LAG(p.order_count) OVER (PARTITION BY p.country_key ORDER BY p.month) AS prev_orders
    FROM p JOIN b ON p.country_key = b.country_key
),
z AS (
    SELECT j.*,
        CASE WHEN stddev_revenue > 0 THEN (total_revenue - avg_revenue) / stddev_revenue ELSE 0.0 END AS revenue_zscore,
        CASE WHEN stddev_orders > 0 THEN (order_count - avg_orders) / stddev_orders ELSE 0.0 END AS orders_zscore,
        CASE WHEN stddev_customers > 0 THEN (unique_customers - avg_customers) / stddev_customers ELSE 0.0 END
            AS customers_zscore,
        CASE WHEN stddev_aov > 0 THEN (avg_order_value - avg_aov) / stddev_aov ELSE 0.0 END AS aov_zscore,
        q3_revenue + 1.5 * (q3_revenue - q1_revenue) AS revenue_upper_fence,
        q1_revenue - 1.5 * (q3_revenue - q1_revenue) AS revenue_lower_fence,
        CASE WHEN prev_revenue IS NULL OR total_revenue IS NULL THEN NULL
             WHEN prev_revenue = 0 THEN CASE WHEN total_revenue > 0 THEN 'inf'::DOUBLE
                                             WHEN total_revenue < 0 THEN '-inf'::DOUBLE END
             ELSE (total_revenue / prev_revenue - 1) * 100 END AS revenue_mom_change,
        CASE WHEN prev_orders IS NULL THEN NULL
             WHEN prev_orders = 0 THEN CASE WHEN order_count > 0 THEN 'inf'::DOUBLE END
             ELSE (order_count::DOUBLE / prev_orders - 1) * 100 END AS orders_mom_change,
        order_count * avg_aov AS expected_revenue,
        100.0 * fulfilled_orders / order_count AS fulfillment_rate
    FROM j
),
d AS (
    SELECT z.*,
        CASE WHEN expected_revenue IS NULL OR total_revenue IS NULL THEN NULL
             WHEN expected_revenue = 0 THEN CASE WHEN total_revenue > 0 THEN 'inf'::DOUBLE
                                                 WHEN total_revenue < 0 THEN '-inf'::DOUBLE END
             ELSE (total_revenue - expected_revenue) / expected_revenue * 100 END AS revenue_deviation_pct
    FROM z
),
f AS (
    SELECT d.*,
        CASE WHEN total_revenue > revenue_upper_fence OR total_revenue < revenue_lower_fence THEN 1 ELSE 0 END
            AS revenue_iqr_outlier,
        COALESCE(abs(revenue_mom_change) > 30, false) AS revenue_spike,
        COALESCE(abs(orders_mom_change) > 30, false) AS orders_spike,
        COALESCE(abs(revenue_deviation_pct) > 20, false) AS correlation_breakdown,
        COALESCE(fulfillment_rate < avg_fulfillment_rate - 2 * stddev_fulfillment_rate
                 OR fulfillment_rate > avg_fulfillment_rate + 2 * stddev_fulfillment_rate, false)
            AS fulfillment_anomaly,
        COALESCE(abs(revenue_zscore) > 2, false) AS revenue_anomaly,
        COALESCE(abs(orders_zscore) > 2, false) AS orders_anomaly,
        COALESCE(abs(customers_zscore) > 2, false) AS customers_anomaly,
        COALESCE(abs(aov_zscore) > 2, false) AS aov_anomaly,
        CASE WHEN revenue_zscore IS NOT NULL THEN least(greatest(abs(revenue_zscore) * 20, 0), 100) * 0.3 END
            AS revenue_component,
        CASE WHEN orders_zscore IS NOT NULL THEN least(greatest(abs(orders_zscore) * 20, 0), 100) * 0.2 END
            AS orders_component,
        CASE WHEN customers_zscore IS NOT NULL THEN least(greatest(abs(customers_zscore) * 20, 0), 100) * 0.15 END
            AS customers_component,
        CASE WHEN aov_zscore IS NOT NULL THEN least(greatest(abs(aov_zscore) * 20, 0), 100) * 0.1 END
            AS aov_component,
        CASE WHEN revenue_mom_change IS NOT NULL THEN least(greatest(abs(revenue_mom_change) / 3, 0), 100) * 0.15 END
            AS mom_component,
        CASE WHEN revenue_deviation_pct IS NOT NULL
             THEN least(greatest(abs(revenue_deviation_pct) / 2, 0), 100) * 0.1 END AS deviation_component
    FROM d
),
s AS (
    SELECT f.*, revenue_component + orders_component + customers_component + aov_component + mom_component
                + deviation_component AS anomaly_score
    FROM f
),
r AS (
    SELECT s.*,
        CASE WHEN anomaly_score <= 25 THEN 'Normal' WHEN anomaly_score <= 50 THEN 'Minor'
             WHEN anomaly_score <= 75 THEN 'Moderate' WHEN anomaly_score > 75 THEN 'Severe' END AS anomaly_severity,
        concat_ws(', ',
            CASE WHEN revenue_anomaly THEN CASE WHEN revenue_zscore > 0 THEN 'Revenue spike' ELSE 'Revenue drop' END
                 || ' (Z=' || format('{:.1f}', revenue_zscore) || ')' END,
            CASE WHEN orders_anomaly THEN CASE WHEN orders_zscore > 0 THEN 'Order volume spike'
                 ELSE 'Order volume drop' END || ' (Z=' || format('{:.1f}', orders_zscore) || ')' END,
            CASE WHEN customers_anomaly THEN CASE WHEN customers_zscore > 0 THEN 'Customer count increase'
                 ELSE 'Customer count decrease' END END,
            CASE WHEN aov_anomaly THEN 'AOV shift' END,
            CASE WHEN revenue_spike AND revenue_mom_change IS NOT NULL
                 THEN 'Revenue MoM: ' || format('{:.1f}', revenue_mom_change) || '%' END,
            CASE WHEN correlation_breakdown THEN 'Rev-orders correlation breakdown' END,
            CASE WHEN fulfillment_anomaly THEN 'Fulfillment rate anomaly' END) AS reasons
    FROM s
)
SELECT month, country, country_key, region, order_count, unique_customers, total_revenue, avg_order_value,
       fulfilled_orders, open_orders, orders_per_customer, avg_revenue, stddev_revenue, q1_revenue, q3_revenue,
       avg_orders, stddev_orders, avg_customers, stddev_customers, avg_aov, stddev_aov, avg_fulfillment_rate,
       stddev_fulfillment_rate, revenue_zscore, orders_zscore, customers_zscore, aov_zscore, revenue_upper_fence,
       revenue_lower_fence, revenue_iqr_outlier, revenue_mom_change, orders_mom_change, revenue_spike,
       orders_spike, expected_revenue, revenue_deviation_pct, correlation_breakdown, fulfillment_rate,
       fulfillment_anomaly, revenue_anomaly, orders_anomaly, customers_anomaly, aov_anomaly, revenue_component,
       orders_component, customers_component, aov_component, mom_component, deviation_component, anomaly_score,
       anomaly_severity, CASE WHEN reasons = '' THEN 'None' ELSE reasons END AS anomaly_types,
       """ + ISO3_CASE_SQL + """ AS country_code
FROM r
"""


def scored_panel_sql(select: str, tail: str = "") -> str:
    """DuckDB SQL selecting ``select`` from the scored panel, then ``tail`` (WHERE, GROUP BY ...)."""
    return f"WITH scored AS ({GEOGRAPHIC_ANOMALIES_SQL}) SELECT {select} FROM scored {tail}"


# Hover text of each nation-month, in DuckDB's dialect.
ANOMALY_DESCRIPTIONS_SQL = scored_panel_sql(
    "month, country_key, '<b>' || country || '</b><br>Anomaly Score: ' "
    "|| COALESCE(format('{:.1f}', anomaly_score), 'n/a') || '/100<br>Severity: ' "
    "|| COALESCE(anomaly_severity, 'n/a') || '<br><br>Revenue: $' "
    "|| COALESCE(format('{:,.0f}', total_revenue), 'nan') "
    "|| '<br>Revenue Z-Score: ' || COALESCE(format('{:.2f}', revenue_zscore), 'nan') || '<br>Orders: ' "
    "|| format('{:,}', order_count) || '<br>Customers: ' || format('{:,}', unique_customers) || '<br>' "
    "|| CASE WHEN revenue_mom_change IS NOT NULL THEN 'MoM Revenue Change: ' "
    "|| format('{:.1f}', revenue_mom_change) || '%<br>' ELSE '' END || '<br><b>Anomalies:</b> ' "
    "|| anomaly_types AS hover_text")
COUNTRY_ZSCORES_SQL = scored_panel_sql(
    "month, country_key, revenue_zscore, orders_zscore, customers_zscore, aov_zscore, revenue_anomaly, "
    "orders_anomaly, customers_anomaly, aov_anomaly")
REVENUE_IQR_OUTLIERS_SQL = scored_panel_sql(
    "month, country_key, total_revenue, q1_revenue, q3_revenue, revenue_upper_fence, revenue_lower_fence, "
    "revenue_iqr_outlier")
COUNTRY_MOM_CHANGES_SQL = scored_panel_sql(
    "month, country_key, revenue_mom_change, orders_mom_change, revenue_spike, orders_spike")
EXPECTED_REVENUE_DEVIATION_SQL = scored_panel_sql(
    "month, country_key, expected_revenue, revenue_deviation_pct, correlation_breakdown")
FULFILLMENT_RATE_ANOMALIES_SQL = scored_panel_sql(
    "month, country_key, fulfillment_rate, avg_fulfillment_rate, stddev_fulfillment_rate, fulfillment_anomaly")
ANOMALY_SCORES_SQL = scored_panel_sql(
    "month, country_key, country, total_revenue, revenue_component, orders_component, customers_component, "
    "aov_component, mom_component, deviation_component, anomaly_score, anomaly_severity")
ANOMALY_REASONS_SQL = scored_panel_sql("month, country_key, anomaly_types")
UNMAPPED_COUNTRIES_SQL = scored_panel_sql("DISTINCT country", "WHERE country_code IS NULL")
MONTH_INDEX_SQL = scored_panel_sql(
    "month, CAST(ROW_NUMBER() OVER (ORDER BY month) - 1 AS INTEGER) AS month_index, "
    "strftime(month, '%B %Y') AS label, month = MAX(month) OVER () AS is_default",
    "GROUP BY month")
# The ISO code of every nation by exact name, in DuckDB's dialect.
COUNTRY_CODES_SQL = ("SELECT n_nationkey AS country_key, n_name AS country, "
                     + ISO3_CASE_SQL.replace("CASE country", "CASE n_name") + " AS country_code FROM geo_nations")


def _tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def compute_country_panel(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per month and buyer nation with order, buyer and revenue metrics."""
    orders = orders_for_reports(t, start, end)
    per_buyer = orders_by_buyer(orders, ("month",))
    return entity_period_panel(per_buyer, buyer_geography(t.buyers, t.nations, t.regions))


def compute_scored_panel(t: Tables, start=DEFAULT_START, end=DEFAULT_END,
                         spec: ScoringSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel with every detector, the score, severity, reasons and ISO code (53 columns)."""
    scored = lookup_codes(score_panel(compute_country_panel(t, start, end), spec), "country")
    return scored.select(*SCORED_COLUMNS)


def country_month_metrics(spark: SparkSession, location: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Monthly orders, buyers, revenue, order value and status counts per buyer nation."""
    return compute_country_panel(_tables(spark, location), start, end)


def country_baselines(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Whole-history means, sample deviations and revenue quartiles per nation."""
    return baselines(compute_country_panel(_tables(spark, location), start, end))


def _scored(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """The scored panel: the saved report at ``report`` if given, else derived from the base tables."""
    if report:
        return load_report(spark, report, schemas.GEOGRAPHIC_ANOMALIES)
    return compute_scored_panel(_tables(spark, location))


def country_zscores(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Z-scores of each nation-month's metrics against the nation's baseline, with flags."""
    return _scored(spark, location, report).select(
        "month", "country_key", "revenue_zscore", "orders_zscore", "customers_zscore", "aov_zscore",
        "revenue_anomaly", "orders_anomaly", "customers_anomaly", "aov_anomaly")


def revenue_iqr_outliers(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Interquartile fences of each nation's monthly revenue and the outside-fence flag."""
    return _scored(spark, location, report).select(
        "month", "country_key", "total_revenue", "q1_revenue", "q3_revenue", "revenue_upper_fence",
        "revenue_lower_fence", "revenue_iqr_outlier")


def country_mom_changes(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Change of revenue and orders against each nation's previous month, with spike flags."""
    return _scored(spark, location, report).select(
        "month", "country_key", "revenue_mom_change", "orders_mom_change", "revenue_spike", "orders_spike")


def expected_revenue_deviation(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Revenue expected at the nation's mean order value and the percentage gap to it."""
    return _scored(spark, location, report).select(
        "month", "country_key", "expected_revenue", "revenue_deviation_pct", "correlation_breakdown")


def fulfillment_rate_anomalies(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Each nation-month's fulfillment rate and a flag outside the nation's usual band."""
    return _scored(spark, location, report).select(
        "month", "country_key", "fulfillment_rate", "avg_fulfillment_rate", "stddev_fulfillment_rate",
        "fulfillment_anomaly")


def anomaly_scores(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """The six weighted components, the 0-100 score and the severity band per nation-month."""
    return _scored(spark, location, report).select(
        "month", "country_key", "country", "total_revenue", "revenue_component", "orders_component",
        "customers_component", "aov_component", "mom_component", "deviation_component",
        "anomaly_score", "anomaly_severity")


def anomaly_reasons(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """The readable list of detectors that fired per nation-month, or ``None``."""
    return _scored(spark, location, report).select("month", "country_key", "anomaly_types")


def anomaly_descriptions(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Hover text per nation-month: score, severity, revenue, z-score, counts, change, reasons."""
    return _scored(spark, location, report).select("month", "country_key", hover_text().alias("hover_text"))


def warn_unmapped(saved: DataFrame, folder: str) -> None:
    """Save the nations of a scored panel that have no ISO code as ``unmapped_countries`` and log their names."""
    unmapped_keys(saved, "country").write.mode("overwrite").parquet(f"{folder}/unmapped_countries")
    names = [r.country for r in saved.sparkSession.read.parquet(f"{folder}/unmapped_countries").collect()]
    if names:
        log.warning("countries without an ISO code: %s", ", ".join(sorted(names)))


def geographic_anomalies(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                         spec: ScoringSpec = DEFAULT_SPEC, out_dir: str | None = None) -> DataFrame:
    """Score the nation-month panel, save it over any earlier copy, and return the saved report.

    Nations without an ISO code get a NULL code; they are logged as a data
    quality warning and saved beside the report as ``unmapped_countries``.
    """
    folder = report_dir(spark, location, out_dir, start, end)
    scored = compute_scored_panel(_tables(spark, location), start, end, spec)
    saved = save_and_reload(scored, f"{folder}/geographic_anomalies", schemas.GEOGRAPHIC_ANOMALIES)
    warn_unmapped(saved, folder)
    return saved


def country_codes(spark: SparkSession, location: str) -> DataFrame:
    """Each nation's ISO alpha-3 code by exact name match; NULL when the name is not mapped."""
    nations = _tables(spark, location).nations.select(
        F.col("n_nationkey").alias("country_key"), F.col("n_name").alias("country"))
    return lookup_codes(nations, "country")


def unmapped_countries(spark: SparkSession, location: str) -> DataFrame:
    """Nations with panel rows but no ISO code, for a data-quality warning."""
    return unmapped_keys(compute_country_panel(_tables(spark, location)), "country")


def month_index(spark: SparkSession, location: str) -> DataFrame:
    """Distinct panel months with a zero-based index, a display label and the default choice."""
    return period_index(compute_country_panel(_tables(spark, location)), "month")


def compute_geographic_revenue(t: Tables, start=DEFAULT_START, end=None) -> DataFrame:
    """Orders, buyers, revenue, order value and revenue share per nation."""
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"),
                                with_month=False)
    per_buyer = orders_by_buyer(orders, ())
    joined = per_buyer.join(buyer_geography(t.buyers, t.nations, t.regions),
                            F.col("o_custkey") == F.col("c_custkey"))
    nations = joined.groupBy("n_nationkey", F.col("r_name").alias("region"), F.col("n_name").alias("nation")).agg(
        F.sum("n_orders").alias("order_count"),
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    nations = nations.withColumn("avg_order_value", safe_ratio("total_revenue", "order_count"))
    return shares_in_bounded_table(nations, {"total_revenue": "revenue_pct"}).select(
        *schemas.GEOGRAPHIC_REVENUE.fieldNames())


def geographic_revenue(spark: SparkSession, location: str, start=DEFAULT_START, end=None,
                       out_dir: str | None = None) -> DataFrame:
    """Compute the revenue-by-nation report, save it over any earlier copy, and return it."""
    df = compute_geographic_revenue(_tables(spark, location), start, end)
    return save_and_reload(df, f"{report_dir(spark, location, out_dir, start, end)}/geographic_revenue",
                           schemas.GEOGRAPHIC_REVENUE)


def compute_customer_segments(t: Tables, start=DEFAULT_START, end=None) -> DataFrame:
    """Buyers, orders, revenue, per-buyer ratios and shares per market segment."""
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"),
                                with_month=False)
    per_buyer = orders_by_buyer(orders, ())
    joined = per_buyer.join(t.buyers.select("c_custkey", "c_mktsegment"),
                            F.col("o_custkey") == F.col("c_custkey"))
    segments = joined.groupBy(F.col("c_mktsegment").alias("market_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("n_orders").alias("order_count"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    segments = segments.withColumns({
        "avg_order_value": safe_ratio("total_revenue", "order_count"),
        "revenue_per_customer": safe_ratio("total_revenue", "customer_count"),
        "orders_per_customer": safe_ratio("order_count", "customer_count"),
    })
    shares = {"total_revenue": "revenue_share_pct", "customer_count": "customer_share_pct"}
    return shares_in_bounded_table(segments, shares).select(*schemas.CUSTOMER_SEGMENTS.fieldNames())


def customer_segments(spark: SparkSession, location: str, start=DEFAULT_START, end=None,
                      out_dir: str | None = None) -> DataFrame:
    """Compute the market-segment report, save it over any earlier copy, and return it."""
    df = compute_customer_segments(_tables(spark, location), start, end)
    return save_and_reload(df, f"{report_dir(spark, location, out_dir, start, end)}/customer_segments",
                           schemas.CUSTOMER_SEGMENTS)


def compute_top_customers(t: Tables, n: int = 100, start=DEFAULT_START, end=None) -> DataFrame:
    """The ``n`` buyers with the most revenue, with contribution and cumulative share of all revenue.

    Only the top ``n`` rows are ranked in one task: the selection itself is a
    distributed top-k (each partition keeps its best ``n``), and the grand
    total is a distributed aggregate over every buyer, not only the top ``n``.
    """
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"),
                                with_month=False)
    per_buyer = orders_by_buyer(orders, (), with_dates=True)
    geo = buyer_geography(t.buyers, t.nations, t.regions, extra=("c_name", "c_mktsegment"))
    buyers = per_buyer.join(geo, F.col("o_custkey") == F.col("c_custkey")).select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("n_name").alias("nation"),
        F.col("r_name").alias("region"),
        F.col("n_orders").alias("order_count"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.to_date("first_order").alias("first_order_date"),
        F.to_date("last_order").alias("last_order_date"),
    )
    grand_total = buyers.select(F.sum("total_revenue")).scalar()
    ranked = rank_by(top_n(buyers, "total_revenue", "customer_id", n), "total_revenue", "customer_id",
                     "revenue_rank")
    ranked = cumulative_share(ranked, "total_revenue", "revenue_rank", grand_total, "cumulative_revenue_pct")
    return ranked.withColumns({
        "avg_order_value": safe_ratio("total_revenue", "order_count"),
        "revenue_contribution_pct": safe_ratio(F.col("total_revenue"), grand_total, 100.0),
    }).select(*schemas.TOP_CUSTOMERS.fieldNames())


def top_customers(spark: SparkSession, location: str, n: int = 100, start=DEFAULT_START, end=None,
                  out_dir: str | None = None) -> DataFrame:
    """Compute the top-buyer ranking, save it over any earlier copy, and return it."""
    df = compute_top_customers(_tables(spark, location), n, start, end)
    return save_and_reload(df, f"{report_dir(spark, location, out_dir, start, end)}/top_customers", schemas.TOP_CUSTOMERS)


def approx_country_customers(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per nation and month.

    Orders are not de-duplicated (copies cannot change a distinct estimate);
    each order is tagged with its buyer's nation by a join that splits hot
    buyers off to a broadcast, then sketches are merged per nation and month.
    """
    t = _tables(spark, location)
    raw = date_range_filter(t.orders.select("o_custkey", "o_orderdate"), "o_orderdate", start, end)
    raw = raw.select("o_custkey", month_bucket("o_orderdate").alias("month"))
    tagged = dimension_join(raw, buyer_geography(t.buyers, t.nations, t.regions), "o_custkey", "c_custkey")
    return tagged.groupBy("month", F.col("n_nationkey").alias("country_key"), F.col("n_name").alias("country")) \
        .agg(F.approx_count_distinct("o_custkey", rsd).cast("double").alias("approx_unique_customers"))


def order_geography(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders with their buyer's nation and region (no date filter)."""
    t = _tables(spark, location)
    orders = distinct_orders(t.orders.select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "o_orderstatus"))
    joined = dimension_join(orders, buyer_geography(t.buyers, t.nations, t.regions), "o_custkey", "c_custkey")
    return joined.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "o_orderstatus",
                         "n_nationkey", "n_name", "r_name")


def sql_table_load(spark: SparkSession, location: str, schema: str | None = None,
                   table: str = "country_month_metrics") -> DataFrame:
    """Store the nation-month panel as a catalog table by SQL statements, then read it back.

    The table is created over a folder in the shared directory if missing and
    its contents are replaced on every run (``INSERT OVERWRITE``), so reruns
    never append. By default each location has a schema of its own.
    """
    folder = job_dir(spark, "tables", location)
    schema = schema or "ledgerlens_" + folder.rsplit("-", 1)[-1]
    create_schema(spark, schema, f"{folder}/{schema}.db")
    view = f"panel_{uuid.uuid4().hex[:8]}"
    compute_country_panel(_tables(spark, location)).createOrReplaceTempView(view)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.COUNTRY_PANEL.fields)
    sql_execute(spark, f"CREATE TABLE IF NOT EXISTS `{schema}`.`{table}` ({columns}) USING parquet "
                       f"LOCATION '{folder}/{table}'")
    sql_execute(spark, f"INSERT OVERWRITE TABLE `{schema}`.`{table}` SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    spark.sql(f"REFRESH TABLE `{schema}`.`{table}`")
    return spark.table(f"`{schema}`.`{table}`")


def list_base_tables(spark: SparkSession, location: str) -> DataFrame:
    """Register the six base tables in a fresh schema and list that schema's tables."""
    schema = f"ledgerlens_{uuid.uuid4().hex[:12]}"
    create_schema(spark, schema, f"{job_dir(spark, 'catalog', location)}/{schema}.db")
    register_external_tables(spark, schema, location, TABLE_NAMES)
    return list_tables(spark, schema)
