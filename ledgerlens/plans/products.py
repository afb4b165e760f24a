"""Part-level product revenue per buyer country plus a World subtotal, and its views.

The plan joins order lines to their orders on the order key (no hot keys
there), tags each order with its buyer's nation before that join, aggregates,
and only then attaches the part type: after aggregation a best-selling part
holds one row per month and country instead of a tenth of all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import money_sum
from ledgerlens.functions.text import last_token
from ledgerlens.operators.aggregates import regroup_sum
from ledgerlens.operators.joins import buyer_geography, dimension_join
from ledgerlens.operators.relational import (
    distinct_lines, distinct_orders, distinct_values, member_filter, pinned_values, table_profile, with_position,
)
from ledgerlens.operators.windows import share_within_group
from ledgerlens.plans import schemas
from ledgerlens.plans.common import orders_for_reports, report_dir, save_and_reload
from ledgerlens.settings import DEFAULT_END, DEFAULT_START, WORLD
from ledgerlens.sources.files import csv_scan_fallback, csv_sink, load_report
from ledgerlens.sources.tables import Tables

# Part-level revenue per buyer country plus World over the default window, in
# DuckDB's dialect. White space for the last word of the type includes
# Unicode separators such as the no-break space.
PRODUCT_REVENUE_BY_COUNTRY_SQL = r"""
WITH o AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_orderdate FROM sales_orders
    WHERE o_orderdate >= TIMESTAMP '1995-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1998-08-01 00:00:00'
), l AS (
    SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_extendedprice FROM order_lines
), lo AS (
    SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month, o.o_custkey, p.p_partkey,
           NULLIF(regexp_extract(p.p_type, '([^\s\p{Z}]+)[\s\p{Z}]*$', 1), '') AS product_type,
           l.l_extendedprice
    FROM l JOIN o ON l.l_orderkey = o.o_orderkey JOIN catalog_parts p ON l.l_partkey = p.p_partkey
)
SELECT lo.month, n.n_name AS country, lo.product_type, lo.p_partkey AS product_id,
       SUM(lo.l_extendedprice) AS revenue
FROM lo JOIN buyers c ON lo.o_custkey = c.c_custkey JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT month, 'World' AS country, product_type, p_partkey AS product_id, SUM(l_extendedprice) AS revenue
FROM lo GROUP BY 1, 2, 3, 4
"""

# Distinct lines joined to order, part, buyer and nation, in DuckDB's dialect.
SALES_LINE_COUNTRY_SQL = """
SELECT DISTINCT l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_extendedprice, o.o_orderdate, o.o_custkey,
       p.p_type, n.n_nationkey, n.n_name
FROM order_lines l JOIN sales_orders o ON l.l_orderkey = o.o_orderkey
     JOIN catalog_parts p ON l.l_partkey = p.p_partkey
     JOIN buyers c ON o.o_custkey = c.c_custkey
     JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
"""

# Distinct lines joined to order and part, whatever the buyer, in DuckDB's dialect.
SALES_LINE_PRODUCT_SQL = """
SELECT DISTINCT l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_extendedprice, o.o_orderdate, o.o_custkey,
       p.p_type
FROM order_lines l JOIN sales_orders o ON l.l_orderkey = o.o_orderkey
     JOIN catalog_parts p ON l.l_partkey = p.p_partkey
"""

LINE_COLUMNS = ("l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice")


def product_sql(select: str, tail: str = "") -> str:
    """DuckDB SQL selecting ``select`` from the default product report, then ``tail``."""
    return f"WITH product AS ({PRODUCT_REVENUE_BY_COUNTRY_SQL}) SELECT {select} FROM product {tail}"


# World revenue per month and type, in DuckDB's dialect.
PRODUCT_MIX_SQL = product_sql(
    "month, product_type, SUM(revenue) AS revenue",
    "WHERE country = 'World' AND product_type IS NOT NULL GROUP BY 1, 2")
# Each type's share of World monthly revenue, in DuckDB's dialect.
PRODUCT_MIX_SHARE_SQL = (
    "SELECT month, product_type, revenue, "
    "CASE WHEN SUM(revenue) OVER (PARTITION BY month) <> 0 "
    "THEN revenue / SUM(revenue) OVER (PARTITION BY month) * 100 END AS revenue_pct "
    f"FROM ({PRODUCT_MIX_SQL})")
# Revenue by month, country and type for browsing, in DuckDB's dialect.
PRODUCT_EXPLORER_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY month DESC, country, product_type) AS INTEGER) AS position, "
    "month, country, product_type, revenue FROM ("
    + product_sql("month, country, product_type, SUM(revenue) AS revenue",
                  "WHERE product_type IS NOT NULL GROUP BY 1, 2, 3") + ")")
# Country options with World first, in DuckDB's dialect.
COUNTRY_CHOICES_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY country <> 'World', country) AS INTEGER) AS position, country "
    f"FROM ({product_sql('DISTINCT country')})")
# Sorted distinct product types, in DuckDB's dialect.
PRODUCT_TYPE_CHOICES_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_type) AS INTEGER) AS position, product_type "
    f"FROM ({product_sql('DISTINCT product_type', 'WHERE product_type IS NOT NULL')})")
# Size and span of the product report, in DuckDB's dialect.
REPORT_PROFILE_SQL = product_sql(
    "CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT country) AS BIGINT) AS country_count, "
    "CAST(COUNT(DISTINCT product_type) AS BIGINT) AS product_type_count, MIN(month) AS first_month, "
    "MAX(month) AS last_month")
# Each part's type and its last word, in DuckDB's dialect.
PRODUCT_TYPE_SHORT_SQL = (
    r"SELECT p_partkey, p_type, NULLIF(regexp_extract(p_type, '([^\s\p{Z}]+)[\s\p{Z}]*$', 1), '') "
    "AS product_type FROM catalog_parts")


def part_types(t: Tables) -> DataFrame:
    """``p_partkey, p_type, product_type``: each part's type cut to its last word."""
    return t.parts.select("p_partkey", "p_type", last_token("p_type").alias("product_type"))


def product_type_short(spark: SparkSession, location: str) -> DataFrame:
    """Every part with its stored type and the type's last word (the material)."""
    return part_types(Tables(spark, location))


def compute_product_revenue(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Part-level monthly line revenue per buyer country and for the World.

    Country rows need the order's buyer and nation; World rows keep every
    line whose order and part exist, whoever the buyer. Both come from one
    grouping-sets aggregate over a single pass of the joined lines.
    """
    orders = orders_for_reports(t, start, end, ("o_orderkey", "o_custkey", "o_orderdate"))
    tagged = dimension_join(orders, buyer_geography(t.buyers, t.nations), "o_custkey", "c_custkey", how="left")
    lines = distinct_lines(t.lines.select(*LINE_COLUMNS), t.prepartitioned)
    joined = lines.join(tagged.select("o_orderkey", "month", "n_name"),
                        F.col("l_orderkey") == F.col("o_orderkey"))
    sums = joined.groupingSets(
        [["month", "n_name", "l_partkey"], ["month", "l_partkey"]], "month", "n_name", "l_partkey",
    ).agg(money_sum("l_extendedprice").alias("revenue_exact"), F.grouping("n_name").alias("is_world"))
    sums = sums.where((F.col("is_world") == 1) | F.col("n_name").isNotNull())
    with_types = sums.join(part_types(t).select("p_partkey", "product_type"),
                           F.col("l_partkey") == F.col("p_partkey"))
    return with_types.select(
        "month",
        F.when(F.col("is_world") == 1, F.lit(WORLD)).otherwise(F.col("n_name")).alias("country"),
        "product_type",
        F.col("p_partkey").alias("product_id"),
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def product_revenue_by_country(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                               out_dir: str | None = None) -> DataFrame:
    """Compute the product revenue report, save it over any earlier copy, and return it."""
    df = compute_product_revenue(Tables(spark, location), start, end)
    return save_and_reload(df, f"{report_dir(spark, location, out_dir, start, end)}/product_revenue_by_country",
                           schemas.PRODUCT_REVENUE)


def _product(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """The product report: the saved copy at ``report`` if given, else derived from the base tables."""
    if report:
        return load_report(spark, report, schemas.PRODUCT_REVENUE)
    return compute_product_revenue(Tables(spark, location))


def compute_product_mix(product: DataFrame, country: str = WORLD, types: Sequence[str] | None = None) -> DataFrame:
    """Monthly revenue of the chosen types in one country; every non-NULL type by default."""
    chosen = member_filter(product, "country", country, "product_type", types)
    return regroup_sum(chosen, ("month", "product_type"))


def product_mix(spark: SparkSession, location: str, country: str = WORLD,
                types: Sequence[str] | None = None, report: str | None = None) -> DataFrame:
    """Monthly revenue of the chosen product types in one country, or World."""
    return compute_product_mix(_product(spark, location, report), country, types)


def product_mix_share(spark: SparkSession, location: str, country: str = WORLD,
                      types: Sequence[str] | None = None, report: str | None = None) -> DataFrame:
    """Each chosen type's percentage of the chosen types' monthly revenue."""
    mix = compute_product_mix(_product(spark, location, report), country, types)
    return share_within_group(mix, "revenue", ("month",), "revenue_pct")


def product_explorer(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Revenue by month, country and type for browsing, newest month first."""
    product = _product(spark, location, report).where(F.col("product_type").isNotNull())
    summed = regroup_sum(product, ("month", "country", "product_type"))
    ordered = with_position(summed, F.col("month").desc(), F.col("country"), F.col("product_type"))
    return ordered.select("position", "month", "country", "product_type", "revenue")


def country_choices(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Country options of the product views, World first, then in binary order."""
    return pinned_values(_product(spark, location, report), "country", WORLD)


def product_type_choices(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Sorted distinct product types of the product report."""
    return distinct_values(_product(spark, location, report), "product_type")


def report_profile(spark: SparkSession, location: str, report: str | None = None) -> DataFrame:
    """Rows, distinct countries and types, and first and last month of the product report."""
    return table_profile(_product(spark, location, report), ["country", "product_type"], "month")


def _lines_with_orders(t: Tables, orders: DataFrame) -> DataFrame:
    """Distinct lines joined to their order, then to their part.

    Lines are de-duplicated (copies collapse map-side), joined to their order
    on the order key, and only then looked up by part, where a best-selling
    part is split off to a broadcast. Joining the part first would add a
    third shuffle of the lines.
    """
    lines = distinct_lines(t.lines.select(*LINE_COLUMNS), t.prepartitioned)
    joined = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return dimension_join(joined, t.parts.select("p_partkey", "p_type"), "l_partkey", "p_partkey")


def sales_line_country(spark: SparkSession, location: str) -> DataFrame:
    """Distinct order lines joined to their order, part, buyer and buyer nation (no date filter)."""
    t = Tables(spark, location)
    orders = distinct_orders(t.orders.select("o_orderkey", "o_orderdate", "o_custkey"))
    orders = dimension_join(orders, buyer_geography(t.buyers, t.nations), "o_custkey", "c_custkey")
    return _lines_with_orders(t, orders).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice", "o_orderdate", "o_custkey", "p_type",
        "n_nationkey", "n_name")


def sales_line_product(spark: SparkSession, location: str) -> DataFrame:
    """Distinct order lines joined to their order and part, whatever the buyer."""
    t = Tables(spark, location)
    orders = distinct_orders(t.orders.select("o_orderkey", "o_orderdate", "o_custkey"))
    return _lines_with_orders(t, orders).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice", "o_orderdate", "o_custkey", "p_type")


def report_csv_fallback_load(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Export the product report as gzip and plain CSV, then load the gzip copy, else the plain one.

    The report is computed and saved once; both exports read the saved copy.
    """
    folder = report_dir(spark, location, out_dir)
    product = save_and_reload(_product(spark, location), f"{folder}/product_revenue_for_csv", schemas.PRODUCT_REVENUE)
    csv_sink(product, f"{folder}/product_revenue_csv_gz", compression="gzip")
    csv_sink(product, f"{folder}/product_revenue_csv")
    return csv_scan_fallback(spark, [f"{folder}/product_revenue_csv_gz", f"{folder}/product_revenue_csv"],
                             schemas.PRODUCT_REVENUE)
