"""Refresh after a new delivery of orders: only the months whose orders changed are computed again.

The monthly reports are stored by month and version. A version is a fingerprint of the month's
orders that depends neither on their order nor on copies. A ledger of small files, one a refresh,
says which version of each month counts. A refresh compares the fingerprints of the delivery with
the last entry, writes new versions of changed months beside the old ones and adds an entry last. So
readers always see one complete refresh, data of other months isn't touched, and a refresh that was
stopped is completed by running it again.

Old versions stay on disk; they may be deleted once nobody reads an earlier state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import timestamp_literal
from ledgerlens.functions.numbers import money_resum
from ledgerlens.operators.anomaly import score_panel
from ledgerlens.operators.joins import lookup_codes
from ledgerlens.plans.alerts import outbox_path, run_alert_check
from ledgerlens.plans.common import STAGED_COLUMNS, orders_for_reports, save_and_reload
from ledgerlens.plans.geography import SCORED_COLUMNS, compute_country_panel
from ledgerlens.plans.products import compute_product_revenue
from ledgerlens.plans import schemas
from ledgerlens.session import job_dir
from ledgerlens.settings import DEFAULT_END, DEFAULT_SPEC, DEFAULT_START, WORLD, ScoringSpec
from ledgerlens.sources.files import path_missing
from ledgerlens.sources.tables import Tables

REPORTS = {"country_month_metrics": compute_country_panel, "product_revenue_by_country": compute_product_revenue}
LEDGER_SCHEMA = "refresh bigint, month date, version string"


def month_versions(t: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``month, version``: a fingerprint of each month's distinct orders, from the columns that reports read.

    It consists of their number and the sum of their hashes, which partial aggregation adds up in any order.
    """
    orders = orders_for_reports(t, start, end)
    total = F.sum(F.xxhash64(*[c for c in orders.columns if c != "month"]).cast("decimal(38,0)"))
    return orders.groupBy("month").agg(F.concat_ws("_", F.count(F.lit(1)), total).alias("version"))


def last_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's entry of the last complete refresh; no rows before the first."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return ledger.where(F.col("refresh") == F.lit(ledger.agg(F.max("refresh")).first()[0]))


def stored_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A report as of the last complete refresh: of each month, the version that the ledger names."""
    current = last_refresh(spark, folder).select("month", "version")
    return spark.read.parquet(f"{folder}/{name}").join(F.broadcast(current), ["month", "version"]).drop("version")


def in_months(column: str, months: list[dt.date]):
    """Whether a time stamp lies in one of ``months``: one range for each run of them, which the Parquet scan can use."""
    def after(month: dt.date) -> dt.date:
        return (month + dt.timedelta(days=31)).replace(day=1)

    starts = [m for m in sorted(months) if not any(after(x) == m for x in months)]
    ends = [after(m) for m in sorted(months) if after(m) not in months]
    when = F.col(column)
    return reduce(or_, [(when >= timestamp_literal(a)) & (when < timestamp_literal(b)) for a, b in zip(starts, ends)])


def refresh_changed_months(t: Tables, folder: str, start=DEFAULT_START, end=DEFAULT_END, spec: ScoringSpec = DEFAULT_SPEC,
                           outbox: str | None = None) -> DataFrame:
    """Bring the reports stored under ``folder`` up to date with the orders of ``t``, rescore the panel and check for alerts.

    Returns one row per month with orders: its ``status`` (``added``, ``replaced`` or ``kept``), its rows in
    the two stored reports, and its revenue in the nation panel and in the product report's World rows. The reports
    equal those of a full refresh. Only changed orders are noticed: after changes to buyers, nations, parts
    or order lines alone, start with a new folder.
    """
    spark = t.spark
    before = last_refresh(spark, folder)
    old = {row.month: row.version for row in before.collect()}
    new = {row.month: row.version for row in month_versions(t, start, end).collect()}
    changed = [month for month, version in new.items() if old.get(month) != version]
    status = {month: "kept" if old.get(month) == version else "replaced" if month in old else "added" for month, version in new.items()}
    versions = spark.createDataFrame(list(new.items()), "month date, version string")

    if changed:
        part = Tables(spark, t.location, t.catalog)
        part.orders = t.orders.select(*STAGED_COLUMNS).where(in_months("o_orderdate", changed))
        for name, compute in REPORTS.items():
            (compute(part, start, end).join(F.broadcast(versions), "month").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month", "version").parquet(f"{folder}/{name}"))
    if changed or set(old) - set(new):
        entry = (before.agg(F.max("refresh")).first()[0] or 0) + 1
        versions.select(F.lit(entry).cast("bigint").alias("refresh"), "month", "version").coalesce(1).write.mode("append").parquet(f"{folder}/ledger")

    panel, products = (stored_report(spark, folder, name) for name in REPORTS)
    scored = lookup_codes(score_panel(panel, spec), "country").select(*SCORED_COLUMNS)
    saved = save_and_reload(scored, f"{folder}/geographic_anomalies", schemas.GEOGRAPHIC_ANOMALIES)
    run_alert_check(saved, outbox or outbox_path(spark, t.location))

    counted = panel.groupBy("month").agg(F.count(F.lit(1)).alias("country_rows"), money_resum("total_revenue").alias("country_revenue"))
    sold = products.groupBy("month").agg(F.count(F.lit(1)).alias("product_rows"),
                                         money_resum(F.when(F.col("country") == WORLD, F.col("revenue"))).alias("world_revenue"))
    return (spark.createDataFrame(list(status.items()), "month date, status string").join(counted, "month", "left").join(sold, "month", "left")
            .select("month", "status", F.coalesce("country_rows", F.lit(0)).alias("country_rows"),
                    F.coalesce("product_rows", F.lit(0)).alias("product_rows"), "country_revenue", "world_revenue"))


def update_reports(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, folder: str | None = None) -> DataFrame:
    """Update the stored reports of the tables at ``location``; the first time, all months are computed."""
    return refresh_changed_months(Tables(spark, location), folder or job_dir(spark, "updates", location), start, end)
