"""The monthly refresh: recompute and save the core reports, then run the alert check."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import schemas
from ledgerlens.plans.alerts import outbox_path, run_alert_check
from ledgerlens.plans.common import stage_orders
from ledgerlens.plans.geography import COUNTRY_MONTH_METRICS_SQL, compute_scored_panel, warn_unmapped
from ledgerlens.plans.products import PRODUCT_REVENUE_BY_COUNTRY_SQL, compute_product_revenue
from ledgerlens.plans.trend import REVENUE_TREND_SQL, compute_revenue_trend
from ledgerlens.session import job_dir
from ledgerlens.settings import DEFAULT_END, DEFAULT_SPEC, DEFAULT_START, ScoringSpec
from ledgerlens.sources.files import load_report, remove_folder, save_report
from ledgerlens.sources.tables import Tables

# Rows written per report by the monthly refresh, in DuckDB's dialect.
MONTHLY_REFRESH_SQL = (
    f"SELECT 'revenue_trend' AS report, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({REVENUE_TREND_SQL}) "
    f"UNION ALL SELECT 'product_revenue_by_country', COUNT(*) FROM ({PRODUCT_REVENUE_BY_COUNTRY_SQL}) "
    f"UNION ALL SELECT 'geographic_anomalies', COUNT(*) FROM ({COUNTRY_MONTH_METRICS_SQL})")

REFRESHED = (
    ("revenue_trend", schemas.REVENUE_TREND),
    ("product_revenue_by_country", schemas.PRODUCT_REVENUE),
    ("geographic_anomalies", schemas.GEOGRAPHIC_ANOMALIES),
)


def monthly_refresh(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END,
                    spec: ScoringSpec = DEFAULT_SPEC, out_dir: str | None = None,
                    outbox: str | None = None, catalog: str | None = None) -> DataFrame:
    """Recompute the trend, product and anomaly reports, save them, then check for alerts.

    Each report overwrites its earlier copy, so a rerun (also after a stop at
    any point) leaves the same three reports. Reports go to
    ``out_dir`` (default: this job's folder in the shared directory), alerts to
    the one outbox of the location. The alert check reads the saved anomaly
    report and writes at most one outbox entry per month. Nations without an
    ISO code are logged and saved as ``unmapped_countries``. Returns one row
    per saved report with the number of rows written. The orders are
    de-duplicated once and written beside the reports; all three reports read
    that table, which is removed at the end.

    ``catalog`` names a schema written by
    :func:`ledgerlens.sources.layout.write_bucketed_tables`; the fact tables
    are then read bucketed by order key: de-duplicating them needs no shuffle,
    and the lines are joined where they lie. The orders, being fewer, are still
    shuffled to the lines after the join to their buyers.
    """
    t = Tables(spark, location, catalog)
    folder = out_dir or job_dir(spark, "refresh", location)
    staged = f"{folder}/staged_orders-{uuid.uuid4().hex}"
    stage_orders(t, start, end, staged)
    plans = {
        "revenue_trend": compute_revenue_trend(t, start, end),
        "product_revenue_by_country": compute_product_revenue(t, start, end),
        "geographic_anomalies": compute_scored_panel(t, start, end, spec),
    }

    def save_and_count(name: str, schema) -> tuple[str, int]:
        save_report(plans[name], f"{folder}/{name}")
        return name, load_report(spark, f"{folder}/{name}", schema).count()

    # The three reports are independent: submitting them from separate threads
    # lets Spark run their jobs side by side and keep every executor busy.
    try:
        with ThreadPoolExecutor(max_workers=len(REFRESHED)) as pool:
            counts = list(pool.map(lambda item: save_and_count(*item), REFRESHED))
    finally:
        remove_folder(spark, staged)
    saved_scores = load_report(spark, f"{folder}/geographic_anomalies", schemas.GEOGRAPHIC_ANOMALIES)
    warn_unmapped(saved_scores, folder)
    run_alert_check(saved_scores, outbox or outbox_path(spark, location))
    return spark.createDataFrame(counts, "report string, row_count bigint")
