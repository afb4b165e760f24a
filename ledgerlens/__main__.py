"""Command line: run the monthly refresh or one report over a table folder.

    python -m ledgerlens refresh /data/sales [--out /shared/reports] [--catalog SCHEMA]
    python -m ledgerlens report revenue_trend /data/sales [--out /shared/reports]
    python -m ledgerlens alert /data/sales [--report /shared/reports/geographic_anomalies]
    python -m ledgerlens bucket /data/sales SCHEMA /shared/bucketed --buckets 4096

Use it as the application of ``spark-submit``; the session takes its master
and settings from the submit command.
"""

from __future__ import annotations

import argparse

from ledgerlens.plans import alerts, geography, products, refresh, trend
from ledgerlens.session import build_session
from ledgerlens.sources.layout import write_bucketed_tables

REPORTS = {
    "revenue_trend": trend.revenue_trend,
    "fulfillment_metrics": trend.fulfillment_metrics,
    "product_revenue_by_country": products.product_revenue_by_country,
    "geographic_anomalies": geography.geographic_anomalies,
    "geographic_revenue": geography.geographic_revenue,
    "customer_segments": geography.customer_segments,
    "top_customers": geography.top_customers,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="recompute the monthly reports and check for alerts")
    run.add_argument("location")
    run.add_argument("--out")
    run.add_argument("--catalog")
    one = commands.add_parser("report", help="compute and save one report")
    one.add_argument("name", choices=sorted(REPORTS))
    one.add_argument("location")
    one.add_argument("--out")
    check = commands.add_parser("alert", help="publish the latest month's severe anomalies to the outbox")
    check.add_argument("location")
    check.add_argument("--report", help="the saved anomaly report; recomputed when not given")
    check.add_argument("--outbox")
    layout = commands.add_parser("bucket", help="write the bucketed layout of the base tables")
    layout.add_argument("location")
    layout.add_argument("schema")
    layout.add_argument("folder")
    layout.add_argument("--buckets", type=int, default=1024)
    args = parser.parse_args(argv)

    spark = build_session(None, app_name=f"ledgerlens-{args.command}")
    if args.command == "refresh":
        refresh.monthly_refresh(spark, args.location, out_dir=args.out, catalog=args.catalog).show(truncate=False)
    elif args.command == "report":
        print(REPORTS[args.name](spark, args.location, out_dir=args.out).count(), "rows saved")
    elif args.command == "alert":
        alerts.severe_alert_check(spark, args.location, report=args.report, outbox=args.outbox).show(truncate=False)
    else:
        write_bucketed_tables(spark, args.location, args.schema, args.folder, args.buckets)


if __name__ == "__main__":
    main()
