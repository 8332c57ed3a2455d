"""Command line: run a load, a report refresh, the daily run or any report.

Examples (``spark-submit`` works the same way with ``-m`` replaced by the
path of this file)::

    python -m shoptrail report page_popularity --tables /data/shop --out /data/out/page_popularity
    python -m shoptrail ingest --tables /data/shop --store /data/raw
    python -m shoptrail ingest --views /landing/views --transactions /landing/transactions --store /data/raw
    python -m shoptrail refresh --tables /data/shop --reports /data/reports
    python -m shoptrail daily --tables /data/shop --work /data/daily

``--tables`` is a folder holding ``page_views.parquet``,
``shop_transactions.parquet`` and ``landing_lines.parquet``.  Reports are
written as Parquet (``--format csv`` for CSV with a header).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from shoptrail.plans import activity, approximate, journeys, navigation, purchases, quality, recommendations, reports, visits

    out = {}
    for module in (reports, activity, purchases, navigation, quality, approximate, visits, journeys, recommendations):
        for attr in dir(module):
            if attr.startswith("run_"):
                out[attr[len("run_"):]] = getattr(module, attr)
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job and return the exit code."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="compute one report and write it")
    rep.add_argument("name", help="report name, e.g. page_popularity; 'list' prints all names")
    rep.add_argument("--tables", required=False)
    rep.add_argument("--out", required=False)
    rep.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    ing = sub.add_parser("ingest", help="append every delivered file of the landing table to the raw stores")
    ing.add_argument("--tables", help="folder with the landing table; or give --views and --transactions")
    ing.add_argument("--views", help="CSV files of page views: a file, folder or pattern")
    ing.add_argument("--transactions", help="CSV files of transactions")
    ing.add_argument("--store", required=True)
    ing.add_argument("--fail-on-reject", action="store_true")

    ref = sub.add_parser("refresh", help="recompute and replace the four report tables")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--reports", required=True)
    ref.add_argument("--keep-schema", action="store_true")

    day = sub.add_parser("daily", help="load new files once, then refresh the reports")
    day.add_argument("--tables", required=True)
    day.add_argument("--work", required=True)

    args = parser.parse_args(argv)
    if args.command == "report" and args.name == "list":
        print("\n".join(sorted(_reports())))
        return 0

    spark = SparkSession.builder.appName(f"shoptrail-{args.command}").getOrCreate()
    from shoptrail.plans import loads, scheduled
    from shoptrail.sources import sinks, stores

    if args.command == "report":
        runners = _reports()
        if args.name not in runners or not args.tables or not args.out:
            parser.error("report needs a known name, --tables and --out")
        df = runners[args.name](spark, args.tables)
        if args.format == "csv":
            sinks.csv_export(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    elif args.command == "ingest":
        if args.views and args.transactions:
            result = loads.ingest_csv_files(spark, args.views, args.transactions, args.store, fail_on_reject=args.fail_on_reject)
        elif args.tables:
            result = loads.ingest_landing_files(
                stores.landing_lines(spark, args.tables), args.store, fail_on_reject=args.fail_on_reject
            )
        else:
            parser.error("ingest needs --tables, or --views and --transactions")
        print(f"rejected lines: {result['rejected']}")
    elif args.command == "refresh":
        stamp = loads.refresh_reports(
            stores.page_views(spark, args.tables), stores.shop_transactions(spark, args.tables), args.reports,
            keep_schema=args.keep_schema,
        )
        print(f"reports stamped {stamp.isoformat()}")
    elif args.command == "daily":
        scheduled.daily_load_and_report(spark, args.tables, args.work)
    return 0


if __name__ == "__main__":
    sys.exit(main())
