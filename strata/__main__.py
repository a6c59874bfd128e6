"""Command line: run the warehouse refresh or one report as a Spark application.

    python -m strata refresh --delivery /landing/2027-01-09 --warehouse hdfs:///warehouse/retail
    python -m strata report orphan_references --tables /data/bronze --output /reports/orphans

On a cluster, ship the package with ``spark-submit --py-files strata.zip
strata/__main__.py ...`` and set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="delivery files to bronze, silver and gold")
    refresh.add_argument("--delivery", required=True, help="folder holding the six delivered CSV files")
    refresh.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    refresh.add_argument("--as-of", default=None, help="load time, default now (yyyy-MM-dd HH:mm:ss)")
    refresh.add_argument("--max-errors", type=int, default=10, help="rejected lines allowed per file")
    report = sub.add_parser("report", help="run one named report over a folder of raw tables")
    report.add_argument("name", help="report name, for instance orphan_references")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    report.add_argument("--output", required=True, help="Parquet folder to write the result to")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "refresh":
        from strata.plans import pipeline
        from strata.sources import Warehouse, read_delivery_files

        counts = pipeline.refresh_warehouse(
            read_delivery_files(spark, args.delivery),
            Warehouse(spark, args.warehouse),
            args.as_of,
            args.max_errors,
        )
        for name, rows in counts.items():
            print(f"{name}\t{rows}")
        return 0
    from strata.plans import reports

    job = getattr(reports, args.name, None)
    if job is None or args.name.startswith("_"):
        print(f"unknown report: {args.name}", file=sys.stderr)
        return 2
    job(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
