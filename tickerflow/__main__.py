"""Command line: list the jobs, run one over a data folder, or write the reports from CSV files.

    python -m tickerflow list
    python -m tickerflow run ticker_performance_table /data/stocks
    python -m tickerflow run sector_trends_report /data/stocks --output /data/out/sector_trends
    python -m tickerflow reports --prices /data/prices/*.csv --companies /data/listings.csv

The data folder holds stock_prices.parquet, companies.parquet, price_lines.parquet and
company_lines.parquet. ``--output`` writes the result as Parquet to a folder that must not
exist yet. ``reports`` needs no tables: it writes the three text reports from the CSV files, replaces
those of an earlier run, and prints the folder of each.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs():
    from tickerflow import jobs

    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
            if name not in ("prices", "companies", "price_lines", "company_lines"):
                found[name] = fn
    return found


def _write_reports(prices: list[str], companies: list[str]) -> int:
    from pyspark.sql import SparkSession

    from tickerflow.plans.reports import REPORT_TABLES, reports_from_files

    spark = SparkSession.builder.appName("tickerflow reports").getOrCreate()
    counts = {r["job"]: r["count"] for r in reports_from_files(spark, prices, companies).groupBy("job").count().collect()}
    for job, table in REPORT_TABLES.items():
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
        print(f"{job}: {counts.get(job, 0)} lines in {location}")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickerflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    from_files = sub.add_parser("reports", help="write the three text reports from CSV files")
    from_files.add_argument("--prices", nargs="+", required=True, metavar="PATH", help="price files or folders")
    from_files.add_argument("--companies", nargs="+", required=True, metavar="PATH", help="company listing files or folders")
    args = parser.parse_args(argv)
    if args.command == "reports":
        return _write_reports(args.prices, args.companies)

    available = _jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m tickerflow list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickerflow {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
