"""Command line: run one job over a folder of fund tables.

    python -m fundlake list
    python -m fundlake run best_fund_report /data/funds --show 20
    python -m fundlake run price_reconciliation /data/funds --out /data/out/recon
    python -m fundlake reports /landing/statements /data/funds

``run`` uses the active Spark session when there is one (spark-submit), or
a local session otherwise.  ``--out`` writes the result as Parquet to a
new folder; an existing folder is left alone and the command fails.
``reports`` loads a folder of statement CSV files, publishes and exports both
reports with the market data of the second folder, and prints the
reconciliation.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fundlake.plans import loading, reports, stored_reconciliation, streams

MODULES = (reports, loading, stored_reconciliation, streams)


def jobs() -> dict:
    """Every job function ``run_<name>(spark, folder)`` by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder with one Parquet file per table")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    both = sub.add_parser("reports", help="report on a folder of statement CSV files")
    both.add_argument("landing", help="folder of statement files")
    both.add_argument("folder", help="folder with the market-data tables")
    both.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.command == "run" and args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m fundlake list'")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from fundlake.session import local_session

        spark = local_session()
    if args.command == "reports":
        loading.reports_from_folder(spark, args.landing, args.folder).show(args.show, truncate=False)
        return 0
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
