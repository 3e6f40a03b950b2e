"""Command line: run jobs over delivered tables and read reports from a warehouse.

List the jobs, or run one over a folder of delivered tables:

    python -m eodlake list
    python -m eodlake run monthly_performance /data/eod --out /data/out/monthly
    python -m eodlake run top_performers /data/eod --show 15

Keep a warehouse: rebuild its marts, then read reports from them:

    python -m eodlake refresh /data/eod /data/warehouse
    python -m eodlake report top_performers /data/warehouse
"""

from __future__ import annotations

import argparse
import sys

from eodlake.plans import analytics, pipeline
from eodlake.plans.warehouse import Warehouse
from eodlake.sources.deliveries import read_deliveries


def jobs() -> dict:
    found = {}
    for module in (pipeline, analytics):
        for name in dir(module):
            if name.endswith("_job"):
                found[name.removesuffix("_job")] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eodlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding bar_files, bar_lines and sector_map Parquet tables")
    refresh = sub.add_parser("refresh", help="rebuild and check all marts of a warehouse")
    refresh.add_argument("root", help="folder holding the delivered tables")
    refresh.add_argument("warehouse", help="folder of the stored tables")
    report = sub.add_parser("report", help="a dashboard report from the stored marts")
    report.add_argument("report", choices=pipeline.DASHBOARD_REPORTS)
    report.add_argument("warehouse", help="folder of the stored tables")
    for command in (run, refresh, report):
        command.add_argument("--out", help="write the result here as Parquet, replacing earlier files")
        command.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        lines = []
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            lines.append(f"{name:28s} {doc[0] if doc else ''}")
        sys.stdout.write("\n".join(lines) + "\n")
        return 0
    if args.command == "run" and args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m eodlake list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eodlake-{args.command}").getOrCreate()
    if args.command == "run":
        result = table[args.job](spark, args.root)
    elif args.command == "refresh":
        result = pipeline.run_full_refresh(spark, read_deliveries(spark, args.root), Warehouse(spark, args.warehouse))
    else:
        result = pipeline.stored_report(Warehouse(spark, args.warehouse), args.report)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
