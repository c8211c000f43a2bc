"""Command line: run a batch job or write a report.

    python -m gymledger billing-run --input IN --output OUT --period 2026-01
    python -m gymledger enrollment-merge --input IN --output OUT
    python -m gymledger report member_bills --input IN --output OUT/member_bills

Jobs write under --output as their documentation describes; ``report``
writes one report as Parquet.  Spark settings come from spark-submit or
SPARK_* environment variables as usual.
"""

from __future__ import annotations

import argparse
import sys

from gymledger.plans import jobs, reports
from gymledger.session import build_session

JOBS = {
    "billing-run": lambda s, a: jobs.billing_run(s, a.input, a.output, a.period),
    "enrollment-merge": lambda s, a: jobs.enrollment_merge(s, a.input, a.output),
    "incremental-rebill": lambda s, a: jobs.incremental_rebill(s, a.input, a.output),
    "schedule-publish": lambda s, a: jobs.schedule_publish(s, a.input, a.output),
    "quarantine-run": lambda s, a: jobs.quarantine_run(s, a.input, a.output),
    "snapshot-archive": lambda s, a: jobs.snapshot_archive(s, a.input, a.output, a.period),
    "csv-import": lambda s, a: jobs.csv_import(s, a.input, a.output),
    "statements": lambda s, a: jobs.write_statements(s, a.input, a.output),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gymledger", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(JOBS) + ["report"])
    parser.add_argument("name", nargs="?", help="report name (for 'report')")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="folder to write into")
    parser.add_argument("--period", default=None, help="billing period, e.g. 2026-01")
    args = parser.parse_args(argv)
    spark = build_session("gymledger")
    if args.command == "report":
        build = getattr(reports, args.name or "", None)
        if not callable(build):
            parser.error(f"unknown report: {args.name}")
        build(spark, args.input).write.mode("overwrite").parquet(args.output)
    else:
        if args.command in ("billing-run", "snapshot-archive") and not args.period:
            parser.error(f"{args.command} needs --period")
        result = JOBS[args.command](spark, args)
        if args.command in ("quarantine-run", "snapshot-archive", "csv-import"):
            result.show(truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
