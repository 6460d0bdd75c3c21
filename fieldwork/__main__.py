"""Command line: run one job over a folder of Parquet tables and write its result.

    python -m fieldwork list
    python -m fieldwork run attendance_report /data/warehouse /data/out/attendance_report [--format csv]

A job name is any ``(spark, data_dir)`` function of the plan modules.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldwork.plans import attendance, cases, geofence, mobility, models, passengers, ratings

PLAN_MODULES = [attendance, cases, geofence, mobility, models, passengers, ratings]


def table_jobs() -> dict:
    """Public functions taking exactly (spark, data_dir), by name."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name.removesuffix("_from_tables")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldwork", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from fieldwork.session import build_session

    spark = build_session(f"fieldwork-{args.job}")
    writer = jobs[args.job](spark, args.data_dir).write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
