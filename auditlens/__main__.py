"""Command line: run one job over an export folder and save its result, or
write the report files for a day or a date range.

    spark-submit --py-files auditlens.zip -m auditlens run slowest_api_calls /exports/latest --as-of 2024-03-16 --output /out/slow_calls
    spark-submit ... -m auditlens report /exports/latest /reports --first-day 2024-03-01 --last-day 2024-03-31 --base https://app.example.org

``python -m auditlens list`` prints the job names. The password of a database is
read from the environment variable AUDITLENS_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from auditlens import jobs
from auditlens.plans import daily
from auditlens.schemas import SCHEMAS
from auditlens.session import build_session
from auditlens.sources.database import DURATIONS, Database
from auditlens.sources.tables import read_tables

PARAMETERS = ("as_of", "first_day", "last_day", "base", "server_url", "min_seconds", "gap_minutes", "statement", "release", "progress")


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and "logs" not in inspect.signature(fn).parameters
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="auditlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="export folder holding <table>.parquet")
    run.add_argument("--output", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    report = sub.add_parser("report", help="write section files and pages for a day or a range (resumable)")
    report.add_argument("folder")
    report.add_argument("out_dir")
    report.add_argument("--replace", action="store_true", help="compute dates that are already written again")
    database = sub.add_parser("database-report", help="write yesterday's report straight from the application's database")
    database.add_argument("url", help="JDBC URL")
    database.add_argument("out_dir")
    database.add_argument("--durations", default="mysql", choices=sorted(DURATIONS), help="how the slow log keeps its durations")
    database.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of Spark's JDBC source, e.g. driver or user")
    database.add_argument("--table", action="append", default=[], metavar="NAME=VALUE", help="what a table is called there")
    load = sub.add_parser("load", help="load an export into clean tables; what is stored already is not added again")
    load.add_argument("folder")
    load.add_argument("warehouse")
    for p in (run, report, database):
        for name in PARAMETERS:
            p.add_argument("--" + name.replace("_", "-"), dest=name)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(app_name=f"auditlens {args.command}")
    if args.command == "database-report":
        options = dict(text.split("=", 1) for text in args.option)
        if password := os.environ.get("AUDITLENS_DB_PASSWORD"):
            options["password"] = password
        source = Database(args.url, options, dict(text.split("=", 1) for text in args.table), args.durations)
        daily.run_database_report(spark, source, args.out_dir, args.as_of, args.base or "", args.server_url or "").count()
        return 0
    if args.command == "load":
        for name in SCHEMAS:
            print(f"{name}: {getattr(jobs, f'load_{name}')(spark, args.folder, args.warehouse).count()} rows")
        return 0
    if args.command == "run":
        fn = getattr(jobs, args.job)
        accepted = inspect.signature(fn).parameters
        kwargs = {k: getattr(args, k) for k in PARAMETERS if getattr(args, k) is not None and k in accepted}
        for key in ("min_seconds", "gap_minutes"):
            if key in kwargs:
                kwargs[key] = int(kwargs[key])
        fn(spark, args.folder, **kwargs).write.mode("overwrite").format(args.format).save(args.output)
        return 0
    tables = read_tables(spark, args.folder)
    if args.first_day or args.last_day:
        lo, hi = jobs.default_range(spark, args.folder, jobs.ALL_LOGS, args.first_day, args.last_day)
        written = daily.run_daily_report_range(spark, tables, args.out_dir, lo, hi, args.base or "", args.server_url or "", replace=args.replace)
        print(f"wrote {len(written)} report dates")
    else:
        as_of = jobs.default_as_of(spark, args.folder, jobs.ALL_LOGS, args.as_of)
        daily.run_daily_report(spark, tables, args.out_dir, as_of, args.base or "", args.server_url or "")
    return 0


if __name__ == "__main__":
    sys.exit(main())
