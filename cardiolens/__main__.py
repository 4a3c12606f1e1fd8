"""Run a job from the command line.

    python -m cardiolens list
    python -m cardiolens run JOB DATA_DIR OUT [--format parquet|csv]

``DATA_DIR`` holds the tables as ``<name>.parquet``; the job's result is written
to ``OUT``, which must not exist unless ``--replace`` is given.  The Spark session is taken from the
environment, so the same command runs locally or under ``spark-submit``
(pass ``cardiolens/__main__.py`` as the application file).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cardiolens.plans import jobs
from cardiolens.sources.csv import write_csv


def available() -> dict[str, object]:
    """Public jobs of ``cardiolens.plans.jobs``: functions taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardiolens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--replace", action="store_true", help="replace earlier output at OUT")
    args = parser.parse_args(argv)
    registry = available()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}{'  ' + doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"cardiolens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.out, replace=args.replace)
    else:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
