"""Run one job from the command line and write its result as Parquet.

    python -m souk city_revenue /data/store /data/out/city_revenue
    python -m souk --list
    spark-submit --py-files souk.zip souk/__main__.py city_revenue /data/store /data/out

The master and resources come from spark-submit or the session defaults; the
output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from souk import jobs
from souk.session import build_session


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="souk", description="Run one store job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder of the <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"souk-{args.job}")
    registry[args.job](spark, args.tables).write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
