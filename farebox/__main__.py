"""Run one ready-made job over a folder of Parquet tables.

    python -m farebox trips_report /data/landed --out /data/out/trips_report
    python -m farebox --list

Without ``--out`` the first rows are printed.  The session comes from the
usual Spark configuration (``spark-submit`` options or spark-defaults).
"""

from __future__ import annotations

import argparse
import sys

from farebox.jobs import analytics, models, players, quality, sources, trips, warehouse, windows

MODULES = [trips, quality, players, sources, windows, warehouse, analytics, models]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. trips_report")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a known job name and a data folder (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
