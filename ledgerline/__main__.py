"""Run one job from the command line.

    python -m ledgerline star_revenue /data/feeds               # print the result
    python -m ledgerline silver_sales /data/feeds --out /data/silver_sales
    python -m ledgerline csv_warehouse_load /data/exports --root /data/warehouse --run-id nightly-7
    python -m ledgerline --list                                   # list the jobs

Uses the active Spark session (``spark-submit`` or ``pyspark`` settings apply).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from ledgerline import jobs
    from ledgerline.session import configure

    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Run one warehouse job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the feeds")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--root", help="folder of the warehouse, for jobs that load one")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="load time, for jobs that take one")
    parser.add_argument("--run-id", help="name of the run, to resume it after a stop")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in jobs.__all__:
            print(f"{name:36s} {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return 0
    if args.job not in jobs.__all__ or not args.source_dir:
        parser.error("give a job name from --list and the feed folder")

    job = getattr(jobs, args.job)
    given = {k: v for k in ("root", "as_of", "run_id") if (v := getattr(args, k)) is not None}
    unknown = set(given) - set(inspect.signature(job).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    spark = configure(SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate())
    result = job(spark, args.source_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
