"""Command line: run the daily refresh or one named job.

    python -m epimart refresh /data/landing
    python -m epimart job top_states_by_deaths /data/landing --show 10
    python -m epimart job county_year_summary /data/landing --output /data/out/counties

``refresh`` exits with status 1 when an error-level data check fails.  On a
cluster, submit this module with the package on the Python path (for example
``spark-submit --py-files epimart.zip epimart/__main__.py refresh /data/landing``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from epimart.plans import queries
from epimart.plans.pipeline import full_refresh
from epimart.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_")
                  and name != "store_for")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epimart")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="ingest, rebuild, publish and check")
    refresh.add_argument("data_dir")
    job = commands.add_parser("job", help="run one named job")
    job.add_argument("name", choices=job_names())
    job.add_argument("data_dir")
    job.add_argument("--output", help="write the result here as Parquet")
    job.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = build_session("epimart")
    if args.command == "refresh":
        result = full_refresh(spark, args.data_dir, queries.store_for(spark, args.data_dir),
                              raise_on_error=False)
        result.checks.orderBy("model", "column_name").show(truncate=False)
        return 0 if result.succeeded else 1
    df = getattr(queries, args.name)(spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
