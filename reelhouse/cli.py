"""Command line: run a job over a folder of source tables, e.g. from spark-submit.

    python -m reelhouse list
    python -m reelhouse refresh /lake/rentals [--schema dssa]
    python -m reelhouse run daily_active_customers /lake/rentals --output /lake/reports/daily [--mode replace]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelhouse.plans import (
    approx,
    blocks,
    current,
    customers,
    definitions,
    films,
    incremental,
    lake,
    models,
    operations,
    quality,
    reconcile,
    refresh,
    reports,
    sequences,
    star,
)
from reelhouse.session import apply_recommended_conf
from reelhouse.sinks.writes import write_folder
from reelhouse.sources.tables import parquet_sources
from reelhouse.streaming import rentals

MODULES = (
    star, refresh, definitions, current, customers, incremental, lake, reports, sequences,
    approx, reconcile, quality, films, models, operations, blocks, rentals,
)


def jobs() -> dict:
    """Every function of (spark, source folder) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            own = callable(fn) and getattr(fn, "__module__", None) == module.__name__
            if own and not name.startswith(("_", "build")):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[: code.co_argcount] == ("spark", "source_dir"):
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` and run the chosen command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    ref = sub.add_parser("refresh", help="full refresh of the star schema")
    ref.add_argument("source")
    ref.add_argument("--schema", default="dssa")
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job")
    run.add_argument("source")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--mode", default="replace", choices=["replace", "append", "fail"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"reelhouse {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "refresh":
        warehouse = refresh.default_warehouse(spark, args.schema)
        refresh.refresh_star(parquet_sources(spark, args.source), warehouse).show()
        return 0
    table = jobs().get(args.job)
    if table is None:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    result = table(spark, args.source)
    if args.output:
        write_folder(result, args.output, args.mode)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
