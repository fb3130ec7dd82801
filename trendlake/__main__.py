"""Command line: run one query or job over a folder of landing tables, or the daily refresh.

    python -m trendlake list
    python -m trendlake run popular_categories --tables /data/landing --show 20
    python -m trendlake run tag_frequency --tables /data/landing --out /data/reports/tags --param k=50
    python -m trendlake explain popular_categories --tables /data/landing
    python -m trendlake refresh --landing /data/files --lake /data/lake
    python -m trendlake catch-up --landing /data/files --lake /data/lasting
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import functions as F

from trendlake.plans import catch_up, jobs, queries
from trendlake.session import build_session


def registry() -> dict:
    """Every public (spark, base_dir) query and job of the library, by name."""
    found = {}
    for module in (queries, jobs, catch_up):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            given = [param for param, about in params.items() if about.default is about.empty]
            if fn.__module__ == module.__name__ and given == ["spark", "base_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def _param(text: str):
    key, _, value = text.partition("=")
    for cast in (int, float):
        try:
            return key, cast(value)
        except ValueError:
            pass
    return key, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list queries and jobs")
    run = sub.add_parser("run", help="run a query or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet landing tables")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--param", action="append", default=[], help="key=value parameter of the query")
    run.add_argument("--master", default=None)
    explain = sub.add_parser("explain", help="print the physical plan of a query")
    explain.add_argument("name")
    explain.add_argument("--tables", required=True)
    explain.add_argument("--param", action="append", default=[])
    explain.add_argument("--master", default=None)
    for name, text in (("refresh", "rebuild the tables of a lake from all landed files"),
                       ("catch-up", "take files that landed since the last run into a lasting lake")):
        job = sub.add_parser(name, help=text)
        job.add_argument("--landing", required=True, help="folder holding videos/, raw/ and categories/")
        job.add_argument("--lake", required=True, help="folder that keeps the tables")
        job.add_argument("--database", default="trendlake", help="catalog database of the tables")
        job.add_argument("--show", type=int, default=20)
        job.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "catch-up":
        spark, lake = build_session(args.master), jobs.Lake(args.lake, args.database)
        run = catch_up.catch_up_from_files(spark, args.landing, lake)
        if run is None:
            print("nothing new")
        else:
            catch_up.run_effects(spark, lake).where(F.col("run") == run).show(args.show)
        return
    if args.command == "refresh":
        lake = jobs.Lake(args.lake, args.database)
        jobs.refresh_from_files(build_session(args.master), args.landing, lake).show(args.show, truncate=60)
        return
    known = registry()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    df = known[args.name](spark, args.tables, **dict(_param(p) for p in args.param))
    if args.command == "explain":
        df.explain("formatted")
        return
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
