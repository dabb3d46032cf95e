"""Run one job from the command line.

    python -m tablekit list
    python -m tablekit run trips.daily_top_stations /data/tables --show 20
    python -m tablekit run rides.ride_trends /data/tables --out /data/out/ride_trends --format parquet

A job name is ``<module>.<job>`` from ``tablekit.plans`` (the ``_job`` suffix
is optional). The job reads its tables from the data folder; its result is
shown, or written to ``--out`` with Spark's writer.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import tablekit.plans


def available_jobs() -> dict[str, object]:
    """Every job of ``tablekit.plans`` by ``<module>.<name>``."""
    jobs = {}
    for info in pkgutil.iter_modules(tablekit.plans.__path__):
        module = importlib.import_module(f"tablekit.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[f"{info.name}.{name[:-4]}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablekit", description="Run a tablekit job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="<module>.<job>, for example trips.daily_top_stations")
    run.add_argument("data_dir", help="folder with one Parquet file per table")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", help="output format for --out (parquet, csv, json)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:45s} {summary}")
        return
    name = args.job.removesuffix("_job")
    if name not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tablekit list'")
    spark = SparkSession.builder.appName(f"tablekit {name}").getOrCreate()
    result = jobs[name](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
