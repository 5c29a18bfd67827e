"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files meadow.zip meadow/__main__.py <job> <data_dir> <output_path>
    python -m meadow --list

Jobs are the public functions of ``meadow.plans`` modules that take
``(spark, data_dir)``; the session comes from ``spark-submit`` or the
local defaults, and ``spark.checkpoint.dir`` names the shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import meadow.plans


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the plans modules, by name."""
    jobs = {}
    for info in pkgutil.iter_modules(meadow.plans.__path__):
        module = importlib.import_module(f"meadow.plans.{info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ != module.__name__ or name.startswith("_"):
                continue
            parameters = list(inspect.signature(function).parameters)
            returns = inspect.signature(function).return_annotation
            if parameters[:2] == ["spark", "data_dir"] and returns in (DataFrame, "DataFrame"):
                jobs[name] = function
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meadow", description="Run a meadow job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a listed job, a data folder and an output path")
    spark = SparkSession.builder.appName(f"meadow {args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
