"""Run one job from the command line and store its result.

    python -m candlelake <job> <tables_dir> <output_path> [--format parquet]

``job`` is the name of a job in ``candlelake.plans`` (for example
``bronze_to_silver_batch``, ``final_candles`` or ``load_hours_backfill``);
``--list`` prints them.  The session must name a shared folder in
``spark.checkpoint.dir`` for jobs that write intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from candlelake.plans import candles, frames, gold, lake, quality, silver, universe

MODULES = [silver, candles, gold, universe, frames, quality, lake]


def jobs() -> dict:
    """Every public job: functions of (spark, tables_dir) defined in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candlelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.tables_dir and args.output):
        parser.error(f"unknown job or missing paths; jobs: {', '.join(sorted(available))}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"candlelake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
