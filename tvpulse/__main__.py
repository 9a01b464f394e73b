"""Run a job from the command line: ``python -m tvpulse <job> <data root> [options]``.

The job is looked up by name in the plan modules. Its result is shown (the
first N rows) or written as Parquet. Spark settings come from the usual
places (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tvpulse.config import months_pair
from tvpulse.plans import classification, insights, quality, search, sharing, streams, viewing, warehouse

_MODULES = (viewing, search, classification, warehouse, sharing, insights, quality, streams)


def find_job(name: str):
    """The job function of that name in the plan modules."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tvpulse", description="Run a tvpulse job over a data folder.")
    parser.add_argument("job", help="job name, for example content_interactions_fact")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--start", help="first day, for jobs over viewing days (YYYY-MM-DD)")
    parser.add_argument("--end", help="last day, for jobs over viewing days")
    parser.add_argument("--months", nargs=2, metavar=("BEFORE", "AFTER"), help="months to compare, for jobs over search periods (YYYYMM)")
    args = parser.parse_args(argv)
    settings = {name: getattr(args, name) for name in ("start", "end") if getattr(args, name)}
    if args.months:
        settings["periods"] = months_pair(*args.months)
    job = find_job(args.job)
    unknown = settings.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    # A command-line run is a batch job: no web UI is started.
    session = spark or (
        SparkSession.builder.appName(f"tvpulse-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    result = job(session, args.root, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
