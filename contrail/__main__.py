"""Run one job from the command line.

    python -m contrail <job> <data_dir> [--master local[*]] [--show N] [--save PATH]

``<job>`` is the name of a job function in one of the ``contrail.plans``
modules (for example ``monthly_punctuality``); ``<data_dir>`` holds the input
tables as ``<table>.parquet``.  The result is shown, or saved as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import contrail.plans
from contrail.session import build_session


def find_job(name: str):
    """The job function ``name`` from the plans modules."""
    for info in pkgutil.iter_modules(contrail.plans.__path__):
        module = importlib.import_module(f"contrail.plans.{info.name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail", description="Run a contrail job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--save", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master, f"contrail-{args.job}", args.shuffle_partitions)
    result = job(spark, args.data_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
