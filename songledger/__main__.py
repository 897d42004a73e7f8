"""Run one job from the command line and store its result.

    python -m songledger registrations.registration_warnings /data/tables /data/out/warnings --format csv
    spark-submit --py-files songledger.zip songledger/__main__.py matching.fuzzy_match_usage \
        <tables folder> <output folder>

The job is ``<module>.<function>`` of :mod:`songledger.plans`; it reads the
tables (``<name>.parquet``) of the given folder and its result is written to
the output path.
"""

from __future__ import annotations

import argparse
import importlib

from songledger.session import build_session


def resolve(name: str):
    module, _, function = name.partition(".")
    if not function:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"songledger.plans.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function!r} in songledger.plans.{module}")
    return job


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="songledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of songledger.plans")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"songledger {args.job}")
    result = job(spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
