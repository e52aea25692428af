"""Command line: run one job over a folder of tables and save its result.

    spark-submit --py-files barsmith.zip -m barsmith enrich_series /data/tables /data/out/enriched
    python -m barsmith sma_report /data/tables /data/out/sma --master local[8]
    python -m barsmith daily_session_run /data/tables /data/out/day --set date=2025-10-20 --set folder=/data/published

The result is written as Parquet (``--format`` chooses another file format);
jobs that publish tables also leave them in their ``folder`` or under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from barsmith.plans import jobs
from barsmith.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def job_parameters(job: Callable, given: list[str]) -> dict[str, str | int]:
    """Parameters of ``job`` from ``name=value`` texts, in the type of their defaults."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    named = dict(item.split("=", 1) for item in given)
    if unknown := sorted(named.keys() - defaults.keys()):
        raise ValueError(f"{job.__name__} takes {', '.join(defaults) or 'no parameters'}, not {', '.join(unknown)}")
    return {name: type(defaults[name])(value) for name, value in named.items()}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="barsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="parameter of the job, such as date, minute, symbol, zone or folder")
    args = parser.parse_args(argv)
    parameters = job_parameters(registry[args.job], args.set)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"barsmith-{args.job}", args.master, **conf)
    result = registry[args.job](spark, args.tables, **parameters)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
