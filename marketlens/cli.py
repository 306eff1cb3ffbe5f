"""Run one report or check over a folder of marketplace tables and store its result.

    spark-submit --py-files marketlens.zip marketlens/__main__.py top_products /data/market /reports/top_products
    python -m marketlens --list

The result is written as Parquet (or headed CSV with ``--format csv``) to a new output folder; an existing folder
is an error, never overwritten. Parameters of a report are passed as ``--param name=value`` (true or false,
integers, decimals and text).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from marketlens.model import JOBS

_MODULES = (
    "marketlens.operators.quality",
    "marketlens.operators.summary",
    "marketlens.operators.facts",
    "marketlens.operators.sales",
    "marketlens.operators.customers",
    "marketlens.operators.sellers",
    "marketlens.operators.products",
    "marketlens.operators.operations",
    "marketlens.operators.posting",
    "marketlens.operators.approximate",
    "marketlens.models.segments",
    "marketlens.models.returns",
    "marketlens.models.forecast",
)


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def load_jobs() -> dict:
    for module in _MODULES:
        importlib.import_module(module)
    return dict(sorted(JOBS.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description="Run a marketplace report with Spark.")
    parser.add_argument("job", nargs="?", help="report or check name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--param", action="append", default=[], help="report parameter as name=value")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = load_jobs()
    if args.list or not args.job:
        for name, job in jobs.items():
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables or not args.output:
        parser.error("give a job from --list, a tables folder and an output folder")
    params = dict(item.split("=", 1) for item in args.param)
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0
