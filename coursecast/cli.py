"""Command line entry: run one job over a folder of tables.

    python -m coursecast.cli list
    python -m coursecast.cli run build_category_summary /data/platform --show 20
    python -m coursecast.cli run score_proposals /data/platform --output /data/out/scores
    python -m coursecast.cli run dashboard_kpis /data/platform --param 'categories=["Data Science"]' --show 1

Jobs are the public functions of the ``plans`` and ``streaming`` modules that
take (spark, data_dir).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from coursecast.plans import analysis, catalog, profiling, quality, reports, scoring, summaries, training
from coursecast.streaming import proposals as proposal_streams
from coursecast.streaming import purchases as purchase_streams

MODULES = (summaries, reports, quality, profiling, analysis, training, scoring, catalog, purchase_streams,
           proposal_streams)


def jobs() -> dict:
    """Public functions taking (spark, data_dir, ...) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", "pyspark.sql.DataFrame"):
                found[name] = fn
    return found


def parse_params(items: list[str]) -> dict:
    """NAME=VALUE pairs; values are JSON when they parse (lists, numbers), else text."""
    params = {}
    for item in items:
        name, _, raw = item.partition("=")
        try:
            params[name] = json.loads(raw)
        except json.JSONDecodeError:
            params[name] = raw
    return params


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="coursecast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: the environment's")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="a job parameter; VALUE is read as JSON when it parses, else as text")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from coursecast.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir, **parse_params(args.param))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
