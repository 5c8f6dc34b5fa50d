"""Run one named query over a folder of tables and write its result.

    python -m spindle --list
    python -m spindle top_revenue_category /data/store /out/top_revenue --format json

On a cluster, launch the same module with ``spark-submit`` so the session
picks up the cluster's master and settings.
"""

from __future__ import annotations

import argparse
import inspect

from spindle.plans import queries
from spindle.session import build_session


def _named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> None:
    available = _named_queries()
    parser = argparse.ArgumentParser(prog="python -m spindle", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(available)))
        return
    if not (args.query and args.base_dir and args.out_dir):
        parser.error("query, base_dir and out_dir are required")
    if args.query not in available:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.query](spark, args.base_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.out_dir)


if __name__ == "__main__":
    main()
