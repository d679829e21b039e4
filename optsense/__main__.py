"""Command line: run one catalog query over a data folder and write or show its result.

    python -m optsense daily_sentiment /data/options --out /data/out/daily_sentiment
    python -m optsense --list

The data folder holds ``option_quotes.parquet`` and ``market_phases.parquet`` (and
``underlyings.parquet`` for the sector rollup). Written and checkpointed tables go under the
session's ``spark.checkpoint.dir``; set it to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from optsense.plans import catalog


def available() -> dict:
    """Catalog queries by name: public functions taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="python -m optsense", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite mode)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error("give a query from --list and a data folder")
    spark = SparkSession.builder.appName(f"optsense {args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
