"""Run one job over a folder of tables and write its result.

    python -m barworks list
    python -m barworks run latest_bars_with_indicators /data/warehouse /data/out/latest --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from barworks.plans import (bars, chat, history, lake, models, monitoring, provider, questions, refresh, reports, requests,
                            vectors, warehouse)

MODULES = [bars, requests, provider, lake, chat, vectors, models, questions, refresh, warehouse, monitoring, reports, history]


def jobs() -> dict:
    """Every public ``job(spark, tables_dir, ...)`` of the plans modules, by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="barworks")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    from barworks.session import build_session
    spark = build_session(master=args.master)
    df = registry[args.job](spark, args.tables_dir)
    writer = df.write  # the output folder must not exist yet
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
