"""Command line: run the daily job, or one query, against a folder of landed tables.

    python -m gridwx daily --landed /data/landed --state /data/state
    python -m gridwx query daily_detail --landed /data/landed --out /data/out/daily --format csv
    python -m gridwx query period_kpis --state /data/state --start 2025-01-01 --end 2025-03-31
    python -m gridwx list

With ``--state`` a dashboard query reads the gold tables that the daily job keeps there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gridwx.plans import jobs, stored


def _queries() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and hasattr(fn, "__wrapped__")
            and inspect.signature(fn.__wrapped__).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridwx")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="land new documents, refresh silver and gold, gate, export")
    daily.add_argument("--landed", required=True, help="folder with the landed tables")
    daily.add_argument("--state", required=True, help="folder holding raw, silver, gold, quality and export")
    query = sub.add_parser("query", help="run one query and write its result")
    query.add_argument("name")
    where = query.add_mutually_exclusive_group(required=True)
    where.add_argument("--landed", help="folder with the landed tables")
    where.add_argument("--state", help="state folder of the daily job (dashboard queries)")
    for option in ("area", "start", "end"):
        query.add_argument(f"--{option}", help="for queries of one area or period")
    query.add_argument("--out", help="output folder (default: print the first rows)")
    query.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from gridwx.plans.refresh import daily_refresh
    from gridwx.session import build_session
    from gridwx.sources.tables import Landed

    spark = build_session()
    if args.command == "daily":
        t = Landed(spark, args.landed)
        _, report, exported = daily_refresh(spark, t.raw_feed_documents, t.weather_sites, t.grid_areas, args.state)
        for r in report.collect():
            print(f"{r.table_name}.{r.check_name}: {r.status} ({r.failures})")
        print("exported" if exported else "not exported: an error rule failed")
        return 0 if exported else 1
    queries = stored.QUERIES if args.state else _queries()
    if args.name not in queries:
        print(f"unknown query {args.name}; see 'python -m gridwx list'", file=sys.stderr)
        return 2
    chosen = {k: v for k in ("area", "start", "end") if (v := getattr(args, k)) is not None}
    df = queries[args.name](spark, args.state or args.landed, **chosen)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
