"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m loomline``.

Examples::

    spark-submit -m loomline nightly-refresh --landing s3://bus/landing --dest s3://lake/current
    python -m loomline full-load --landing /data/landing --dest /data/current
    python -m loomline backfill --landing /data/landing --dest /data/current --entity work_log \\
        --from-day 2026-12-20 --to-day 2026-12-24
    python -m loomline stream-upsert --landing /data/landing --dest /data/current --entity users \\
        --checkpoint /data/checkpoints/users --continuous

Each command prints one line per written table or view with its row count.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from loomline.entities import ENTITIES, entity
from loomline.plans import loads, refresh
from loomline.plans.publishing import PUBLIC_SCHEMA
from loomline.sources.tables import CurrentTables
from loomline.streaming.upsert import run_stream_upsert


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loomline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    nightly = sub.add_parser("nightly-refresh", help="refresh the six tables, check keys, publish the reports")
    nightly.add_argument("--as-of", default=None, help="run instant (UTC, ISO text); default now")

    full = sub.add_parser("full-load", help="rebuild the six tables from every landing message")
    full.add_argument("--as-of", default=None, help="only messages inserted by this instant")

    backfill = sub.add_parser("backfill", help="re-merge a range of landing days, rewriting changed days only")
    backfill.add_argument("--entity", choices=sorted(ENTITIES), required=True)
    backfill.add_argument("--from-day", required=True)
    backfill.add_argument("--to-day", required=True)

    stream = sub.add_parser("stream-upsert", help="keep one table current from arriving landing files")
    stream.add_argument("--entity", choices=sorted(ENTITIES), required=True)
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    stream.add_argument("--continuous", action="store_true", help="keep running (default: stop when caught up)")

    for command in (nightly, full, backfill, stream):
        command.add_argument("--landing", required=True, help="folder holding landing_<entity>.parquet")
        command.add_argument("--dest", required=True, help="root folder of the current-state tables")
        command.add_argument("--schema", default=None, help="catalog schema of the tables; default derived from --dest")
    nightly.add_argument("--public-schema", default=PUBLIC_SCHEMA, help="catalog schema of the published reports")
    return parser


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _print_counts(store: CurrentTables) -> None:
    for name, ent in ENTITIES.items():
        table = store.current(name)
        if table is not None:
            print(f"table {name} {table.count()}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loomline {args.command}").getOrCreate()
    store = CurrentTables(spark, args.dest, args.schema)
    if args.command == "nightly-refresh":
        as_of = args.as_of or _now()
        counts = refresh.nightly_refresh(
            spark, args.landing, args.dest, as_of, table_schema=args.schema, public_schema=args.public_schema
        )
        for row in counts.collect():
            print(f"{row.step} {row.name} {row.n_rows}")
    elif args.command == "full-load":
        loads.run_full_loads(spark, args.landing, store, as_of=args.as_of)
        _print_counts(store)
    elif args.command == "backfill":
        loads.run_backfill(spark, args.landing, store, args.entity, args.from_day, args.to_day)
        _print_counts(store)
    elif args.command == "stream-upsert":
        query = run_stream_upsert(
            spark, args.landing, args.entity, store, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()
        table = store.current(args.entity)
        print(f"table {args.entity} {0 if table is None else table.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
