"""Command line for scheduled refreshes and checks, for ``spark-submit`` or ``python -m``.

    python -m mirrorkit.cli refresh-group --source DIR --target NS --schedule DIR --group hourly
    python -m mirrorkit.cli refresh-table --source DIR --target NS --table shop_order [--chunk-rows N --key order_id]
    python -m mirrorkit.cli check --source DIR --target NS --table shopper
    python -m mirrorkit.cli run-script --target NS --scripts DIR

Sources are folders of ``<table>.parquet``; the target is a catalog namespace kept under the
session's ``spark.checkpoint.dir`` unless it exists already. Each command prints its report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.sinks import Target
from mirrorkit.plans.script_run import run_sql_scripts
from mirrorkit.plans.sync import report_frame, sync_group, sync_table, sync_table_chunked
from mirrorkit.sources.scripts import read_script_files
from mirrorkit.sources.tables import ParquetSource


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="mirrorkit")
    sub = p.add_subparsers(dest="command", required=True)
    g = sub.add_parser("refresh-group", help="refresh every table of a schedule group")
    g.add_argument("--source", required=True)
    g.add_argument("--target", required=True)
    g.add_argument("--schedule", required=True, help="folder holding refresh_schedule.parquet")
    g.add_argument("--group", required=True)
    t = sub.add_parser("refresh-table", help="refresh one table, whole or in chunks")
    t.add_argument("--source", required=True)
    t.add_argument("--target", required=True)
    t.add_argument("--table", required=True)
    t.add_argument("--chunk-rows", type=int)
    t.add_argument("--key")
    t.add_argument("--run-id", help="resume the chunked run with this id")
    c = sub.add_parser("check", help="compare a target copy with its source")
    c.add_argument("--source", required=True)
    c.add_argument("--target", required=True)
    c.add_argument("--table", required=True)
    r = sub.add_parser("run-script", help="run the SQL script files of a folder over a target")
    r.add_argument("--target", required=True)
    r.add_argument("--scripts", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"mirrorkit-{args.command}").getOrCreate()
    target = Target.open(spark, args.target)
    if args.command == "refresh-group":
        schedule = ParquetSource(spark, args.schedule).read("refresh_schedule")
        report = sync_group(spark, ParquetSource(spark, args.source), target, schedule, args.group)
    elif args.command == "refresh-table":
        source = ParquetSource(spark, args.source)
        if args.chunk_rows:
            if not args.key:
                raise SystemExit("--key is needed with --chunk-rows")
            done = sync_table_chunked(spark, source, target, args.table, args.key,
                                      args.chunk_rows, run_id=args.run_id)
            print(f"run_id={done.run_id} chunks={done.chunks} finished={done.finished}")
            report = target.read(args.table).groupBy().count()
        else:
            report = report_frame(spark, [sync_table(source, target, args.table)])
    elif args.command == "check":
        report = sync_report(ParquetSource(spark, args.source).read(args.table),
                             target.read(args.table), args.table)
    else:
        report = run_sql_scripts(spark, target, read_script_files(spark, args.scripts))
    report.show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
