"""Command line: run the daily flow or a report backfill.

    python -m ledgerline daily-run --tables /data/landing --out /data/out --date 2021-11-20
    python -m ledgerline backfill --tables /data/landing --out /data/out \\
        --first 2021-11-17 --last 2021-12-31

Both write into the ``dwh`` catalog tables whose files live under ``--out``.
The Spark master and other settings come from ``spark-submit`` or the
environment; ``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import os

from .plans import reports
from .plans.daily_run import daily_run
from .session import build_session
from .sinks import catalog
from .sources import tables


def _backfill(spark, tables_dir: str, out: str, first: str, last: str, database: str) -> None:
    root = os.path.join(out, "warehouse")
    catalog.create_warehouse_schema(spark, root, database)
    card, core = tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir)
    catalog.insert_report_range(reports.amount_backfill(card, core, first, last),
                                f"{database}.amount_report", first, last)
    catalog.insert_report_range(reports.counted_successful_backfill(card, core, first, last),
                                f"{database}.successful_transactions", first, last)
    catalog.insert_report_range(reports.balance_backfill(core, first, last),
                                f"{database}.end_of_day_balance", first, last)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="ingest, refresh the warehouse, write the reports")
    run.add_argument("--date", required=True)
    run.add_argument("--zone", default="UTC")
    fill = sub.add_parser("backfill", help="write the three reports for a range of run dates")
    fill.add_argument("--first", required=True)
    fill.add_argument("--last", required=True)
    for p in (run, fill):
        p.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
        p.add_argument("--out", required=True, help="folder for the warehouse and quarantine")
        p.add_argument("--database", default="dwh")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "daily-run":
        daily_run(spark, args.tables, args.out, args.date, args.database, args.zone)
    else:
        _backfill(spark, args.tables, args.out, args.first, args.last, args.database)


if __name__ == "__main__":
    main()
