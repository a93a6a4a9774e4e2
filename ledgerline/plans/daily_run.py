"""The whole daily flow as one job.

1. ingest both feeds: valid card messages become card transactions, core changes are
   applied to the current core state, and refused messages go to quarantine,
2. refresh the warehouse tables ``card`` and ``core`` with them: only days that changed are
   written, and the catalog points to them after all are complete,
3. write the three reports for the run date from the warehouse tables, replacing an earlier
   run of the date, and check the key of the stored amount report.

So a late message changes the reports of its day at the next run for that day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import as_date
from ..session import fresh_dir
from ..sinks import catalog, quarantine
from . import reports
from .warehouse_jobs import ingest_feeds
from .warehouse_sql import AMOUNT_REPORT_KEY, key_violations


def write_reports(spark: SparkSession, run_date, database: str = "dwh") -> None:
    """Write the three reports for ``run_date`` from the warehouse tables of ``database``.

    Of the tables partitioned by day, each report reads the days that it covers.
    """
    date = as_date(run_date)
    card, core = spark.table(f"{database}.card"), spark.table(f"{database}.core")
    day = F.col("day")
    runs = {
        "amount_report": reports.amount_report(card.where(day == date), core, date),
        "successful_transactions": reports.counted_successful_transactions(
            card.where(day >= date - dt.timedelta(days=2)), core, date),
        "end_of_day_balance": reports.end_of_day_balance(
            core.where(day == date - dt.timedelta(days=1)), date),
    }
    for name, report in runs.items():
        catalog.insert_report_run(report, f"{database}.{name}", date)


def daily_run(spark: SparkSession, tables_dir: str, out_root: str, run_date,
              database: str = "dwh", zone: str = "UTC") -> dict[str, str]:
    """Run every step for ``run_date``; returns the folders written."""
    paths = {name: os.path.join(out_root, name) for name in ("warehouse", "quarantine")}
    catalog.create_warehouse_schema(spark, paths["warehouse"], database)
    for name, rows in ingest_feeds(spark, tables_dir, paths["quarantine"], zone).items():
        catalog.refresh_fact_table(rows, paths["warehouse"], name, database)
    write_reports(spark, run_date, database)
    stored = spark.table(f"{database}.amount_report").where(F.col("run_date") == as_date(run_date))
    quarantine.write_quarantine(key_violations(stored, AMOUNT_REPORT_KEY),
                                os.path.join(paths["quarantine"], "amount_report_keys"))
    return paths


def run_daily_run_end_to_end(spark: SparkSession, tables_dir: str,
                             run_date="2021-11-20") -> DataFrame:
    """Run the daily flow into a fresh folder and database; return the amount report."""
    database = f"dwh_{uuid.uuid4().hex[:8]}"
    daily_run(spark, tables_dir, fresh_dir(spark, "daily-run"), run_date, database)
    return spark.table(f"{database}.amount_report")
