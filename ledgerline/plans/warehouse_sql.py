"""Parameterised SQL over the warehouse tables, and report key checks.

``run_sql`` registers every table of a tables folder as a temporary view and
runs a SQL text with named parameters bound by Spark (``:run_date``), the way
a scheduled task runs a report query with its run date.  The statement is
planned by Catalyst like any DataFrame job, so filters and pruning still reach
the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sinks import warehouse
from ..sources import tables
from .reports import amount_backfill

# Both sides are summed per account before they meet, so no account multiplies rows.
AMOUNT_REPORT_STATEMENT = """
WITH spent AS (
  SELECT account_id, count(*) AS uses, sum(amount) AS total
  FROM wh_card
  WHERE account_id IS NOT NULL
    AND transaction_time >= timestamp_seconds(unix_date(:run_date) * 86400)
    AND transaction_time < timestamp_seconds((unix_date(:run_date) + 1) * 86400)
  GROUP BY account_id
), held AS (
  SELECT account_id, transaction_type, count(*) AS entries
  FROM wh_core WHERE account_id IS NOT NULL
  GROUP BY account_id, transaction_type
)
SELECT transaction_type, account_id, uses * entries AS transaction_count,
       total * entries AS transaction_amount, :run_date AS transaction_date
FROM held JOIN spent USING (account_id)
"""


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every ``<name>.parquet`` table of the folder as a temporary view."""
    names = []
    for name in tables.SCHEMAS:
        if tables.path_exists(spark, tables.table_path(tables_dir, name)):
            tables.read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            names.append(name)
    return names


def run_sql(spark: SparkSession, tables_dir: str, statement: str,
            args: dict | None = None) -> DataFrame:
    """Run ``statement`` over the folder's tables with named parameters ``args``."""
    register_tables(spark, tables_dir)
    return spark.sql(statement, args=args or {})


def run_amount_report_sql(spark: SparkSession, tables_dir: str,
                          run_date="2021-11-20") -> DataFrame:
    """The amount report through parameterised SQL (same rows as the DataFrame job)."""
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return run_sql(spark, tables_dir, AMOUNT_REPORT_STATEMENT, {"run_date": day})


AMOUNT_REPORT_KEY = ["transaction_type", "transaction_date", "account_id"]


def key_violations(report: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``report`` whose key is repeated or has a null part.

    One row per offending key with ``rows``, the number of report rows holding
    it - the check a primary key on the report table would make.
    """
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return (report.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | null_part))


def run_amount_report_key_violations(spark: SparkSession, tables_dir: str,
                                     first="2021-11-17", last="2021-12-31") -> DataFrame:
    """Key check (type, date, account) over the stored amount reports of a date range."""
    path = os.path.join(fresh_dir(spark, "amount-reports"), "amount_report")
    warehouse.replace_run_partitions(
        amount_backfill(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), first, last),
        path, first, last)
    return key_violations(warehouse.read_runs(spark, path), AMOUNT_REPORT_KEY)
