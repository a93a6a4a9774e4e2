"""Account statements by month, and card payments that the account could not cover."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeutil import as_date, utc_hour, utc_midnight
from ..operators.as_of import latest_before
from ..session import fresh_dir
from ..sinks import warehouse
from ..sources import tables

APPROVED = "00"


def overdrawn_card_payments(card: DataFrame, core: DataFrame) -> DataFrame:
    """Approved card payments above the account's last recorded balance before them.

    Core rows with the payment's own occurrence id are passed over, since they record the
    payment itself.  If the last other row has no balance, nothing is known and the payment
    is not listed; an older balance never stands in.
    """
    payments = card.where((F.col("response_code") == APPROVED) & F.col("amount").isNotNull()).select(
        "id", "account_id", "transaction_time", "amount", "occurrence_id")
    known = latest_before(
        payments, core, "account_id", F.col("transaction_time"), F.col("transaction_date"),
        F.col("occurrence_id"), F.col("occurrence_id"), ["id", "current_balance"])
    return known.where(F.col("amount") > F.col("found.current_balance")).select(
        "id", "account_id", "transaction_time", "amount",
        F.col("found.current_balance").alias("balance_before"), F.col("found.at").alias("balance_time"))


def account_statements(card: DataFrame, core: DataFrame, month) -> DataFrame:
    """Each account's core transactions of a UTC month, numbered from 1, with running balances.

    Rows of an account are numbered within each hour, from the number of rows in the hours
    before, so an account of any size spreads over many tasks.  ``previous_balance`` is the
    balance of the account's preceding row, of whichever month.  The card payment with the
    same account and occurrence id stands beside a row; of several, the one with the
    smallest id.
    """
    first = as_date(month).replace(day=1)
    start, end = utc_midnight(first), utc_midnight((first + dt.timedelta(days=31)).replace(day=1))
    order = ["transaction_date", "id", "current_balance", "transaction_type", "occurrence_id", "status",
             "transaction_code"]
    rows = core.where(F.col("account_id").isNotNull() & (F.col("transaction_date") < F.lit(end))).select(
        "account_id", F.struct(*order).alias("row"))
    inside = rows.where(F.col("row.transaction_date") >= F.lit(start)).withColumn(
        "hour", utc_hour(F.col("row.transaction_date")))
    before = rows.where(F.col("row.transaction_date") < F.lit(start)).groupBy("account_id").agg(
        F.lit(0).cast("long").alias("lines"), F.max("row").alias("last"))

    hours = inside.groupBy("account_id", "hour").agg(F.count("*").alias("lines"), F.max("row").alias("last"))
    by_hour = Window.partitionBy("account_id").orderBy("hour")
    opening = (hours.unionByName(before, allowMissingColumns=True)
               .withColumn("lines_before", F.sum("lines").over(by_hour) - F.col("lines"))
               .withColumn("opening_balance", F.lag("last").over(by_hour)["current_balance"])
               .where("hour IS NOT NULL").select("account_id", "hour", "lines_before", "opening_balance"))

    within = Window.partitionBy("account_id", "hour").orderBy("row")
    numbered = inside.join(opening, ["account_id", "hour"]).withColumn("n", F.row_number().over(within)).select(
        "account_id", (F.col("lines_before") + F.col("n")).cast("int").alias("line_no"), "row.*",
        F.when(F.col("n") == 1, F.col("opening_balance"))
        .otherwise(F.lag("row").over(within)["current_balance"]).alias("previous_balance"))
    payments = (card.where("account_id IS NOT NULL AND occurrence_id IS NOT NULL")
                .groupBy("account_id", "occurrence_id")
                .agg(F.min(F.struct("id", "amount", "terminal_id", "credit_name")).alias("payment")))
    return numbered.join(payments, ["account_id", "occurrence_id"], "left").select(
        "account_id", "line_no", "id", "transaction_date", "transaction_type", "status", "previous_balance",
        "current_balance", F.col("payment.amount").alias("card_amount"), "payment.terminal_id",
        "payment.credit_name")


def write_statements(card: DataFrame, core: DataFrame, month, table_path: str) -> DataFrame:
    """Store a month's statements as a partition of ``table_path`` and return what it holds.

    A rerun replaces the month, also by nothing; other months stay.
    """
    first = as_date(month).replace(day=1)
    statements = account_statements(card, core, first)
    warehouse.replace_date_partitions(statements.withColumn("month", F.lit(first)), table_path, first,
                                      column="month")
    stored = card.sparkSession.read.schema(statements.schema).parquet(
        os.path.join(table_path, f"month={first.isoformat()}"))
    return stored.select(*statements.columns)


def run_overdrawn_card_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved card payments larger than the last balance known before them."""
    return overdrawn_card_payments(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir))


def run_monthly_account_statement(spark: SparkSession, tables_dir: str, month="2021-12-01") -> DataFrame:
    """A month's account statements, as stored."""
    return write_statements(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), month,
                            os.path.join(fresh_dir(spark, "statements"), "account_statement"))
