"""Balance jobs: carried-forward daily balances, day-over-day change and the
upkeep of the end-of-day balance table (rerun, key check, de-duplication)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeutil import as_date, between_utc_days, utc_date
from ..session import fresh_dir
from ..sinks import warehouse
from ..sources import tables
from .analytics import distinct_with_null
from .reports import end_of_day_balance, last_row_per_account_day


def closing_balances(core: DataFrame) -> DataFrame:
    """Per (account, UTC day with rows): the balance of the day's last core row."""
    last = last_row_per_account_day(
        core.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()))
    return last.select("account_id", "balance_date",
                       F.col("last.current_balance").alias("closing_balance"),
                       F.col("last").alias("_last"))


def daily_balance_carry_forward(core: DataFrame, first, last) -> DataFrame:
    """Each account's balance at the end of every day from ``first`` to ``last``.

    Days without core activity carry the last known balance.  The closing
    balance of every active day is reduced first (one row per account and day);
    each active day then covers the run of days up to the next active day,
    expanded with ``sequence`` and clipped to the range.  The work grows with
    accounts times days in range, the size of the result itself.
    """
    d0, d1 = as_date(first), as_date(last)
    closing = closing_balances(core)
    nxt = Window.partitionBy("account_id").orderBy("balance_date")
    spans = closing.select(
        "account_id", "balance_date", "closing_balance",
        F.lead("balance_date").over(nxt).alias("_next"))
    # Days covered: from the active day to the day before the next active day.
    start = F.greatest(F.col("balance_date"), F.lit(d0))
    end = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(d1)), F.lit(d1))
    return (spans.where(start <= end)
            .select("account_id",
                    F.explode(F.sequence(start, end)).alias("day"),
                    F.col("closing_balance").alias("current_balance"),
                    F.col("balance_date").alias("source_date"))
            .withColumnRenamed("day", "balance_date")
            .select("account_id", "balance_date", "current_balance", "source_date"))


def balance_day_over_day(core: DataFrame) -> DataFrame:
    """Closing balance per account and active day, and its change since the
    previous active day."""
    closing = closing_balances(core)
    prev = Window.partitionBy("account_id").orderBy("balance_date")
    return closing.select(
        "account_id", "balance_date", "closing_balance",
        F.lag("balance_date").over(prev).alias("previous_date"),
        (F.col("closing_balance") - F.lag("closing_balance").over(prev)).alias("change"))


def balance_rerun_replace(history: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """The balance table after rerunning ``run_date``: the day ``run_date - 1``
    is replaced by the fresh report, every other row is kept as it is."""
    day = as_date(run_date) - dt.timedelta(days=1)
    kept = history.where(F.col("transaction_date") != F.lit(day)) \
        .select("transaction_date", "account_id", "current_balance")
    return kept.unionByName(end_of_day_balance(core, run_date))


def rerun_balance_table(history_path: str, core: DataFrame, run_date) -> None:
    """Rerun ``run_date`` into a balance table partitioned by ``transaction_date``.

    Only the partition of ``run_date - 1`` is replaced; an empty result clears
    it, and running twice leaves the same table.
    """
    day = as_date(run_date) - dt.timedelta(days=1)
    warehouse.replace_date_partitions(end_of_day_balance(core, run_date), history_path, day,
                                      column="transaction_date")


def dedupe_balance_table(spark: SparkSession, table_root: str) -> str:
    """Overwrite a versioned balance table with its distinct rows (a new version)."""
    current = warehouse.read_current(spark, table_root)
    return warehouse.replace_table(balance_history_dedupe(current), table_root)


def balance_key_violations(history: DataFrame) -> DataFrame:
    """(date, account) groups with several rows, and every null-account group."""
    return (history.groupBy("transaction_date", "account_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 distinct_with_null("current_balance").alias("balances"))
            .where((F.col("rows") > 1) | F.col("account_id").isNull()))


def balance_history_dedupe(history: DataFrame) -> DataFrame:
    """The distinct rows of the balance table (nulls equal to nulls)."""
    return history.select("transaction_date", "account_id", "current_balance").distinct()


def run_daily_balance_carry_forward(spark: SparkSession, tables_dir: str,
                                    first="2021-11-17", last="2021-12-31") -> DataFrame:
    """Each account's balance at the end of every day of a range."""
    return daily_balance_carry_forward(tables.wh_core(spark, tables_dir), first, last)


def run_balance_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance per active day and its change."""
    return balance_day_over_day(tables.wh_core(spark, tables_dir))


def run_balance_rerun_replace(spark: SparkSession, tables_dir: str,
                              run_date="2021-12-01") -> DataFrame:
    """The stored balance table after rerunning one date, that date replaced."""
    path = os.path.join(fresh_dir(spark, "balances"), "balance_history")
    history = tables.balance_history(spark, tables_dir)
    history.hint("rebalance", "transaction_date").write.partitionBy("transaction_date").parquet(path)
    rerun_balance_table(path, tables.wh_core(spark, tables_dir), run_date)
    return spark.read.parquet(path).select(*history.columns)


def run_balance_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null accounts and repeated (date, account) keys of the balance table."""
    return balance_key_violations(tables.balance_history(spark, tables_dir))


def run_balance_history_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored balance table after its whole-row repeats were removed."""
    root = os.path.join(fresh_dir(spark, "balances"), "balance_history")
    warehouse.replace_table(tables.balance_history(spark, tables_dir), root)
    return spark.read.parquet(dedupe_balance_table(spark, root))


def account_daily_net_flow(card: DataFrame, core: DataFrame) -> DataFrame:
    """Per account and UTC day: approved card spending beside the balance movement.

    Card side: rows and summed amounts of approved card transactions (response
    code '00') of the day.  Core side: the day's closing balance and its change
    from the previous active day.  Days present on either side appear; the
    other side's columns are null.  Both sides are one row per (account, day)
    before the full outer join.
    """
    approved = (card.where((F.col("response_code") == "00") & F.col("account_id").isNotNull()
                           & F.col("transaction_time").isNotNull())
                .groupBy("account_id",
                         utc_date(F.col("transaction_time")).alias("balance_date"))
                .agg(F.count(F.lit(1)).alias("approved_rows"),
                     F.sum("amount").alias("approved_amount")))
    moves = balance_day_over_day(core).select("account_id", "balance_date", "closing_balance",
                                              "change")
    return (approved.join(moves, ["account_id", "balance_date"], "full_outer")
            .select("account_id", "balance_date",
                    F.coalesce("approved_rows", F.lit(0)).alias("approved_rows"),
                    "approved_amount", "closing_balance", F.col("change").alias("balance_change")))


def run_account_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved card spending per account and day beside the closing-balance movement."""
    return account_daily_net_flow(tables.wh_card(spark, tables_dir),
                                  tables.wh_core(spark, tables_dir))


def balance_history_audit(history: DataFrame, core: DataFrame) -> DataFrame:
    """Stored end-of-day balances that the core table does not bear out.

    Covers every day from the first to the last stored one.  ``issue`` is ``missing`` (a
    balance was never stored), ``unsupported`` (the account has no core row on that day) or
    ``different`` (a stored balance is not the day's last one).
    """
    first, last = history.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    covered = between_utc_days(F.col("transaction_date"), first, last) if first else F.lit(False)
    right = last_row_per_account_day(core.where(covered)).select(
        F.col("balance_date").alias("_day"), F.col("account_id").alias("_account"),
        F.col("last.current_balance").alias("right_balance"))
    stored = history.groupBy("transaction_date", "account_id", "current_balance").agg(
        F.count(F.lit(1)).alias("copies"))
    pairs = stored.join(right, (F.col("transaction_date") == F.col("_day"))
                        & F.col("account_id").eqNullSafe(F.col("_account")), "full_outer")
    supported = F.col("_day").isNotNull()
    wrong = ~(supported & F.col("current_balance").eqNullSafe(F.col("right_balance")))
    audited = pairs.groupBy(
        F.coalesce("transaction_date", "_day").alias("transaction_date"),
        F.coalesce("account_id", "_account").alias("account_id")).agg(
            F.bool_or(supported).alias("supported"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("stored_rows"),
            F.coalesce(F.sum(F.when(wrong, F.col("copies"))), F.lit(0)).alias("wrong_rows"),
            F.max("right_balance").alias("right_balance"))
    issue = F.when(F.col("stored_rows") == 0, "missing").when(
        ~F.col("supported"), "unsupported").otherwise("different")
    return audited.where("stored_rows = 0 OR wrong_rows > 0").select(
        "transaction_date", "account_id", issue.alias("issue"), "stored_rows", "wrong_rows",
        "right_balance")


def run_balance_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported end-of-day balances that late or changed core rows have made wrong."""
    return balance_history_audit(tables.balance_history(spark, tables_dir),
                                 tables.wh_core(spark, tables_dir))
