"""Analytic jobs over the warehouse card and core tables.

All are aggregations expressed with built-in functions, so Spark plans them with
a partial (map-side) aggregate before the shuffle: a hot terminal, card or
account is pre-reduced in every task instead of being shipped row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeutil import as_date, on_utc_day, utc_date
from ..sources import tables

APPROVED = "00"
# Core status codes.
PENDING, SUCCESS, REVERSED, FAILED = "100", "200", "400", "500"


def _count() -> F.Column:
    return F.count(F.lit(1))


def distinct_with_null(col: str) -> F.Column:
    """Number of distinct values of ``col``, a null counting as one value."""
    return F.count_distinct(F.col(col)) + \
        F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def daily_account_activity(card: DataFrame) -> DataFrame:
    """Per (account, UTC day): rows, amount, approvals and distinct cards."""
    return (card.withColumn("transaction_date", utc_date(F.col("transaction_time")))
            .groupBy("account_id", "transaction_date")
            .agg(_count().alias("card_rows"),
                 F.sum("amount").alias("amount_sum"),
                 F.count(F.when(F.col("response_code") == APPROVED, 1)).alias("approved_rows"),
                 F.count_distinct("card_no").alias("distinct_cards")))


def response_code_daily(card: DataFrame) -> DataFrame:
    """Card rows per (UTC day, response code) with the code's share of the day."""
    per_code = (card.withColumn("transaction_date", utc_date(F.col("transaction_time")))
                .groupBy("transaction_date", "response_code")
                .agg(_count().alias("card_rows"), F.sum("amount").alias("amount_sum")))
    # The window runs over the aggregated rows: one per day and code.
    day = Window.partitionBy("transaction_date")
    return per_code.withColumn(
        "share", F.col("card_rows") / F.sum("card_rows").over(day))


def terminal_daily_activity(card: DataFrame) -> DataFrame:
    """Per (terminal, UTC day): volume, amount, distinct cards and declines."""
    return (card.withColumn("transaction_date", utc_date(F.col("transaction_time")))
            .groupBy("terminal_id", "transaction_date")
            .agg(_count().alias("card_rows"),
                 F.sum("amount").alias("amount_sum"),
                 F.count_distinct("card_no").alias("distinct_cards"),
                 F.count(F.when(F.col("response_code").isNotNull()
                                & (F.col("response_code") != APPROVED), 1)).alias("declined_rows")))


def top_accounts_by_amount(card: DataFrame, run_date, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest card spending on UTC day ``run_date``.

    Ordering and ``limit`` plan as a per-task top-k merged once, so only k rows
    per task travel; the rank is numbered over those k rows.
    """
    day = as_date(run_date)
    per_account = (card.where(on_utc_day(F.col("transaction_time"), day)
                              & F.col("account_id").isNotNull() & F.col("amount").isNotNull())
                   .groupBy("account_id")
                   .agg(F.sum("amount").alias("amount_sum"), _count().alias("card_rows")))
    top = per_account.orderBy(F.col("amount_sum").desc(), F.col("account_id").asc()).limit(k)
    order = Window.orderBy(F.col("amount_sum").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(order).alias("rank"),
                      "account_id", "amount_sum", "card_rows")


def account_status_summary(core: DataFrame) -> DataFrame:
    """Per account: core rows by status and the latest transaction time."""
    status = F.col("status")
    known = status.isin(PENDING, SUCCESS, REVERSED, FAILED)
    return core.groupBy("account_id").agg(
        _count().alias("rows"),
        F.count(F.when(status == PENDING, 1)).alias("pending"),
        F.count(F.when(status == SUCCESS, 1)).alias("success"),
        F.count(F.when(status == REVERSED, 1)).alias("reversed"),
        F.count(F.when(status == FAILED, 1)).alias("failed"),
        F.count(F.when(~F.coalesce(known, F.lit(False)), 1)).alias("other"),
        F.max("transaction_date").alias("last_transaction_date"))


def card_amount_outliers(card: DataFrame, min_rows: int = 20, sigmas: float = 3.0) -> DataFrame:
    """Card rows more than ``sigmas`` population deviations above their account mean.

    Accounts need at least ``min_rows`` non-null amounts.  The statistics are one
    row per account; joining them back is a many-to-one join.
    """
    stats = (card.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
             .groupBy("account_id")
             .agg(F.count("amount").alias("_n"),
                  F.avg("amount").alias("account_mean"),
                  F.stddev_pop("amount").alias("account_stddev"))
             .where(F.col("_n") >= min_rows).drop("_n"))
    return (card.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
            .select("id", "account_id", "amount")
            .join(stats, "account_id", "inner")
            .where(F.col("amount")
                   > F.col("account_mean") + F.lit(sigmas) * F.col("account_stddev"))
            .select("id", "account_id", "amount", "account_mean", "account_stddev"))


def card_velocity_alerts(card: DataFrame, window: dt.timedelta = dt.timedelta(hours=1),
                         threshold: int = 3) -> DataFrame:
    """Card rows that open a window ``[t, t + window)`` holding ``threshold`` or more
    uses of the same card.

    Rows are split into time buckets as wide as the window, so one busy card is
    spread over many window partitions instead of one.  Rows of bucket b at or
    after t are all inside the window; rows of bucket b+1 inside it are those
    earlier than t + window.  Bucket b+1's rows are therefore also placed in
    bucket b, shifted back by one window, where a running count of the shifted
    rows earlier than t gives their number.  No pairs are formed.
    """
    width = int(window.total_seconds() * 1_000_000)
    rows = (card.where(F.col("card_no").isNotNull() & F.col("transaction_time").isNotNull())
            .select("id", "card_no", "transaction_time",
                    F.unix_micros("transaction_time").alias("_t")))
    rows = rows.withColumn("_b", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    own = rows.select("id", "card_no", "transaction_time", "_t", "_b",
                      F.lit(1).alias("_own"), F.lit(0).alias("_next"))
    shifted = rows.select(F.lit(None).cast("string").alias("id"), "card_no",
                          F.lit(None).cast("timestamp").alias("transaction_time"),
                          (F.col("_t") - F.lit(width)).alias("_t"),
                          (F.col("_b") - F.lit(1)).alias("_b"),
                          F.lit(0).alias("_own"), F.lit(1).alias("_next"))
    both = own.unionByName(shifted)
    part = Window.partitionBy("card_no", "_b").orderBy("_t")
    # Latest first, so that the frame only grows and every row is added once.
    later_own = (Window.partitionBy("card_no", "_b").orderBy(F.col("_t").desc())
                 .rangeBetween(Window.unboundedPreceding, 0))
    earlier_next = part.rangeBetween(Window.unboundedPreceding, -1)
    counted = both.select(
        "id", "card_no", "transaction_time", "_own",
        (F.sum("_own").over(later_own) + F.coalesce(F.sum("_next").over(earlier_next), F.lit(0)))
        .cast("long").alias("events"))
    return (counted.where((F.col("_own") == 1) & (F.col("events") >= threshold))
            .select("id", "card_no", "transaction_time", "events"))


def card_core_reconciliation(card: DataFrame, core: DataFrame) -> DataFrame:
    """Card and core records of each occurrence id side by side, with flags."""
    cards = (card.where(F.col("occurrence_id").isNotNull())
             .groupBy("occurrence_id")
             .agg(_count().alias("card_rows"), F.sum("amount").alias("card_amount"),
                  F.min("account_id").alias("_cmin"), F.max("account_id").alias("_cmax")))
    cores = (core.where(F.col("occurrence_id").isNotNull())
             .groupBy("occurrence_id")
             .agg(_count().alias("core_rows"),
                  F.max(F.coalesce(F.col("status") == SUCCESS, F.lit(False))).alias("core_success"),
                  F.min("account_id").alias("_kmin"), F.max("account_id").alias("_kmax")))
    both = cards.join(cores, "occurrence_id", "full_outer")
    same = ((F.col("_cmin") == F.col("_cmax")) & (F.col("_kmin") == F.col("_kmax"))
            & (F.col("_cmin") == F.col("_kmin")))
    mismatch = F.col("_cmin").isNotNull() & F.col("_kmin").isNotNull() & ~same
    return both.select(
        "occurrence_id",
        F.coalesce("card_rows", F.lit(0)).alias("card_rows"),
        F.coalesce("core_rows", F.lit(0)).alias("core_rows"),
        F.when(F.col("card_rows").isNotNull() & F.col("core_rows").isNotNull(), "both")
        .when(F.col("card_rows").isNotNull(), "card_only").otherwise("core_only").alias("side"),
        "card_amount",
        F.coalesce(mismatch, F.lit(False)).alias("account_mismatch"),
        F.coalesce("core_success", F.lit(False)).alias("core_success"))


def card_usage_summary(card: DataFrame) -> DataFrame:
    """Per card number: uses, accounts, terminals, first and last use, amount."""
    return (card.where(F.col("card_no").isNotNull())
            .groupBy("card_no")
            .agg(_count().alias("card_rows"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct("terminal_id").alias("terminals"),
                 F.min("transaction_time").alias("first_time"),
                 F.max("transaction_time").alias("last_time"),
                 F.sum("amount").alias("amount_sum")))


def warehouse_card_duplicates(card: DataFrame) -> DataFrame:
    """Card rows equal in every column but ``id``: the payloads stored twice."""
    others = [c for c in tables.CARD_COLUMNS if c != "id"]
    return (card.groupBy(*others)
            .agg(F.min("id").alias("first_id"), _count().alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies", "transaction_time", "card_no", "amount", "account_id"))


def core_duplicate_ids(core: DataFrame) -> DataFrame:
    """Core ids stored more than once, with how their copies disagree."""
    times = F.col("transaction_date")
    return (core.groupBy("id")
            .agg(_count().alias("copies"),
                 distinct_with_null("status").alias("statuses"),
                 distinct_with_null("current_balance").alias("balances"),
                 F.count(times).alias("_nt"),
                 F.min(times).alias("_lo"), F.max(times).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("id", "copies", "statuses", "balances",
                    ((F.col("_nt") == 0) | ((F.col("_nt") == F.col("copies"))
                                            & (F.col("_lo") == F.col("_hi")))).alias("same_time")))


def run_daily_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day: rows, amount, approvals, distinct cards."""
    return daily_account_activity(tables.wh_card(spark, tables_dir))


def run_response_code_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and response code: rows, amount and share of the day."""
    return response_code_daily(tables.wh_card(spark, tables_dir))


def run_terminal_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal and day: rows, amount, distinct cards, declines."""
    return terminal_daily_activity(tables.wh_card(spark, tables_dir))


def run_top_accounts_by_amount(spark: SparkSession, tables_dir: str,
                               run_date="2021-11-20", k: int = 10) -> DataFrame:
    """The k accounts with the largest card spending on a day."""
    return top_accounts_by_amount(tables.wh_card(spark, tables_dir), run_date, k)


def run_account_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: core rows by status and the latest transaction."""
    return account_status_summary(tables.wh_core(spark, tables_dir))


def run_card_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows more than three deviations above their account mean."""
    return card_amount_outliers(tables.wh_card(spark, tables_dir))


def run_card_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows opening an hour with three or more uses of the card."""
    return card_velocity_alerts(tables.wh_card(spark, tables_dir))


def run_card_core_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card and core records of each occurrence id, one-sided and inconsistent ones flagged."""
    return card_core_reconciliation(tables.wh_card(spark, tables_dir),
                                    tables.wh_core(spark, tables_dir))


def run_card_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: uses, accounts, terminals, first and last use, amount."""
    return card_usage_summary(tables.wh_card(spark, tables_dir))


def run_warehouse_card_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows stored more than once under different ids."""
    return warehouse_card_duplicates(tables.wh_card(spark, tables_dir))


def run_core_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core ids stored more than once and how their copies differ."""
    return core_duplicate_ids(tables.wh_core(spark, tables_dir))
