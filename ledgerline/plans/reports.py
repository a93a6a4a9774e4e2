"""The three daily reports, their variants and their backfills.

* amount report - per account and core transaction type, the count and sum of
  the day's card transactions paired with core rows of the same account,
* successful transactions - recent card rows of accounts with a successful
  core row, one row per card and core pairing,
* end-of-day balance - each account's last core balance of the previous day.

The amount report pairs cards with core rows on ``account_id`` alone, so n cards
against m core rows of one type count n*m and sum s*m.  Rather than materialise
the n*m pairs, both sides are aggregated first - cards to (account, n, s), core
rows to (account, type, m) - and the small aggregates are joined.  The result is
identical, the join input is one row per account, and a hot account costs no
more than any other.  The same idea serves the successful-transactions report:
both sides are counted per account, and rows are repeated only as they are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import (
    as_date, between_utc_days, from_utc_day, on_utc_day, utc_date)
from ..operators.repeats import COPIES, repeat_rows
from ..sources import tables
from .storing import stored_range, stored_run

SUCCESS_STATUS = "200"


def _core_types_per_account(core: DataFrame) -> DataFrame:
    return (core.where(F.col("account_id").isNotNull())
            .groupBy("account_id", "transaction_type")
            .agg(F.count(F.lit(1)).alias("core_rows")))


def amount_report(card: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """Amount report for UTC day ``run_date`` (account-level pairing)."""
    day = as_date(run_date)
    cards = (card.where(on_utc_day(F.col("transaction_time"), day)
                        & F.col("account_id").isNotNull())
             .groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("cards"),
                  F.sum("amount").alias("amount")))
    pairs = cards.join(_core_types_per_account(core), "account_id", "inner")
    return pairs.select(
        "transaction_type", "account_id",
        (F.col("cards") * F.col("core_rows")).alias("transaction_count"),
        (F.col("amount") * F.col("core_rows")).alias("transaction_amount"),
        F.lit(day).alias("transaction_date"))


def amount_report_by_occurrence(card: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """Amount report pairing a card only with core rows of the same transaction."""
    day = as_date(run_date)
    keys = ["account_id", "occurrence_id"]
    cards = (card.where(on_utc_day(F.col("transaction_time"), day)
                        & F.col("account_id").isNotNull() & F.col("occurrence_id").isNotNull())
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("cards"), F.sum("amount").alias("amount")))
    cores = (core.where(F.col("account_id").isNotNull() & F.col("occurrence_id").isNotNull())
             .groupBy(*keys, "transaction_type")
             .agg(F.count(F.lit(1)).alias("core_rows")))
    pairs = cards.join(cores, keys, "inner")
    return (pairs.groupBy("account_id", "transaction_type")
            .agg(F.sum(F.col("cards") * F.col("core_rows")).alias("transaction_count"),
                 F.sum(F.col("amount") * F.col("core_rows")).alias("transaction_amount"))
            .select("transaction_type", "account_id", "transaction_count",
                    "transaction_amount", F.lit(day).alias("transaction_date")))


def _successes_per_account(core: DataFrame) -> DataFrame:
    return (core.where((F.col("status") == SUCCESS_STATUS) & F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("successes")))


def _counted_successes(card: DataFrame, core: DataFrame, first_day: dt.date) -> DataFrame:
    """``(account_number, transaction_date)`` of cards from ``first_day`` on, with their pairs.

    Cards are counted per account before the join, so a busy account is one row a day.
    """
    cards = (card.where(from_utc_day(F.col("transaction_time"), first_day) & F.col("account_id").isNotNull())
             .groupBy("account_id", "account_number", utc_date(F.col("transaction_time")).alias("transaction_date"))
             .agg(F.count(F.lit(1)).alias("cards")))
    return (cards.join(_successes_per_account(core), "account_id", "inner")
            .groupBy("account_number", "transaction_date")
            .agg(F.sum(F.col("cards") * F.col("successes")).alias(COPIES)))


def counted_successful_transactions(card: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """``successful_transactions`` as distinct rows with their number, for storing."""
    return _counted_successes(card, core, as_date(run_date) - dt.timedelta(days=2))


def successful_transactions(card: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """Cards from ``run_date - 2`` onward (no upper bound) paired with success rows.

    One output row per (card, successful core row) pair, as a multiset.
    """
    return repeat_rows(counted_successful_transactions(card, core, run_date))


def successful_accounts(card: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """Distinct (account number, card date) from ``run_date - 2`` to ``run_date``
    for accounts with at least one successful core row."""
    day = as_date(run_date)
    cards = card.where(between_utc_days(F.col("transaction_time"), day - dt.timedelta(days=2), day)
                       & F.col("account_id").isNotNull())
    accounts = (core.where((F.col("status") == SUCCESS_STATUS) & F.col("account_id").isNotNull())
                .select("account_id").distinct())
    return (cards.join(accounts, "account_id", "left_semi")
            .select("account_number", utc_date(F.col("transaction_time")).alias("transaction_date"))
            .distinct())


def last_row_per_account_day(core: DataFrame) -> DataFrame:
    """Per (account, UTC day) the latest core row as ``(account_id, day, balance)``.

    The winner is chosen with ``max_by`` over an ordering struct - an aggregate
    with a map-side phase - instead of a window, so an account with very many
    rows on one day is reduced before the shuffle rather than sorted in one task.
    """
    order = F.struct(F.col("transaction_date"), F.col("id"),
                     F.col("current_balance").isNotNull(), F.col("current_balance"))
    return (core.withColumn("balance_date", utc_date(F.col("transaction_date")))
            .groupBy("account_id", "balance_date")
            .agg(F.max_by(F.struct("transaction_date", "id", "current_balance"), order)
                 .alias("last")))


def end_of_day_balance(core: DataFrame, run_date) -> DataFrame:
    """Each account's last core balance on UTC day ``run_date - 1``."""
    prev = as_date(run_date) - dt.timedelta(days=1)
    rows = core.where(on_utc_day(F.col("transaction_date"), prev))
    last = last_row_per_account_day(rows)
    return last.select(F.lit(prev).alias("transaction_date"), "account_id",
                       F.col("last.current_balance").alias("current_balance"))


def card_core_wide(card: DataFrame, core: DataFrame, run_date) -> DataFrame:
    """Each card row of UTC day ``run_date`` beside every core row of its account."""
    day = as_date(run_date)
    cards = card.where(on_utc_day(F.col("transaction_time"), day) & F.col("account_id").isNotNull())
    card_cols = [c for c in card.columns if c not in ("id", "account_id", "pos")]
    core_cols = ["id", "transaction_type", "account_id", "occurrence_id", "status",
                 "transaction_code", "current_balance", "transaction_date"]
    left = cards.select(F.col("account_id").alias("_acct"),
                        *[F.col(c).alias(f"card_{c}") for c in card_cols])
    right = core.where(F.col("account_id").isNotNull()) \
        .select(*[F.col(c).alias(f"core_{c}") for c in core_cols])
    return left.join(right, F.col("_acct") == F.col("core_account_id"), "inner").drop("_acct")


# Backfills -----------------------------------------------------------------

def amount_backfill(card: DataFrame, core: DataFrame, first, last) -> DataFrame:
    """Amount report for every run date from ``first`` to ``last`` in one job.

    Cards of the whole range are aggregated per (account, day) once; each day is
    its own run date.
    """
    d0, d1 = as_date(first), as_date(last)
    cards = (card.where(between_utc_days(F.col("transaction_time"), d0, d1)
                        & F.col("account_id").isNotNull())
             .withColumn("run_date", utc_date(F.col("transaction_time")))
             .groupBy("account_id", "run_date")
             .agg(F.count(F.lit(1)).alias("cards"), F.sum("amount").alias("amount")))
    pairs = cards.join(_core_types_per_account(core), "account_id", "inner")
    return pairs.select(
        "transaction_type", "account_id",
        (F.col("cards") * F.col("core_rows")).alias("transaction_count"),
        (F.col("amount") * F.col("core_rows")).alias("transaction_amount"),
        F.col("run_date").alias("transaction_date"), "run_date")


def counted_successful_backfill(card: DataFrame, core: DataFrame, first, last) -> DataFrame:
    """``successful_backfill`` as distinct rows with their number, for storing."""
    d0, d1 = as_date(first), as_date(last)
    runs = F.sequence(F.lit(d0), F.least(F.lit(d1), F.date_add("transaction_date", 2)))
    return (_counted_successes(card, core, d0 - dt.timedelta(days=2))
            .select("account_number", "transaction_date", F.explode(runs).alias("run_date"), COPIES))


def successful_backfill(card: DataFrame, core: DataFrame, first, last) -> DataFrame:
    """Successful-transactions report for every run date from ``first`` to ``last``.

    A card of UTC day d belongs to the runs from ``first`` to ``min(last, d+2)``;
    each card row is expanded to those run dates and to its success count.
    """
    return repeat_rows(counted_successful_backfill(card, core, first, last))


def balance_backfill(core: DataFrame, first, last) -> DataFrame:
    """End-of-day balances for every run date from ``first`` to ``last``."""
    d0, d1 = as_date(first), as_date(last)
    rows = core.where(between_utc_days(F.col("transaction_date"),
                                       d0 - dt.timedelta(days=1), d1 - dt.timedelta(days=1)))
    last_rows = last_row_per_account_day(rows)
    return last_rows.select(
        F.col("balance_date").alias("transaction_date"), "account_id",
        F.col("last.current_balance").alias("current_balance"),
        F.date_add("balance_date", 1).alias("run_date"))


# Jobs over a tables folder --------------------------------------------------
# Each takes the session and the folder holding the warehouse tables.  The three daily
# reports and their backfills are stored, and what was stored is returned.

def run_amount_report(spark: SparkSession, tables_dir: str,
                      run_date="2021-11-20") -> DataFrame:
    """Per account and core type: count and sum of the day's card rows paired with core rows."""
    return stored_run(amount_report(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir),
                                    run_date), "amount_report", run_date)


def run_amount_report_by_occurrence(spark: SparkSession, tables_dir: str,
                                    run_date="2021-11-20") -> DataFrame:
    """The same, pairing only card and core rows of one transaction."""
    return amount_report_by_occurrence(tables.wh_card(spark, tables_dir),
                                       tables.wh_core(spark, tables_dir), run_date)


def run_successful_transactions(spark: SparkSession, tables_dir: str,
                                run_date="2021-11-20") -> DataFrame:
    """Recent card rows of accounts with a successful core row, one per pairing."""
    return stored_run(counted_successful_transactions(
        tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), run_date),
        "successful_transactions", run_date)


def run_successful_accounts(spark: SparkSession, tables_dir: str,
                            run_date="2021-11-20") -> DataFrame:
    """Distinct account numbers and days of the last three days with such activity."""
    return successful_accounts(tables.wh_card(spark, tables_dir),
                               tables.wh_core(spark, tables_dir), run_date)


def run_end_of_day_balance(spark: SparkSession, tables_dir: str,
                           run_date="2021-12-01") -> DataFrame:
    """Each account's last core balance on the previous day."""
    return stored_run(end_of_day_balance(tables.wh_core(spark, tables_dir), run_date),
                      "end_of_day_balance", run_date)


def run_card_core_wide(spark: SparkSession, tables_dir: str,
                       run_date="2021-11-20") -> DataFrame:
    """Card rows of a day beside every core row of their account, prefixed columns."""
    return card_core_wide(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir),
                          run_date)


def run_amount_backfill(spark: SparkSession, tables_dir: str,
                        first="2021-11-17", last="2021-12-31") -> DataFrame:
    """The amount report for every run date from ``first`` to ``last`` in one job."""
    return stored_range(amount_backfill(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir),
                                        first, last), "amount_report", first, last)


def run_successful_backfill(spark: SparkSession, tables_dir: str,
                            first="2021-11-17", last="2021-12-31") -> DataFrame:
    """The successful-transactions report for every run date of a range in one job."""
    return stored_range(counted_successful_backfill(
        tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), first, last),
        "successful_transactions", first, last)


def run_balance_backfill(spark: SparkSession, tables_dir: str,
                         first="2021-11-17", last="2021-12-31") -> DataFrame:
    """End-of-day balances for every run date of a range in one job."""
    return stored_range(balance_backfill(tables.wh_core(spark, tables_dir), first, last),
                        "end_of_day_balance", first, last)
