"""Monitoring jobs over the raw feeds and the applied core history.

They size redelivery, producer re-sends and late arrival, chase updates that
never met an insert, and measure how core transactions move between statuses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import seconds_between, utc_date, utc_hour
from ..operators import card_ingest, cdc, core_changes
from ..sources import tables
from .feeds import core_state
from .reports import amount_report, counted_successful_transactions, end_of_day_balance
from .storing import stored_run

SUCCESS = "200"
AMOUNT_COLUMNS = ("transaction_time", "amount", "account_id")


def redelivered_messages(card_events: DataFrame, core_feed: DataFrame) -> DataFrame:
    """Positions delivered more than once in either feed, with their copy count.

    ``differing`` compares whole rows: a position whose copies are not all
    identical has more than one distinct row.  Texts are compared by digest, so
    that they are not shuffled.
    """
    def one(df: DataFrame, source: str) -> DataFrame:
        return (df.select("pos", "feed", "published_at", F.sha2("value", 256).alias("digest"))
                .groupBy("pos")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("feed").alias("feed"),
                     # A struct keeps rows with a null value countable.
                     (F.count_distinct(F.struct("feed", "published_at", "digest")) > 1)
                     .alias("differing"))
                .where(F.col("copies") > 1)
                .select(F.lit(source).alias("source"), "pos", "feed", "copies", "differing"))
    return one(card_events, "card_events").unionByName(one(core_feed, "core_changes"))


def repeated_card_payloads(card_events: DataFrame) -> DataFrame:
    """Groups of positions whose message text is byte-for-byte identical."""
    messages = (card_events.where(F.col("value").isNotNull())
                .select("pos", F.sha2("value", 256).alias("_digest"),
                        F.length("value").alias("_len"), "published_at").dropDuplicates(["pos"]))
    first = F.min_by(F.col("published_at"), F.col("pos"))
    last = F.max_by(F.col("published_at"), F.col("pos"))
    return (messages.groupBy("_digest", "_len")
            .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
                 F.count(F.lit(1)).alias("positions"),
                 first.alias("_first_at"), last.alias("_last_at"))
            .where(F.col("positions") >= 2)
            .select("first_pos", "last_pos", "positions",
                    seconds_between(F.col("_last_at"), F.col("_first_at")).alias("seconds_apart")))


def late_card_events(card_events: DataFrame,
                     lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Valid card events published more than ``lag`` after they happened."""
    parsed = card_ingest.parse_card_messages(card_events)
    rows = (parsed.where(F.col("reason").isNull())
            .select("pos", "transaction_time", "published_at").distinct())
    delay = seconds_between(F.col("published_at"), F.col("transaction_time"))
    return (rows.where(delay > F.lit(lag.total_seconds()))
            .select("pos", "transaction_time", "published_at", delay.alias("delay_seconds"),
                    F.datediff(utc_date(F.col("published_at")),
                               utc_date(F.col("transaction_time"))).alias("days_late")))


def orphan_core_updates(changes: DataFrame) -> DataFrame:
    """Ids with updates but no valid insert, from typed change rows."""
    is_u = F.col("op_type") == "U"
    return (changes.groupBy("id")
            .agg(F.count(F.when(is_u, 1)).alias("updates"),
                 F.count(F.when(F.col("op_type") == "I", 1)).alias("_inserts"),
                 F.min(F.when(is_u, F.col("pos"))).alias("first_pos"),
                 F.max(F.when(is_u, F.col("pos"))).alias("last_pos"),
                 F.max_by(F.col("status"), F.when(is_u, F.col("pos"))).alias("last_status"))
            .where((F.col("updates") > 0) & (F.col("_inserts") == 0))
            .select("id", "updates", "first_pos", "last_pos", "last_status"))


def settlement_latency(history: DataFrame, changes_feed: DataFrame) -> DataFrame:
    """Seconds from a core transaction's insert to its first successful update.

    The success is the applied update with the smallest position whose status is
    '200'; its insert is the id's latest insert before it.  Times are the
    publication times of the two messages.
    """
    published = changes_feed.select("pos", "published_at").dropDuplicates(["pos"])
    success = (history.where((F.col("op_type") == "U") & (F.col("status") == SUCCESS))
               .groupBy("id").agg(F.min("pos").alias("success_pos")))
    inserts = history.where(F.col("op_type") == "I").select("id", F.col("pos").alias("_ipos"))
    insert_pos = (inserts.join(success, "id", "inner")
                  .where(F.col("_ipos") < F.col("success_pos"))
                  .groupBy("id", "success_pos").agg(F.max("_ipos").alias("insert_pos")))
    p_ins = published.select(F.col("pos").alias("insert_pos"), F.col("published_at").alias("_ti"))
    p_suc = published.select(F.col("pos").alias("success_pos"), F.col("published_at").alias("_ts"))
    return (insert_pos.join(p_ins, "insert_pos").join(p_suc, "success_pos")
            .select("id", "insert_pos", "success_pos",
                    seconds_between(F.col("_ts"), F.col("_ti")).alias("latency_seconds")))


def hourly_card_volume(cards: DataFrame) -> DataFrame:
    """Per UTC hour of card rows: events, amount and distinct accounts."""
    return (cards.withColumn("hour_start", utc_hour(F.col("transaction_time")))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"),
                 F.count_distinct("account_id").alias("distinct_accounts")))


# Jobs ------------------------------------------------------------------------

def run_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions delivered more than once and whether copies differ."""
    return redelivered_messages(tables.card_events(spark, tables_dir),
                                tables.core_changes(spark, tables_dir))


def run_repeated_card_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical payloads sent at different positions."""
    return repeated_card_payloads(tables.card_events(spark, tables_dir))


def run_late_card_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events published long after they happened."""
    return late_card_events(tables.card_events(spark, tables_dir))


def _flat_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_changes.core_change_flatten(tables.core_changes(spark, tables_dir))


def run_orphan_core_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with updates but no valid insert."""
    return orphan_core_updates(_flat_changes(spark, tables_dir))


def run_core_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status moves between consecutive versions."""
    return cdc.status_transitions(_flat_changes(spark, tables_dir))


def run_settlement_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from insert to first successful update."""
    return settlement_latency(cdc.change_history(_flat_changes(spark, tables_dir)),
                              tables.core_changes(spark, tables_dir))


def run_hourly_card_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly events, amount and distinct accounts from the feed."""
    return hourly_card_volume(card_ingest.card_flatten(
        tables.card_events(spark, tables_dir), columns=AMOUNT_COLUMNS))


def run_daily_amount_from_feeds(spark: SparkSession, tables_dir: str,
                                run_date="2021-11-20") -> DataFrame:
    """The amount report from the raw feeds: flattened cards and the current core state."""
    return stored_run(local_day_amount_report(spark, tables_dir, run_date), "amount_report", run_date)


def local_day_amount_report(spark: SparkSession, tables_dir: str, run_date,
                            zone: str = "UTC") -> DataFrame:
    """The amount report from the raw feeds, with card days as they fall in ``zone``."""
    cards = card_ingest.card_flatten(tables.card_events(spark, tables_dir), zone, AMOUNT_COLUMNS)
    return amount_report(cards, core_state(spark, tables_dir), run_date)


def run_local_day_amount_report(spark: SparkSession, tables_dir: str, run_date="2021-11-20",
                                zone: str = "Asia/Tehran") -> DataFrame:
    """Store the local-day amount report as the partition of its run date and return it."""
    return stored_run(local_day_amount_report(spark, tables_dir, run_date, zone),
                      "local_day_amount_report", run_date)


def run_successful_from_feeds(spark: SparkSession, tables_dir: str,
                              run_date="2021-11-20") -> DataFrame:
    """The successful-transactions report from the raw feeds."""
    cards = card_ingest.card_flatten(tables.card_events(spark, tables_dir), columns=(
        "transaction_time", "account_id", "account_number"))
    return stored_run(counted_successful_transactions(cards, core_state(spark, tables_dir), run_date),
                      "successful_transactions", run_date)


def run_eod_balance_from_feeds(spark: SparkSession, tables_dir: str,
                               run_date="2021-12-01") -> DataFrame:
    """End-of-day balances from the current core state of the change feed."""
    return stored_run(end_of_day_balance(core_state(spark, tables_dir), run_date),
                      "end_of_day_balance", run_date)
