"""Streaming jobs run over the feed tables of a tables folder.

Each job streams the feed table as it lands (here the table's files are
the landing zone), processes everything available, stops, and returns the
table the stream maintains.  Outputs and checkpoints go to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import table_path
from . import jobs
from .sources import feed_stream


def run_card_stream_ingest(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Card feed appended once per position to the card table by card day."""
    out = fresh_dir(spark, "card-stream")
    jobs.run_card_ingest(spark, table_path(tables_dir, "card_events"), out, zone)
    return jobs.card_table(spark, out)


def run_core_stream_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core state kept by a streaming aggregate and published per batch."""
    out = fresh_dir(spark, "core-stream")
    jobs.run_core_state(spark, table_path(tables_dir, "core_changes"), out)
    return jobs.core_state_table(spark, out)


def run_stream_card_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-minute card volume and amount from the card stream."""
    out = fresh_dir(spark, "minute-counts")
    jobs.run_monitor(spark, table_path(tables_dir, "card_events"), out, "minute_counts",
                     jobs.minute_partials)
    return jobs.monitor_table(spark, out, "minute_counts", ["window_start"],
                              ["events", "amount_sum"])


def run_stream_daily_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-account daily card totals from the card stream."""
    out = fresh_dir(spark, "account-totals")
    jobs.run_monitor(spark, table_path(tables_dir, "card_events"), out, "account_totals",
                     jobs.daily_account_partials)
    return jobs.monitor_table(spark, out, "account_totals", ["account_id", "transaction_date"],
                              ["events", "amount_sum"])


def run_stream_reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and hour: messages, rejects, ignored."""
    out = fresh_dir(spark, "reject-rate")
    result = None
    for source in ("card_events", "core_changes"):
        name = f"reject_rate_{source}"
        jobs.run_monitor(spark, table_path(tables_dir, source), out, name,
                         jobs.reject_rate_partials(source))
        part = jobs.monitor_table(spark, out, name, ["source", "hour_start"],
                                  ["messages", "rejected", "ignored"])
        result = part if result is None else result.unionByName(part)
    return result


def run_stream_redelivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed position passed on exactly once."""
    out = fresh_dir(spark, "dedupe")
    jobs.run_until_caught_up(spark, jobs.start_redelivery_dedupe(
        feed_stream(spark, table_path(tables_dir, "card_events")), out))
    return spark.read.parquet(os.path.join(out, "deduplicated"))


def run_stream_card_core_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card events matched to core inserts within ten minutes."""
    out = fresh_dir(spark, "card-core-match")
    jobs.run_until_caught_up(spark, jobs.start_card_core_match(
        feed_stream(spark, table_path(tables_dir, "card_events")),
        feed_stream(spark, table_path(tables_dir, "core_changes")), out))
    return spark.read.parquet(os.path.join(out, "card_core_match"))


def run_stream_account_latest_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest balance per account from the core stream."""
    out = fresh_dir(spark, "account-balance")
    jobs.run_until_caught_up(spark, jobs.start_account_latest_balance(
        feed_stream(spark, table_path(tables_dir, "core_changes")), out))
    published = spark.read.parquet(os.path.join(out, "account_balance"))
    from .publish import latest_per_key
    return latest_per_key(published, ["account_id"]).where(F.col("id").isNotNull()).select(
        "account_id", "id", "transaction_date", "current_balance")
