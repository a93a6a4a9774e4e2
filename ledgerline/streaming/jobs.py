"""Streaming jobs: card ingestion, core state, and live monitors.

Every job reads a feed as a stream with a fixed schema, keeps its progress and
state in a checkpoint folder, and writes idempotent micro-batch outputs, so a
restart resumes where it stopped without losing or repeating a message.
``run`` helpers process everything available and stop (``availableNow``); the
same query objects run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import seconds_between, utc_date, utc_hour
from ..operators import card_ingest, cdc, core_changes
from ..sources.tables import CARD_SCHEMA, CORE_SCHEMA
from . import publish
from .sources import feed_stream, without_redeliveries

CARD_TABLE_COLUMNS = ["pos"] + card_ingest.CARD_ROW_COLUMNS


def run_until_caught_up(spark: SparkSession, writer,
                        state_partitions: int | None = None) -> None:
    """Start ``writer``, process everything available, and stop.

    A new query fixes its number of state partitions when it first starts (a
    restart reuses the number kept in its checkpoint).  By default that is the
    cluster's total cores rather than the session's shuffle partitions, which
    are sized for large batch shuffles; the session setting is restored once
    the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Card ingestion ---------------------------------------------------------------

def start_card_ingest(stream: DataFrame, out_root: str, zone: str = "UTC"):
    """Writer that appends each valid card message once to the card table.

    Redeliveries are dropped on the way in; each micro-batch is parsed once
    (cached for its two outputs), valid rows go to ``card`` partitioned by card
    day and rejects to ``card_rejects``, both under the batch's id.
    """
    deduped = without_redeliveries(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = card_ingest.parse_card_messages(batch, zone).persist()
        try:
            valid = (parsed.where(F.col("reason").isNull())
                     .select(*CARD_TABLE_COLUMNS)
                     .withColumn("card_day", utc_date(F.col("transaction_time"))))
            publish.write_batch(valid, os.path.join(out_root, "card"), batch_id, ["card_day"])
            rejects = parsed.where(F.col("reason").isNotNull()).select("pos", "feed", "value", "reason")
            publish.write_batch(rejects, os.path.join(out_root, "card_rejects"), batch_id)
        finally:
            parsed.unpersist()

    return (deduped.writeStream.foreachBatch(write)
            .option("checkpointLocation", publish.checkpoint_path(out_root, "card_ingest")))


def run_card_ingest(spark: SparkSession, source: str, out_root: str, zone: str = "UTC",
                    files_per_batch: int | None = None) -> None:
    run_until_caught_up(spark, start_card_ingest(feed_stream(spark, source, files_per_batch),
                                           out_root, zone))


def card_table(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType([T.StructField("pos", T.LongType())] + CARD_SCHEMA.fields)
    return publish.read_batches(spark, os.path.join(out_root, "card"), schema) \
        .select(*CARD_TABLE_COLUMNS)


# Core state ---------------------------------------------------------------------

def start_core_state(stream: DataFrame, out_root: str):
    """Writer keeping each core transaction's current state.

    The last insert and last update of every id are a streaming aggregate
    (held in the state store, never expired: late changes still apply).  In
    update mode each micro-batch emits the ids it changed, which are published
    as new rows of the state table.
    """
    parsed = core_changes.parse_core_messages(stream)
    latest = (parsed.where(F.col("kind") == "apply")
              .groupBy("id").agg(*cdc.latest_change_aggs()))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = cdc.state_from_latest(batch).select(*cdc.STATE_COLUMNS)
        publish.write_batch(rows, os.path.join(out_root, "core_state"), batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", publish.checkpoint_path(out_root, "core_state")))


def start_core_rejects(stream: DataFrame, out_root: str):
    """Writer of invalid core inserts and updates to the quarantine.

    Only the positions of rejects are remembered, to drop their redeliveries.
    """
    rejects = core_changes.parse_core_messages(stream).where(F.col("kind") == "reject")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish.write_batch(core_changes.change_rejects(batch),
                            os.path.join(out_root, "core_rejects"), batch_id)

    return (without_redeliveries(rejects).writeStream.foreachBatch(write)
            .option("checkpointLocation", publish.checkpoint_path(out_root, "core_rejects")))


def run_core_state(spark: SparkSession, source: str, out_root: str,
                   files_per_batch: int | None = None) -> None:
    run_until_caught_up(spark, start_core_state(feed_stream(spark, source, files_per_batch),
                                                out_root))
    run_until_caught_up(spark, start_core_rejects(feed_stream(spark, source, files_per_batch),
                                                  out_root))


def core_state_table(spark: SparkSession, out_root: str, before: int | None = None) -> DataFrame:
    """The published state: the newest row of every id, of batches under ``before`` if given."""
    schema = T.StructType(CORE_SCHEMA.fields + [T.StructField("batch_id", T.IntegerType())])
    published = publish.read_batches(spark, os.path.join(out_root, "core_state"), schema)
    if before is not None:
        published = published.where(F.col("batch_id") < before)
    return publish.latest_per_key(published, ["id"]).select(*cdc.STATE_COLUMNS)


# Monitors -------------------------------------------------------------------------

def _valid_cards(batch: DataFrame) -> DataFrame:
    parsed = card_ingest.parse_card_messages(batch)
    return parsed.where(F.col("reason").isNull())


def start_additive_monitor(stream: DataFrame, out_root: str, name: str, partials):
    """Writer of per-batch partial aggregates (counts and sums) of a deduplicated feed."""
    deduped = without_redeliveries(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish.write_batch(partials(batch), os.path.join(out_root, name), batch_id)

    return (deduped.writeStream.foreachBatch(write)
            .option("checkpointLocation", publish.checkpoint_path(out_root, name)))


def minute_partials(batch: DataFrame) -> DataFrame:
    cards = _valid_cards(batch)
    return (cards.groupBy(F.window("transaction_time", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum")))


def daily_account_partials(batch: DataFrame) -> DataFrame:
    cards = _valid_cards(batch)
    return (cards.groupBy("account_id", utc_date(F.col("transaction_time")).alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum")))


def run_monitor(spark: SparkSession, source: str, out_root: str, name: str, partials,
                files_per_batch: int | None = None) -> None:
    run_until_caught_up(spark, start_additive_monitor(
        feed_stream(spark, source, files_per_batch), out_root, name, partials))


def monitor_table(spark: SparkSession, out_root: str, name: str, keys: list[str],
                  measures: list[str]) -> DataFrame:
    return publish.sum_partials(spark.read.parquet(os.path.join(out_root, name)), keys, measures)


def reject_rate_partials(source_name: str):
    """Per-batch counts of messages, rejects and ignored messages per hour."""
    def partials(batch: DataFrame) -> DataFrame:
        if source_name == "card_events":
            parsed = card_ingest.parse_card_messages(batch)
            rejected = F.col("reason").isNotNull()
            ignored = F.lit(False)
        else:
            parsed = core_changes.parse_core_messages(batch)
            rejected = F.col("kind") == "reject"
            ignored = F.col("kind") == "ignore"
        return (parsed.groupBy(F.lit(source_name).alias("source"),
                               utc_hour(F.col("published_at")).alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.count(F.when(rejected, 1)).alias("rejected"),
                     F.count(F.when(ignored, 1)).alias("ignored")))
    return partials


def start_redelivery_dedupe(stream: DataFrame, out_root: str):
    """Writer passing each feed position on exactly once (Parquet file sink)."""
    return (without_redeliveries(stream)
            .select("pos", "feed", "published_at", "value")
            .writeStream.format("parquet").outputMode("append")
            .option("path", os.path.join(out_root, "deduplicated"))
            .option("checkpointLocation", publish.checkpoint_path(out_root, "deduplicated")))


def start_card_core_match(cards: DataFrame, changes: DataFrame, out_root: str,
                          bound: dt.timedelta = dt.timedelta(minutes=10)):
    """Writer of card events matched to core inserts of the same transaction.

    A stream-stream inner join on occurrence and account with the insert time
    within ``bound`` of the card time.  No event-time watermark bounds the join
    state, so a late message on either side still finds its partner, and the
    state grows with the feeds.
    """
    c = card_ingest.parse_card_messages(without_redeliveries(cards))
    c = c.where(F.col("reason").isNull() & F.col("occurrence_id").isNotNull()
                & F.col("account_id").isNotNull()) \
        .select(F.col("pos").alias("card_pos"), F.col("occurrence_id").alias("c_occ"),
                F.col("account_id").alias("c_acct"), F.col("transaction_time").alias("c_time"))
    k = core_changes.parse_core_messages(without_redeliveries(changes))
    k = k.where((F.col("kind") == "apply") & (F.col("op_type") == "I")) \
        .select(F.col("pos").alias("core_pos"), F.col("occurrence_id").alias("k_occ"),
                F.col("account_id").alias("k_acct"), "id",
                F.col("transaction_date").alias("k_time"))
    seconds = int(bound.total_seconds())
    cond = ((F.col("c_occ") == F.col("k_occ")) & (F.col("c_acct") == F.col("k_acct"))
            & (F.col("k_time") >= F.col("c_time") - F.expr(f"INTERVAL {seconds} SECONDS"))
            & (F.col("k_time") <= F.col("c_time") + F.expr(f"INTERVAL {seconds} SECONDS")))
    matched = c.join(k, cond, "inner").select(
        "card_pos", "core_pos", F.col("c_occ").alias("occurrence_id"), "id",
        seconds_between(F.col("k_time"), F.col("c_time")).alias("lag_seconds"))
    return (matched.writeStream.format("parquet").outputMode("append")
            .option("path", os.path.join(out_root, "card_core_match"))
            .option("checkpointLocation", publish.checkpoint_path(out_root, "card_core_match")))


def start_account_latest_balance(stream: DataFrame, out_root: str):
    """Writer of the core state that also publishes each touched account's latest row.

    A changed id touches its new account and the one it was under before.  Both
    are recomputed from the published state and published as new rows of the
    account table; an account without rows left gets a row with a null ``id``.
    """
    parsed = core_changes.parse_core_messages(stream)
    latest = (parsed.where(F.col("kind") == "apply")
              .groupBy("id").agg(*cdc.latest_change_aggs()))
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = cdc.state_from_latest(batch).select(*cdc.STATE_COLUMNS).persist()
        try:
            before = core_state_table(spark, out_root, batch_id).join(
                rows.select("id"), "id", "left_semi").select("account_id")
            touched = (rows.select("account_id").union(before)
                       .where(F.col("account_id").isNotNull()).distinct().persist())
            touched.count()
            publish.write_batch(rows, os.path.join(out_root, "core_state"), batch_id)
            state = core_state_table(spark, out_root).join(touched, "account_id", "left_semi")
            publish.write_batch(touched.join(latest_row_per_account(state), "account_id", "left"),
                                os.path.join(out_root, "account_balance"), batch_id)
            touched.unpersist()
        finally:
            rows.unpersist()

    return (latest.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", publish.checkpoint_path(out_root, "account_balance")))


def latest_row_per_account(state: DataFrame) -> DataFrame:
    """Per non-null account: the row with the latest time, then larger id, then
    larger balance (null lowest)."""
    order = F.struct(F.col("transaction_date"), F.col("id"),
                     F.col("current_balance").isNotNull(), F.col("current_balance"))
    return (state.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.max_by(F.struct("id", "transaction_date", "current_balance"), order).alias("_r"))
            .select("account_id", "_r.id", "_r.transaction_date", "_r.current_balance"))
