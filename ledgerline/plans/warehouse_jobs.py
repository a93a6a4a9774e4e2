"""Warehouse refresh from stream-state snapshots, event files and publishing."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date
from ..operators import card_ingest, cdc, core_changes, snapshots
from ..session import ensure_checkpoint_dir, fresh_dir
from ..sinks import jdbc, messages, quarantine, warehouse
from ..sources import tables


def import_snapshots(pages: DataFrame, warehouse_root: str, quarantine_root: str,
                     states=("card", "core")) -> dict[str, str]:
    """Refresh the warehouse card and core tables from snapshot pages.

    Creates the tables if absent, writes each table's new version in full
    (readers switch only after the write has committed, so a failed load
    keeps the previous table) and appends invalid elements and unreadable
    pages to the quarantine.  Returns the new version folder per table.
    """
    spark = pages.sparkSession
    warehouse.create_warehouse(spark, warehouse_root)
    written = {}
    for state in states:
        # Typed once, used twice: the table and the quarantine.
        typed = snapshots.typed_state(pages, state).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            written[state] = warehouse.replace_table(snapshots.valid_rows(typed, state),
                                                     os.path.join(warehouse_root, state))
            quarantine.write_quarantine(snapshots.rejects(typed),
                                        os.path.join(quarantine_root, "snapshot_rejects"))
        finally:
            typed.unpersist()
    return written


def ingest_feeds(spark: SparkSession, tables_dir: str, quarantine_root: str,
                 zone: str = "UTC") -> dict[str, DataFrame]:
    """The card transactions and the current core state that both feeds hold, both stored.

    Each feed is parsed once; of its text only refused messages are kept, in quarantine.
    """
    ensure_checkpoint_dir(spark)

    def stored(parsed: DataFrame) -> DataFrame:
        refused = F.when(F.col("reason").isNotNull(), F.col("value"))
        return parsed.withColumn("value", refused).checkpoint()

    card = stored(card_ingest.parse_card_messages(tables.card_events(spark, tables_dir), zone))
    core = stored(core_changes.parse_core_messages(tables.core_changes(spark, tables_dir)))
    quarantine.write_quarantine(card_ingest.card_rejects(card),
                                os.path.join(quarantine_root, "card_rejects"))
    quarantine.write_quarantine(core_changes.change_rejects(core),
                                os.path.join(quarantine_root, "core_rejects"))
    return {"card": card_ingest.card_rows(card).drop("pos").checkpoint(),
            "core": cdc.current_state(core_changes.change_rows(core)).checkpoint()}


def refresh_from_feeds(spark: SparkSession, tables_dir: str, warehouse_root: str,
                       quarantine_root: str) -> None:
    """Replace the warehouse card and core tables with what the two feeds hold.

    The rows of both tables are stored before either table is replaced, so a failed load
    keeps the previous ones.
    """
    for name, table in ingest_feeds(spark, tables_dir, quarantine_root).items():
        warehouse.replace_table(table, os.path.join(warehouse_root, name))


def control_totals(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Rows, accounts and summed amounts of each warehouse table and UTC day."""
    def totals(name: str, time: str, amount: str) -> DataFrame:
        table = warehouse.read_current(spark, os.path.join(warehouse_root, name))
        return table.groupBy(F.lit(name).alias("table_name"), utc_date(F.col(time)).alias("day")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts"),
            F.sum(amount).alias("total"))
    return totals("card", "transaction_time", "amount").unionByName(
        totals("core", "transaction_date", "current_balance"))


def run_warehouse_refresh_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both feeds into a new warehouse and return its control totals."""
    root = fresh_dir(spark, "warehouse")
    refresh_from_feeds(spark, tables_dir, os.path.join(root, "tables"),
                       os.path.join(root, "quarantine"))
    return control_totals(spark, os.path.join(root, "tables"))


def _import_one(spark: SparkSession, tables_dir: str, state: str) -> DataFrame:
    root = fresh_dir(spark, "warehouse")
    import_snapshots(tables.state_pages(spark, tables_dir), os.path.join(root, "tables"),
                     os.path.join(root, "quarantine"), states=(state,))
    return warehouse.read_current(spark, os.path.join(root, "tables", state))


def run_warehouse_import_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the card snapshot into a new warehouse and return the loaded table."""
    return _import_one(spark, tables_dir, "card")


def run_warehouse_import_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the core snapshot into a new warehouse and return the loaded table."""
    return _import_one(spark, tables_dir, "core")


def run_snapshot_type_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable pages and elements failing the warehouse types."""
    return snapshots.snapshot_rejects(tables.state_pages(spark, tables_dir))


def publish_card_rows(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Publish every valid card row as a JSON message and read the messages back."""
    rows = card_ingest.card_flatten(tables.card_events(spark, tables_dir))
    messages.publish(rows, folder)
    return messages.read_published(spark, folder)


def run_event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid card rows published as keyless JSON messages with explicit nulls."""
    return publish_card_rows(spark, tables_dir, fresh_dir(spark, "card-messages"))


def export_warehouse_jdbc(spark: SparkSession, tables_dir: str, url: str,
                          properties: dict[str, str] | None = None,
                          batch_size: int = 10_000) -> None:
    """Import both snapshots and write them to tables ``dwh.card`` and ``dwh.core``."""
    pages = tables.state_pages(spark, tables_dir)
    jdbc.export_table(snapshots.card_snapshot_rows(pages), url, "dwh.card", properties, batch_size)
    jdbc.export_table(snapshots.core_snapshot_rows(pages), url, "dwh.core", properties, batch_size)
