"""Jobs over the raw feeds: flattening, quarantine and core state.

Each ``run_*`` function takes the session and the folder holding the feed
tables and returns the lazy result; refused messages are stored in quarantine first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import card_ingest, cdc, core_changes
from ..sources import tables
from .storing import stored_rejects


def run_card_flatten(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Valid card messages as typed card rows with a stable id, one per message position."""
    return card_ingest.card_flatten(tables.card_events(spark, tables_dir), zone)


def run_card_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused card message with the first rule it failed."""
    return stored_rejects(card_ingest.card_event_rejects(tables.card_events(spark, tables_dir)),
                          "card_rejects")


def run_card_local_time(spark: SparkSession, tables_dir: str,
                        zone: str = "UTC") -> DataFrame:
    """Card event time shifted into a configured time zone, with the offset."""
    return card_ingest.card_local_time(tables.card_events(spark, tables_dir), zone)


def run_core_change_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid core inserts and updates as typed rows in feed order."""
    return core_changes.core_change_flatten(tables.core_changes(spark, tables_dir))


def run_core_change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable core messages and invalid inserts or updates, with a reason."""
    return stored_rejects(core_changes.core_change_rejects(tables.core_changes(spark, tables_dir)),
                          "core_rejects")


def core_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current core state computed from the whole change feed."""
    return cdc.current_state(core_changes.core_change_flatten(
        tables.core_changes(spark, tables_dir)))


def run_core_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every core transaction (last insert patched by a newer update)."""
    return core_state(spark, tables_dir)


def median_pos(changes: DataFrame, ranges: int = 1000) -> int:
    """The middle one of a feed's distinct positions, the smaller of two (0 if it has none).

    Counts positions in at most ``ranges`` equal ranges, then does the same within
    the range that holds the middle one, until a single position is left.
    """
    positions = changes.select("pos").distinct()
    low, high, total = positions.agg(F.min("pos"), F.max("pos"), F.count("pos")).first()
    if not total:
        return 0
    ahead = (total - 1) // 2
    while low < high:
        width = -(-(high - low + 1) // ranges)
        counts = (positions.where(F.col("pos").between(low, high))
                  .groupBy(F.expr(f"(pos - {low}) div {width}").alias("part")).count())
        for part, count in sorted(counts.collect()):
            if ahead < count:
                break
            ahead -= count
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low


def run_core_state_as_of(spark: SparkSession, tables_dir: str,
                         last_pos: int | None = None) -> DataFrame:
    """State after position ``last_pos``; the feed's median position by default."""
    raw = tables.core_changes(spark, tables_dir)
    if last_pos is None:
        last_pos = median_pos(raw)
    # Filtering the raw feed first lets the position bound reach the Parquet
    # scan, so later messages are neither read nor parsed.
    return cdc.current_state(core_changes.core_change_flatten(
        raw.where(F.col("pos") <= F.lit(last_pos))))
