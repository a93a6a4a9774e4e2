"""Incremental upkeep of the core state table.

The kept state is one row per id with its last insert and last update (the
buffer of :func:`ledgerline.operators.cdc.latest_change_aggs`), stored in
Parquet partitioned by a hash bucket of the id.  Merging a batch of changes
reads and rewrites only the buckets the batch touches: the merged buckets are
staged first (a table cannot be overwritten while it is being read), then
swapped in with a dynamic partition overwrite.  Because the merge keeps the
later of the kept and new change by position, merging the same batch twice
changes nothing, and batches may arrive in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc, core_changes
from ..session import fresh_dir
from ..sources import tables
from .feeds import median_pos

# Number of id buckets; size it so one bucket holds a few hundred MB of state.
BUCKETS = 16


def _bucket(col: str = "id", buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_state(changes: DataFrame, state_path: str, buckets: int = BUCKETS) -> None:
    """Write the kept state computed from ``changes`` (typed change rows)."""
    (cdc.latest_changes(changes).withColumn("bucket", _bucket(buckets=buckets))
     .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(state_path))


def merge_batch(spark: SparkSession, changes: DataFrame, state_path: str, staging_root: str,
                buckets: int = BUCKETS) -> None:
    """Upsert a batch of typed change rows into the kept state at ``state_path``."""
    batch = cdc.latest_changes(changes).withColumn("bucket", _bucket(buckets=buckets))
    touched = batch.select("bucket").distinct()
    kept = spark.read.parquet(state_path).join(touched, "bucket", "left_semi")
    merged = cdc.merge_latest(kept.drop("bucket"), batch.drop("bucket")) \
        .withColumn("bucket", _bucket(buckets=buckets))
    staged = os.path.join(staging_root, f"merge-{os.urandom(6).hex()}")
    merged.repartition("bucket").write.partitionBy("bucket").parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(state_path))


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current rows of the kept state."""
    return cdc.state_from_latest(spark.read.parquet(state_path)).select(*cdc.STATE_COLUMNS)


def run_core_state_incremental_merge(spark: SparkSession, tables_dir: str,
                                     last_pos: int | None = None, batches: int = 2) -> DataFrame:
    """Write the state at ``last_pos`` (median position by default), then merge
    the later changes in ``batches`` position ranges, and return the state."""
    raw = tables.core_changes(spark, tables_dir)
    if last_pos is None:
        last_pos = median_pos(raw)
    root = fresh_dir(spark, "core-merge")
    state_path = os.path.join(root, "state")
    write_state(core_changes.core_change_flatten(raw.where(F.col("pos") <= last_pos)), state_path)
    top = int(raw.agg(F.max("pos")).first()[0] or last_pos)
    step = max(1, -(-(top - last_pos) // batches))
    lo = last_pos
    while lo < top:
        hi = min(top, lo + step)
        batch = raw.where((F.col("pos") > lo) & (F.col("pos") <= hi))
        merge_batch(spark, core_changes.core_change_flatten(batch), state_path, root)
        lo = hi
    return read_state(spark, state_path)


# Change history ----------------------------------------------------------------

def versions_as_changes(history: DataFrame) -> DataFrame:
    """The applied changes behind stored versions, as typed change rows.

    An insert version carries its whole row and an update version its three
    fields, which is all that applying them again needs; updates that were
    never applied cannot apply later either, since changes apply in position
    order.
    """
    is_i = F.col("op_type") == "I"
    return history.select(
        "pos", "op_type", "id",
        *[F.when(is_i, F.col(c)).alias(c) for c in cdc.KEPT_FIELDS if c != "transaction_date"],
        "status", "transaction_code", "current_balance",
        F.when(is_i, F.col("transaction_date")).alias("transaction_date"))


def write_history(changes: DataFrame, history_path: str, buckets: int = BUCKETS) -> None:
    """Write the version history of typed change rows, partitioned by id bucket."""
    (cdc.change_history(changes).withColumn("bucket", _bucket(buckets=buckets))
     .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(history_path))


def extend_history(spark: SparkSession, new_changes: DataFrame, history_path: str,
                   staging_root: str, buckets: int = BUCKETS) -> None:
    """Append the versions of later changes and close the versions they supersede.

    Only the id buckets touched by the new changes are read and rewritten: their
    stored versions are turned back into changes, combined with the new ones,
    and their history recomputed (which sets ``valid_to_pos`` of each previous
    current version); the result replaces those bucket partitions.
    """
    touched = new_changes.select(_bucket(buckets=buckets).alias("bucket")).distinct()
    stored = spark.read.parquet(history_path).join(touched, "bucket", "left_semi")
    combined = versions_as_changes(stored).unionByName(
        new_changes.select(*core_changes.CHANGE_COLUMNS))
    staged = os.path.join(staging_root, f"history-{os.urandom(6).hex()}")
    (cdc.change_history(combined).withColumn("bucket", _bucket(buckets=buckets))
     .repartition("bucket").write.partitionBy("bucket").parquet(staged))
    (spark.read.parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select(*cdc.HISTORY_COLUMNS)


def run_core_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every applied version of each core transaction with its validity range, as stored."""
    path = os.path.join(fresh_dir(spark, "core-history"), "history")
    write_history(core_changes.core_change_flatten(tables.core_changes(spark, tables_dir)), path)
    return read_history(spark, path)
