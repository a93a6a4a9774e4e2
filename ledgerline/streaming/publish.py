"""Idempotent micro-batch outputs.

Each micro-batch writes into its own ``batch_id`` partition with overwrite, so
a batch that is retried after a failure replaces its earlier attempt instead
of adding to it.  Readers combine the partitions: additive partial results
are summed, changed rows are resolved to the newest batch per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table_path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``table_path``."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)))
    cols = (partition_by or []) + ["batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(table_path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, table_path: str, schema_if_empty=None) -> DataFrame:
    if not _exists(spark, table_path) and schema_if_empty is not None:
        return spark.createDataFrame([], schema_if_empty)
    return spark.read.parquet(table_path)


def latest_per_key(published: DataFrame, keys: list[str]) -> DataFrame:
    """The newest published row of each key."""
    values = [c for c in published.columns if c not in keys and c != "batch_id"]
    latest = published.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def sum_partials(published: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Add up additive per-batch partial aggregates of each key."""
    return published.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def checkpoint_path(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)
