"""Typed schemas and readers for the tables the jobs consume and produce.

Every table is a Parquet dataset named ``<name>.parquet`` under a tables folder,
the layout of both the raw landing zone and the warehouse.  Readers return the
lazy scan only, so column pruning and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw feed message: where it came from, its position and the JSON text.
FEED_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

STATE_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
])

# Warehouse card transaction, one row per card message.
CARD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("transaction_time", T.TimestampType(), True),
    T.StructField("request_code", T.IntegerType(), True),
    T.StructField("card_no", T.StringType(), True),
    T.StructField("account_number", T.StringType(), True),
    T.StructField("terminal_id", T.StringType(), True),
    T.StructField("terminal_type", T.IntegerType(), True),
    T.StructField("reference_id", T.StringType(), True),
    T.StructField("amount", T.LongType(), True),
    T.StructField("occurrence_id", T.StringType(), True),
    T.StructField("response_code", T.StringType(), True),
    T.StructField("credit_name", T.StringType(), True),
    T.StructField("debit_name", T.StringType(), True),
    T.StructField("account_id", T.IntegerType(), True),
])
CARD_COLUMNS = [f.name for f in CARD_SCHEMA.fields]

# Warehouse core transaction (current state of one core-banking transaction).
CORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("transaction_type", T.IntegerType(), True),
    T.StructField("account_id", T.IntegerType(), True),
    T.StructField("occurrence_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("transaction_code", T.StringType(), True),
    T.StructField("current_balance", T.LongType(), True),
    T.StructField("transaction_date", T.TimestampType(), True),
])
CORE_COLUMNS = [f.name for f in CORE_SCHEMA.fields]

BALANCE_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType(), False),
    T.StructField("account_id", T.IntegerType(), True),
    T.StructField("current_balance", T.LongType(), True),
])

SCHEMAS = {
    "card_events": FEED_SCHEMA,
    "core_changes": FEED_SCHEMA,
    "state_pages": STATE_PAGES_SCHEMA,
    "wh_card": CARD_SCHEMA,
    "wh_core": CORE_SCHEMA,
    "balance_history": BALANCE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark reads it from."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_small_scan(df: DataFrame, key: str = "pos") -> DataFrame:
    """Spread a scan that produced fewer splits than the cluster has cores.

    Parsing JSON messages is the costliest step per row.  A landing folder of
    many files already yields plenty of splits and is left alone (no shuffle);
    only a scan of very few large row groups is redistributed so that parsing
    is not confined to one or two tasks.  It is hashed on ``key``, so the
    copies of a message meet in one task and collapsing them later needs no
    second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def card_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "card_events"))


def core_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "core_changes"))


def state_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_pages")


def wh_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wh_card")


def wh_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wh_core")


def balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "balance_history")
