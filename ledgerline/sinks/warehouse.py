"""Warehouse tables with all-or-nothing refresh, and report tables partitioned by run.

A warehouse table is a folder of versions.  A full refresh writes the new rows
into a fresh, time-ordered version folder; Spark marks the folder with
``_SUCCESS`` only when the whole write has committed.  Readers take the newest
committed version, so a load that fails part way leaves the previous table in
place - the "truncate, then insert" of a relational loader without its window
of an empty or half-loaded table.  Nothing is deleted; retention of old
versions is left to the operator.

Report tables are Parquet datasets partitioned by ``run_date``.  Rerunning a
date replaces exactly that date's partition, an empty result clears it, and
other dates are untouched.  Backfills replace every date of their range.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import as_date
from ..operators.repeats import COPIES, repeat_stored_rows
from ..session import ensure_checkpoint_dir
from ..sources.tables import CARD_SCHEMA, CORE_SCHEMA

COMMIT_MARKER = "_SUCCESS"
VERSION_PREFIX = "v-"
WAREHOUSE_SCHEMAS = {"card": CARD_SCHEMA, "core": CORE_SCHEMA}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Version folders of a table whose write committed, oldest first."""
    fs, root = _hadoop_path(spark, table_root)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                versions.append(name)
    return sorted(versions)


def current_version_path(spark: SparkSession, table_root: str) -> str | None:
    versions = committed_versions(spark, table_root)
    return os.path.join(table_root, versions[-1]) if versions else None


def replace_table(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the table's newest version; returns the version folder.

    Readers switch to it only once Spark has committed the whole write.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = os.path.join(table_root, f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return path


def create_table_if_absent(spark: SparkSession, table_root: str, schema: T.StructType) -> None:
    """An empty first version, so readers find a typed table before any load."""
    if current_version_path(spark, table_root) is None:
        replace_table(spark.createDataFrame([], schema), table_root)


def create_warehouse(spark: SparkSession, warehouse_root: str) -> None:
    """Create the card and core tables if they do not exist yet."""
    for name, schema in WAREHOUSE_SCHEMAS.items():
        create_table_if_absent(spark, os.path.join(warehouse_root, name), schema)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    path = current_version_path(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(path)


def replace_date_partitions(df: DataFrame, table_path: str, first, last=None,
                            column: str = "run_date") -> None:
    """Make the ``column`` partitions ``first``..``last`` hold exactly ``df``'s rows.

    The rows are computed and stored before any old ones go, so a failed run leaves them.
    Dates with rows are then overwritten in one job, and only dates without any are cleared.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    d0 = as_date(first)
    d1 = as_date(last) if last is not None else d0
    stored = df.where(F.col(column).between(F.lit(d0), F.lit(d1))).checkpoint()
    filled = {row[0] for row in stored.select(column).distinct().collect()}
    (repeat_stored_rows(stored, column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))
    empty = spark.createDataFrame([], df.drop(column, COPIES).schema)
    for day in (d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)):
        if day not in filled:
            empty.write.mode("overwrite").parquet(
                os.path.join(table_path, f"{column}={day.isoformat()}"))


def replace_run_partitions(df: DataFrame, table_path: str, first, last=None) -> None:
    """Replace the ``run_date`` partitions ``first``..``last`` of a report table."""
    replace_date_partitions(df, table_path, first, last, "run_date")


def replace_report_run(report: DataFrame, table_path: str, run_date) -> None:
    """Store one run of a report as partition ``run_date`` (replacing any earlier run)."""
    replace_run_partitions(report.withColumn("run_date", F.lit(as_date(run_date))),
                           table_path, run_date)


def read_runs(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)
