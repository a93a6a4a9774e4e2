"""The ``dwh`` schema as Spark catalog tables over the warehouse folders.

``create_warehouse_schema`` declares the five tables as external Parquet tables, so they
can be queried with Spark SQL by name: card and core facts partitioned by UTC ``day``, and
the three reports partitioned by ``run_date``.

Every day of a fact table has a location of its own in the catalog.  A refresh writes the
days that changed into a new folder and points them there once all are written.  So a load
that fails leaves every day as it was, and a report on a day reads that day only.

A report run is an ``INSERT OVERWRITE`` of its static ``run_date`` partition: a rerun
replaces it and an empty result leaves it empty.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import as_date, utc_date
from ..operators.repeats import COPIES, repeat_stored_rows
from ..session import ensure_checkpoint_dir
from ..sources.tables import BALANCE_SCHEMA, CARD_SCHEMA, CORE_SCHEMA

REPORT_SCHEMAS = {
    "amount_report": T.StructType([
        T.StructField("transaction_type", T.IntegerType()),
        T.StructField("account_id", T.IntegerType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("transaction_amount", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
    ]),
    "successful_transactions": T.StructType([
        T.StructField("account_number", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
    ]),
    "end_of_day_balance": BALANCE_SCHEMA,
}
FACT_SCHEMAS = {"card": CARD_SCHEMA, "core": CORE_SCHEMA}
# The time that decides the day of a fact row; rows without a time are in a day of their own.
FACT_TIMES = {"card": "transaction_time", "core": "transaction_date"}
NO_DAY = dt.date(1900, 1, 1)


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_warehouse_schema(spark: SparkSession, root: str, database: str = "dwh") -> None:
    """Create the database and its five tables if they do not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name, schema in FACT_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_columns_ddl(schema)}, `day` date) "
                  f"USING parquet PARTITIONED BY (day) LOCATION '{os.path.join(root, name)}'")
    for name, schema in REPORT_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} "
                  f"({_columns_ddl(schema)}, `run_date` date) USING parquet "
                  f"PARTITIONED BY (run_date) LOCATION '{os.path.join(root, name)}'")


def _day_contents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(day, rows, sum)``: how many rows a day has, and the sum of their hashes."""
    return rows.groupBy("day").agg(F.count("*").alias("rows"), F.sum(
        F.xxhash64(*columns).cast("decimal(20,0)")).alias("sum"))


def refresh_fact_table(df: DataFrame, root: str, name: str, database: str = "dwh") -> list[dt.date]:
    """Make fact table ``name`` hold exactly the rows of ``df``; returns the days that changed.

    Only those days are written and switched.
    """
    spark, table = df.sparkSession, f"{database}.{name}"
    ensure_checkpoint_dir(spark)
    columns = FACT_SCHEMAS[name].names
    day = F.coalesce(utc_date(F.col(FACT_TIMES[name])), F.lit(NO_DAY))
    rows = df.select(*columns, day.alias("day")).checkpoint()
    old = _day_contents(spark.table(table), columns).toDF("day", "old_rows", "old_sum")
    changed = {r["day"]: r["rows"] is not None for r in _day_contents(rows, columns).join(old, "day", "full").where(
        "NOT (rows <=> old_rows AND sum <=> old_sum)").collect()}
    folder = os.path.join(root, name, f"load-{uuid.uuid4().hex}")
    filled = sorted(d for d, has_rows in changed.items() if has_rows)
    if filled:
        # Adaptive execution splits large days over several tasks and joins small ones.
        (rows.where(F.col("day").isin(filled)).hint("rebalance", "day")
         .write.partitionBy("day").parquet(folder))
    for d in sorted(changed):
        partition = f"PARTITION (day = DATE '{d.isoformat()}')"
        if changed[d]:
            location = f"'{folder}/day={d.isoformat()}'"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {location}")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {location}")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
    spark.catalog.refreshTable(table)
    return sorted(changed)


def insert_report_run(report: DataFrame, table: str, run_date) -> None:
    """Replace partition ``run_date`` of report ``table`` with ``report``'s rows.

    The report is computed and stored before the old rows go, so a failed run leaves them.
    """
    spark = report.sparkSession
    ensure_checkpoint_dir(spark)
    report = repeat_stored_rows(report.checkpoint())
    day = as_date(run_date)
    columns = [f.name for f in spark.table(table).schema.fields if f.name != "run_date"]
    view = f"_report_run_{abs(hash((table, day.isoformat())))}"
    report.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (run_date = DATE '{day.isoformat()}') "
                  f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_report_range(report: DataFrame, table: str, first, last) -> None:
    """Replace the partitions ``first``..``last`` with ``report`` (which has ``run_date``).

    The report is computed and stored before any old rows go, so a failed run leaves them.
    Dates with rows are then overwritten in one job, and only dates without any are cleared.
    """
    spark = report.sparkSession
    ensure_checkpoint_dir(spark)
    d0, d1 = as_date(first), as_date(last)
    fields = [f for f in spark.table(table).schema.fields if f.name != "run_date"]
    stored = (report.where(report["run_date"].between(d0, d1))
              .select(*[f.name for f in fields], "run_date", *{COPIES}.intersection(report.columns)).checkpoint())
    filled = {row.run_date for row in stored.select("run_date").distinct().collect()}
    repeat_stored_rows(stored, "run_date").write.option("partitionOverwriteMode", "dynamic").insertInto(
        table, overwrite=True)
    empty = spark.createDataFrame([], T.StructType(fields))
    for day in (d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)):
        if day not in filled:
            insert_report_run(empty, table, day)
