"""Copies of the warehouse for others: text files for a database, and tables without names."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import keyed_token
from ..session import fresh_dir
from ..sinks import bulk_text
from ..sources import tables

# Personal columns: the column that replaces each one, and the purpose of its tokens.
TOKENS = {
    "card_no": ("card_token", "card"),
    "account_number": ("account_number_token", "account number"),
    "credit_name": ("credit_name_token", "name"),
    "debit_name": ("debit_name_token", "name"),
    "account_id": ("account_token", "account"),
}


def export_warehouse_text(card: DataFrame, core: DataFrame, folder: str) -> DataFrame:
    """Write both tables below ``folder`` for a bulk load; returns ``(table_name, record)`` read back."""
    spark, records = card.sparkSession, []
    for name, table in (("card", card), ("core", core)):
        path = os.path.join(folder, name)
        bulk_text.write_records(table, path)
        records.append(bulk_text.read_records(spark, path).select(F.lit(name).alias("table_name"), "record"))
    return records[0].unionByName(records[1])


def with_tokens(table: DataFrame, secret: str) -> DataFrame:
    """A warehouse table with tokens in place of people, cards and accounts."""
    return table.select(*[
        keyed_token(F.col(c), secret, TOKENS[c][1]).alias(TOKENS[c][0]) if c in TOKENS else F.col(c)
        for c in table.columns])


def write_pseudonymised_copy(card: DataFrame, core: DataFrame, folder: str, secret: str) -> None:
    """Write copies of both tables with tokens below ``folder``, replacing earlier ones.

    One secret gives the same tokens in both copies and on every run.
    """
    for name, table in (("card", card), ("core", core)):
        with_tokens(table, secret).write.mode("overwrite").parquet(os.path.join(folder, name))


def run_warehouse_bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of a new text export of the warehouse card and core tables."""
    return export_warehouse_text(
        tables.wh_card(spark, tables_dir).select(*tables.CARD_COLUMNS),
        tables.wh_core(spark, tables_dir).select(*tables.CORE_COLUMNS), fresh_dir(spark, "bulk-export"))


def run_pseudonymised_warehouse_copy(spark: SparkSession, tables_dir: str,
                                     secret: str | None = None) -> DataFrame:
    """The card table of a new copy without names, cards and accounts.

    Without a ``secret`` a random one is used and forgotten, so that nobody can link the
    copy to another one.
    """
    folder = fresh_dir(spark, "pseudonymised")
    write_pseudonymised_copy(
        tables.wh_card(spark, tables_dir).select(*tables.CARD_COLUMNS),
        tables.wh_core(spark, tables_dir).select(*tables.CORE_COLUMNS), folder,
        secret or secrets.token_hex(32))
    return spark.read.parquet(os.path.join(folder, "card"))
