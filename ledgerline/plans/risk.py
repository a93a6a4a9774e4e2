"""Risk rules over the warehouse card table.

* duplicate card payments - a payment repeating the same card, amount and
  payee within a short window under a different occurrence id (a double
  charge, as opposed to a re-read copy, which keeps its occurrence id),
* terminal decline spikes - terminal hours whose decline share jumps well
  above the terminal's own share over the preceding day.

Ordered scans are split into time buckets as wide as the look-back window, so
a hot card or terminal is spread over many window partitions; the previous
bucket's last row is carried in with a small aggregate and an equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeutil import MICROS_PER_HOUR, seconds_between, utc_hour
from ..sources import tables

APPROVED = "00"


def duplicate_card_payments(card: DataFrame,
                            window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Card rows whose previous payment with the same card, amount and payee came
    less than ``window`` earlier under a different (or missing) occurrence id.

    Columns: the row's id, card_no, amount, credit_name, transaction_time, the
    previous payment's id and the seconds between them.
    """
    width = int(window.total_seconds() * 1_000_000)
    key = ["card_no", "amount", "credit_name"]
    rows = (card.where(F.col("card_no").isNotNull() & F.col("amount").isNotNull()
                       & F.col("credit_name").isNotNull() & F.col("transaction_time").isNotNull())
            .select("id", *key, "transaction_time", "occurrence_id",
                    F.floor(F.unix_micros("transaction_time") / F.lit(width)).cast("long")
                    .alias("_b")))
    payment = F.struct(F.col("transaction_time"), F.col("id"), F.col("occurrence_id"))
    order = Window.partitionBy(*key, "_b").orderBy("transaction_time", "id")
    local = rows.withColumn("_prev_here", F.lag(payment).over(order))
    last_in_bucket = (rows.groupBy(*key, "_b")
                      .agg(F.max_by(payment, F.struct("transaction_time", "id")).alias("_carry"))
                      .withColumn("_b", F.col("_b") + 1))
    joined = local.join(last_in_bucket, [*key, "_b"], "left")
    prev = F.coalesce(F.col("_prev_here"), F.col("_carry"))
    return (joined.withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull()
                   & (seconds_between(F.col("transaction_time"), F.col("_prev.transaction_time"))
                      < F.lit(window.total_seconds()))
                   & ~F.col("occurrence_id").eqNullSafe(F.col("_prev.occurrence_id")))
            .select("id", *key, "transaction_time", F.col("_prev.id").alias("previous_id"),
                    seconds_between(F.col("transaction_time"), F.col("_prev.transaction_time"))
                    .alias("seconds_since_previous")))


def terminal_decline_spikes(card: DataFrame, min_rows: int = 5, min_history: int = 20,
                            factor: float = 2.0, margin: float = 0.2) -> DataFrame:
    """Terminal hours whose decline share is at least ``factor`` times and
    ``margin`` above the terminal's share over the preceding 24 hours.

    Rows with a null response code are left out.  Per (terminal, UTC hour) the
    rows and declines are aggregated first; the trailing share is a range
    window over those hourly rows only.
    """
    hourly = (card.where(F.col("terminal_id").isNotNull() & F.col("response_code").isNotNull())
              .groupBy("terminal_id", utc_hour(F.col("transaction_time")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count(F.when(F.col("response_code") != APPROVED, 1)).alias("declines")))
    hour_no = (F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR)).cast("long")
    trailing = Window.partitionBy("terminal_id").orderBy(hour_no).rangeBetween(-24, -1)
    with_history = hourly.select(
        "terminal_id", "hour_start", "rows", "declines",
        F.sum("rows").over(trailing).alias("history_rows"),
        F.sum("declines").over(trailing).alias("history_declines"))
    share = F.col("declines") / F.col("rows")
    history_share = F.col("history_declines") / F.col("history_rows")
    return (with_history
            .where((F.col("rows") >= min_rows) & (F.col("history_rows") >= min_history)
                   & (share >= F.lit(factor) * history_share)
                   & (share >= history_share + F.lit(margin)))
            .select("terminal_id", "hour_start", "rows", "declines",
                    share.alias("decline_share"), history_share.alias("history_share")))


def run_duplicate_card_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A payment repeating card, amount and payee within 10 minutes under another occurrence id."""
    return duplicate_card_payments(tables.wh_card(spark, tables_dir))


def run_terminal_decline_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal hours whose decline share jumps above the terminal's preceding day."""
    return terminal_decline_spikes(tables.wh_card(spark, tables_dir))
