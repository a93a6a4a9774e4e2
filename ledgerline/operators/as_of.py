"""As-of join: the latest row of a history before each of many moments.

Both sides are merged into one time-ordered stream per key.  The stream is cut into hours,
so that a busy key spreads over many tasks.  What an hour needs of the time before it are
two rows at most, and these are found from the last rows of each earlier hour.

A moment may disown rows of the history by a label.  So besides the latest row, the stream
carries the latest one with another label: one of the two is the answer for every moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeutil import utc_hour


def _carry(stream: DataFrame, *keys: str) -> DataFrame:
    """Moments of a stream with ``latest`` and ``other``: the rows before them.

    A stream has ``at``, ``moment`` and ``row``; one of the last two is null.
    """
    order = Window.partitionBy(*keys).orderBy("at", F.col("row").isNotNull(), "row")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("row", ignorenulls=True).over(before)
    # Where the label changes, the row before is the latest one with another label.
    changes = F.col("row").isNotNull() & ~F.coalesce(
        F.col("row.label") == F.col("latest.label"), F.lit(False))
    return (stream.withColumn("latest", latest)
            .withColumn("turn", F.when(changes, F.struct(F.col("latest").alias("row"))))
            .withColumn("other", F.last("turn", ignorenulls=True).over(until)["row"])
            .where("moment IS NOT NULL").drop("row", "turn"))


def latest_before(moments: DataFrame, history: DataFrame, key: str, at: Column, row_at: Column,
                  label: Column, row_label: Column, order: list[str]) -> DataFrame:
    """``moments`` with ``found``: the last row of ``history`` strictly before each one.

    Rows match by the column ``key``.  Rows whose ``row_label`` equals the moment's
    ``label`` are passed over; a null label equals none.  Of rows at the same time the one
    with the highest ``order`` columns is the last, null being lowest.  ``found`` has the
    row's time as ``at`` and its ``order`` columns; it is null if there is no such row.
    Moments and rows without key or time are left out.
    """
    columns = moments.columns
    probes = moments.select(F.col(key).alias("key"), at.alias("at"), F.struct(
        label.alias("label"), F.struct(*columns).alias("own")).alias("moment")).where(
            "key IS NOT NULL AND at IS NOT NULL").withColumn("hour", utc_hour(F.col("at")))
    rows = history.select(F.col(key).alias("key"), row_at.alias("at"), F.struct(
        row_at.alias("at"), *order, row_label.alias("label")).alias("row")).where(
            "key IS NOT NULL AND at IS NOT NULL").withColumn("hour", utc_hour(F.col("at")))

    # The last row of an hour, and the last one with another label.
    by_label = rows.groupBy("key", "hour", "row.label").agg(F.max("row").alias("row"))
    place = F.row_number().over(Window.partitionBy("key", "hour").orderBy(F.desc("row")))
    ends = by_label.withColumn("place", place).where("place <= 2").select("key", F.col("row.at").alias("at"), "row")
    hours = probes.select("key", F.col("hour").alias("at")).distinct().withColumn("moment", F.col("at"))
    carried = _carry(ends.unionByName(hours, allowMissingColumns=True), "key")
    carried = carried.select("key", F.col("moment").alias("hour"), F.explode(
        F.array("latest", "other")).alias("row")).where("row IS NOT NULL").withColumn("at", F.col("row.at"))

    stream = rows.unionByName(carried).unionByName(probes, allowMissingColumns=True)
    disowned = F.coalesce(F.col("latest.label") == F.col("moment.label"), F.lit(False))
    found = F.when(disowned, F.col("other")).otherwise(F.col("latest"))
    return _carry(stream, "key", "hour").select("moment.own.*", found.dropFields("label").alias("found"))
