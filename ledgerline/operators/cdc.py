"""Change-data-capture state of core transactions.

Changes apply per ``id`` in feed order: an insert replaces the whole row, an
update patches status, transaction code and balance of an existing row, and an
update before any insert changes nothing.  Because every update sets the same
three fields, the sequential result equals one aggregate per id:

* ``i`` - the insert with the largest ``pos``; without one there is no row,
* ``u`` - the update with the largest ``pos``,
* the kept fields come from ``i``; the updated fields come from ``u`` when
  ``u.pos > i.pos`` (a null written by an update wins), otherwise from ``i``.

``max_by`` is an ordinary aggregate with a partial (map-side) phase, so a hot id
is combined before the shuffle, redelivered copies cannot change the result,
and the same expression runs as a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .core_changes import KEPT_FIELDS, UPDATED_FIELDS

STATE_COLUMNS = ["id", "transaction_type", "account_id", "occurrence_id", "status",
                 "transaction_code", "current_balance", "transaction_date"]


def latest_change_aggs() -> list[Column]:
    """Aggregates that keep the last insert and the last update of an id."""
    is_i = F.col("op_type") == "I"
    is_u = F.col("op_type") == "U"
    insert = F.struct(F.col("pos"), *[F.col(c) for c in KEPT_FIELDS + UPDATED_FIELDS])
    update = F.struct(F.col("pos"), *[F.col(c) for c in UPDATED_FIELDS])
    return [F.max_by(insert, F.when(is_i, F.col("pos"))).alias("last_insert"),
            F.max_by(update, F.when(is_u, F.col("pos"))).alias("last_update")]


def state_from_latest(latest: DataFrame) -> DataFrame:
    """Current rows from the ``last_insert`` / ``last_update`` pair of each id."""
    i, u = F.col("last_insert"), F.col("last_update")
    newer = u.isNotNull() & (u["pos"] > i["pos"])
    return latest.where(i.isNotNull()).select(
        "id",
        *[i[c].alias(c) for c in ["transaction_type", "account_id", "occurrence_id"]],
        *[F.when(newer, u[c]).otherwise(i[c]).alias(c) for c in UPDATED_FIELDS],
        i["transaction_date"].alias("transaction_date"))


def current_state(changes: DataFrame) -> DataFrame:
    """Each core transaction's current state from typed change rows."""
    latest = changes.groupBy("id").agg(*latest_change_aggs())
    return state_from_latest(latest).select(*STATE_COLUMNS)


def state_as_of(changes: DataFrame, last_pos: int) -> DataFrame:
    """The state as it stood after feed position ``last_pos``."""
    return current_state(changes.where(F.col("pos") <= F.lit(last_pos)))


def merge_latest(kept: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch's ``(id, last_insert, last_update)`` rows into kept ones.

    Both inputs have the form of :func:`latest_changes`; the merge takes, per
    id, the later of the kept and the new insert and update.  Merging the same
    batch twice changes nothing.
    """
    both = kept.unionByName(batch)
    i, u = F.col("last_insert"), F.col("last_update")
    return both.groupBy("id").agg(
        F.max_by(i, i.getField("pos")).alias("last_insert"),
        F.max_by(u, u.getField("pos")).alias("last_update"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The kept form of the state: per id its last insert and last update."""
    return changes.groupBy("id").agg(*latest_change_aggs())


# Positions per segment when walking an id's changes in order.  A segment is
# the unit of work of the ordered scans below, so even an id with an enormous
# number of changes is processed as many bounded pieces in parallel.
SEGMENT_POSITIONS = 1 << 20


def applied_versions(changes: DataFrame, segment: int = SEGMENT_POSITIONS) -> DataFrame:
    """Applied changes with their state, the next and the previous version.

    The ordered scan over an id's changes is split into position segments:

    1. one small aggregate per (id, segment) records the segment's last
       insert, its first insert, its first and last change and the status of
       its last change;
    2. windows over those per-segment rows (one per segment, not per change)
       carry across segment borders the latest earlier insert, the previous
       applied version and the next applied change;
    3. joined back on (id, segment), a running ``last`` within each segment
       finds the insert each change applies to, and ``lead``/``lag`` find
       neighbouring applied changes inside the segment.

    Columns: the change columns plus ``valid_to_pos`` and ``from_status`` /
    ``has_previous`` (the previous applied version of the id).
    """
    kept = F.struct(*[F.col(c) for c in KEPT_FIELDS])
    is_i = F.col("op_type") == "I"
    # Stored once, since both steps read the changes and parsing them is costly.
    ensure_checkpoint_dir(changes.sparkSession)
    rows = changes.checkpoint().withColumn("_seg", F.floor(F.col("pos") / F.lit(segment)).cast("long"))

    by_seg = Window.partitionBy("id").orderBy("_seg")
    earlier = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    later = by_seg.rowsBetween(1, Window.unboundedFollowing)
    seg = (rows.groupBy("id", "_seg")
           .agg(F.max_by(kept, F.when(is_i, F.col("pos"))).alias("_seg_ins"),
                F.min(F.when(is_i, F.col("pos"))).alias("_first_i"),
                F.min("pos").alias("_first_pos"),
                F.max_by(F.struct(F.col("status")), F.col("pos")).alias("_last_status"))
           .withColumn("_carry", F.last("_seg_ins", ignorenulls=True).over(earlier)))
    # A change applies once some insert precedes it (in this or an earlier segment).
    seg = seg.select(
        "id", "_seg", "_carry",
        F.when(F.col("_carry").isNotNull(), F.col("_first_pos"))
        .otherwise(F.col("_first_i")).alias("_first_applied"),
        F.when(F.col("_carry").isNotNull() | F.col("_first_i").isNotNull(),
               F.col("_last_status")).alias("_last_applied"))
    seg = seg.select(
        "id", "_seg", "_carry",
        F.first("_first_applied", ignorenulls=True).over(later).alias("_next_seg"),
        F.last("_last_applied", ignorenulls=True).over(earlier).alias("_prev_seg"))

    in_seg = Window.partitionBy("id", "_seg").orderBy("pos")
    upto = in_seg.rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(seg, ["id", "_seg"], "inner")
    last_insert = F.last(F.when(is_i, kept), ignorenulls=True).over(upto)
    applied = (joined.withColumn("_ins_here", last_insert)
               .withColumn("_ins", F.coalesce("_ins_here", "_carry"))
               .where(F.col("_ins").isNotNull()))
    applied = applied.select(
        "id", "pos", "op_type", "_ins", "_next_seg", "_prev_seg", *UPDATED_FIELDS,
        F.lead("pos").over(in_seg).alias("_next_here"),
        F.lag("pos").over(in_seg).alias("_prev_here"),
        F.lag("status").over(in_seg).alias("_prev_status_here"))
    return applied.select(
        "id", "pos", "op_type",
        F.coalesce("_next_here", "_next_seg").alias("valid_to_pos"),
        *[F.col("_ins")[c].alias(c) for c in ["transaction_type", "account_id", "occurrence_id"]],
        *UPDATED_FIELDS,
        F.col("_ins")["transaction_date"].alias("transaction_date"),
        (F.col("_prev_here").isNotNull() | F.col("_prev_seg").isNotNull()).alias("has_previous"),
        F.when(F.col("_prev_here").isNotNull(), F.col("_prev_status_here"))
        .otherwise(F.col("_prev_seg")["status"]).alias("from_status"))


HISTORY_COLUMNS = ["id", "pos", "op_type", "valid_to_pos", "transaction_type", "account_id",
                   "occurrence_id", "status", "transaction_code", "current_balance",
                   "transaction_date"]


def change_history(changes: DataFrame, segment: int = SEGMENT_POSITIONS) -> DataFrame:
    """Every applied version of each core transaction with its validity range.

    A version is the row after one applied change.  Its updated fields are the
    change's own values (an insert sets them, an update patches them); its kept
    fields come from the latest insert at or before the change.  Updates with no
    earlier insert are not applied.  ``valid_to_pos`` is the position of the
    id's next applied change, null for the current version.
    """
    return applied_versions(changes, segment).select(*HISTORY_COLUMNS)


def status_transitions(changes: DataFrame, segment: int = SEGMENT_POSITIONS) -> DataFrame:
    """Counts of status moves between consecutive applied versions of an id."""
    moves = applied_versions(changes, segment).where(F.col("has_previous"))
    return (moves.groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("id").alias("ids")))
