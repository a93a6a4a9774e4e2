"""Reports whose rows repeat, kept as counted rows until they are written.

A report that pairs cards with core rows repeats the same row for every pair, and a busy
account has very many pairs.  Such a report is worked out and passed on as distinct rows
with their number in the column ``COPIES``.  ``repeat_rows`` writes them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
COPIES_PER_PIECE = 1 << 16
ROWS_PER_TASK = 4_000_000


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Each row as often as ``COPIES`` says, without that column; other tables as they are."""
    return _written_out(_pieces(rows)) if COPIES in rows.columns else rows


def repeat_stored_rows(rows: DataFrame, *partition_by: str) -> DataFrame:
    """The same for rows that are cheap to read twice.

    They are first counted, and dealt out so that no task writes many more than
    ``ROWS_PER_TASK`` rows, with the rows of a partition in few tasks.
    """
    if COPIES not in rows.columns:
        return rows
    pieces, total = _pieces(rows), rows.agg(F.sum(COPIES)).first()[0] or 0
    if total > ROWS_PER_TASK:
        pieces = pieces.repartitionByRange(-(-total // ROWS_PER_TASK), *partition_by,
                                           F.xxhash64(*pieces.columns))
    return _written_out(pieces)


def _pieces(rows: DataFrame) -> DataFrame:
    """Rows with very many copies as several rows with at most ``COPIES_PER_PIECE``."""
    last = F.expr(f"({COPIES} - 1) div {COPIES_PER_PIECE}")
    return rows.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumn(
        COPIES, F.least(F.col(COPIES) - F.col("_piece") * COPIES_PER_PIECE, F.lit(COPIES_PER_PIECE)))


def _written_out(pieces: DataFrame) -> DataFrame:
    columns = [F.col(c) for c in pieces.columns if c not in (COPIES, "_piece")]
    return pieces.select(*columns, F.explode(F.array_repeat(
        F.lit(0), F.col(COPIES).cast("int"))).alias("_copy")).drop("_copy")
