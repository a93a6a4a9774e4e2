"""Collapsing repeated deliveries of one message, and parsing exactly once.

Rows of a feed that share ``pos`` are whole copies of one message, so after
parsing (which is deterministic) they are still identical rows.  They are
collapsed with ``distinct`` on just the columns a job needs: a hash aggregate
that drops copies map-side, before the shuffle, and shuffles typed columns
rather than JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_position(rows: DataFrame) -> DataFrame:
    """Drop repeated copies: rows sharing a position are identical."""
    return rows.distinct()


def evaluate_once(df: DataFrame, keep: str = "pos") -> DataFrame:
    """Keep the optimizer from re-deriving ``df``'s columns inside later filters.

    Filters are pushed down through projections by substituting the projected
    expressions; for columns derived from parsed JSON that would parse every
    message once per reference.  Passing the row through a one-element
    ``inline`` (a generator) ends the pushdown here, so each column is computed
    once.  It needs no shuffle and works on streams as well as batches.  Column
    ``keep`` passes through unchanged, so a partitioning on it survives.
    """
    others = [c for c in df.columns if c != keep]
    return df.select(F.col(keep), F.inline(F.array(F.struct(*[F.col(c) for c in others]))))
