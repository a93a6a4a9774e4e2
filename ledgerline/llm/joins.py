"""Joins with tables of no fixed size, and columns whose names clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS,
                       weight: Column | None = None) -> DataFrame:
    """Mark a stored, narrow table for broadcast once its rows are counted and few.

    A row that holds a list counts as ``weight`` rows: give the list's length.  A larger
    table is left to a shuffled join, whose skewed keys adaptive execution splits.
    """
    few = df.limit(max_rows + 1).count() <= max_rows
    if few and weight is not None:
        few = (df.agg(F.sum(weight)).first()[0] or 0) <= max_rows
    return F.broadcast(df) if few else df


def set_aside(df: DataFrame, *taken: str) -> tuple[DataFrame, list[Column]]:
    """Rename columns called like one in ``taken``, and names with dots or backticks.

    Also returns how to get each column back, in order.
    """
    names, own = [], []
    used = {c.lower() for c in df.columns} | set(taken)
    for column in df.columns:
        name = column.replace(".", "_").replace("`", "_")
        while name != column and name.lower() in used or name.lower() in taken:
            name = f"_{name}"
        used.add(name.lower())
        names.append(name)
        own.append(F.col(f"`{name}`").alias(column))
    return df.toDF(*names), own
