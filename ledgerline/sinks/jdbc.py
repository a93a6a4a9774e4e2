"""Export of warehouse tables into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``: truncate first, then insert in batches.

    ``truncate=true`` keeps the target's definition (types, grants) and empties
    it instead of dropping it; each task inserts ``batch_size`` rows per round
    trip.  ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .options(**(properties or {})).save())
