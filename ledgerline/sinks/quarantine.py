"""Quarantine tables: rejected messages and elements, kept with their reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_quarantine(rejects: DataFrame, path: str, run_id: str | None = None) -> None:
    """Append rejects under a ``run_id`` partition, so each run's rejects stay
    apart and a rerun can be told from the first run."""
    run = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    (rejects.withColumn("run_id", F.lit(run))
     .write.mode("append").partitionBy("run_id").parquet(path))
