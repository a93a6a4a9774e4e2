"""Store a job's result and return what was stored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ..operators.repeats import COPIES
from ..session import fresh_dir
from ..sinks import quarantine, warehouse


def stored_run(report: DataFrame, name: str, run_date) -> DataFrame:
    """A report as stored in the partition of its run date, which may be empty."""
    path = os.path.join(fresh_dir(report.sparkSession, "reports"), name)
    warehouse.replace_report_run(report, path, run_date)
    return warehouse.read_runs(report.sparkSession, path).select(*[c for c in report.columns if c != COPIES])


def stored_range(report: DataFrame, name: str, first, last) -> DataFrame:
    """A backfilled report, which has ``run_date``, as stored in the partitions of its run dates."""
    path = os.path.join(fresh_dir(report.sparkSession, "reports"), name)
    warehouse.replace_run_partitions(report, path, first, last)
    return warehouse.read_runs(report.sparkSession, path).select(*[c for c in report.columns if c != COPIES])


def stored_rejects(rejects: DataFrame, name: str) -> DataFrame:
    """Refused messages as stored in a quarantine table."""
    path = os.path.join(fresh_dir(rejects.sparkSession, "quarantine"), name)
    quarantine.write_quarantine(rejects, path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path).select(*rejects.columns)
