"""Jobs that store their result return exactly what they stored, empty results included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import balances, feed_quality, reports
from ledgerline.sources import tables

NO_DATA = "1999-01-01"


@pytest.mark.parametrize("job", [
    reports.run_amount_report, reports.run_successful_transactions, reports.run_end_of_day_balance,
    feed_quality.run_daily_amount_from_feeds, feed_quality.run_eod_balance_from_feeds])
def test_a_run_stores_its_partition(spark, sf001, job):
    stored = job(spark, sf001)
    assert "run_date=" in stored.inputFiles()[0] and stored.count() > 0
    if job is not reports.run_successful_transactions:
        empty = job(spark, sf001, NO_DATA)
        assert empty.count() == 0 and empty.dtypes == stored.dtypes


def test_a_backfill_stores_a_partition_for_each_date(spark, sf001):
    stored = reports.run_balance_backfill(spark, sf001, "2021-10-30", "2021-11-10")
    days = {f.split("run_date=")[1][:10] for f in stored.inputFiles()}
    assert len(days) == 12
    want = reports.balance_backfill(tables.wh_core(spark, sf001), "2021-10-30", "2021-11-10")
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_a_rerun_replaces_one_day_of_the_balance_table(spark, odd):
    history, core = tables.balance_history(spark, odd), tables.wh_core(spark, odd)
    for date in ("2021-12-01", NO_DATA):
        got = balances.run_balance_rerun_replace(spark, odd, date)
        want = history.where(F.col("transaction_date") != F.date_sub(F.lit(date).cast("date"), 1)).unionByName(
            reports.end_of_day_balance(core, date))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
