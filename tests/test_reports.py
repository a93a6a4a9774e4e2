"""The daily reports against plain Python over the rows of the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest

from ledgerline.operators import repeats
from ledgerline.plans import reports, warehouse_sql
from ledgerline.sinks import warehouse

DAY = dt.date(2021, 11, 20)


@pytest.fixture(scope="module")
def rows(odd):
    def read(name):
        frame = pd.read_parquet(os.path.join(odd, f"{name}.parquet")).astype(object)
        return frame.where(frame.notna(), None).to_dict("records")

    return [c for c in read("wh_card") if c["transaction_time"] is not None], read("wh_core")


def _amounts(card, core, day, same_transaction=False):
    count, total = Counter(), {}
    for c in card:
        if c["transaction_time"].date() != day or c["account_id"] is None:
            continue
        for k in core:
            if k["account_id"] != c["account_id"] or same_transaction and (
                    c["occurrence_id"] is None or k["occurrence_id"] != c["occurrence_id"]):
                continue
            key = k["transaction_type"], c["account_id"]
            count[key] += 1
            if c["amount"] is not None:
                total[key] = total.get(key, 0) + c["amount"]
    return {(*key, n, total.get(key), day) for key, n in count.items()}


def test_amount_reports(spark, odd, rows):
    want = _amounts(*rows, DAY)
    assert set(map(tuple, reports.run_amount_report(spark, odd, DAY).collect())) == want
    assert set(map(tuple, warehouse_sql.run_amount_report_sql(spark, odd, DAY).collect())) == want
    found = reports.run_amount_report_by_occurrence(spark, odd, DAY)
    assert set(map(tuple, found.collect())) == _amounts(*rows, DAY, same_transaction=True)


def test_successful_transactions(spark, odd, rows):
    card, core = rows
    wins = Counter(k["account_id"] for k in core if k["status"] == "200" and k["account_id"] is not None)
    want, bounded = Counter(), set()
    for c in card:
        day = c["transaction_time"].date()
        if day >= DAY - dt.timedelta(days=2) and wins[c["account_id"]]:
            want[c["account_number"], day] += wins[c["account_id"]]
            if day <= DAY:
                bounded.add((c["account_number"], day))
    assert Counter(map(tuple, reports.run_successful_transactions(spark, odd, DAY).collect())) == want
    assert set(map(tuple, reports.run_successful_accounts(spark, odd, DAY).collect())) == bounded


def test_end_of_day_balance(spark, odd, rows):
    last = {}
    for k in rows[1]:
        if k["transaction_date"] is not None and k["transaction_date"].date() == DAY:
            balance = k["current_balance"]
            order = k["transaction_date"], k["id"], balance is not None, balance or 0
            if k["account_id"] not in last or order > last[k["account_id"]][0]:
                last[k["account_id"]] = order, balance
    got = reports.run_end_of_day_balance(spark, odd, DAY + dt.timedelta(days=1)).collect()
    assert {(r.account_id, r.current_balance) for r in got} == {(a, b) for a, (_, b) in last.items()}


def test_backfills_equal_daily_runs(spark, odd):
    span = DAY, DAY + dt.timedelta(days=1)
    for job, daily in ((reports.run_amount_backfill, reports.run_amount_report),
                       (reports.run_balance_backfill, reports.run_end_of_day_balance)):
        want = daily(spark, odd, span[0]).unionByName(daily(spark, odd, span[1]))
        assert job(spark, odd, *span).select(*want.columns).exceptAll(want).isEmpty()
        assert want.exceptAll(job(spark, odd, *span).select(*want.columns)).isEmpty()


def test_failed_rerun_leaves_the_stored_report(spark, tmp_path):
    path = str(tmp_path / "report")
    good = spark.range(3).withColumnRenamed("id", "account_id")
    warehouse.replace_report_run(good, path, DAY)
    with pytest.raises(Exception):
        warehouse.replace_report_run(good.selectExpr(
            "account_id + cast(raise_error('made up failure') as bigint) AS account_id"), path, DAY)
    assert warehouse.read_runs(spark, path).count() == 3
    warehouse.replace_report_run(good.limit(0), path, DAY)
    assert spark.read.schema("account_id long, run_date date").parquet(path).count() == 0


@pytest.mark.parametrize("value, valid", [
    ("1637398800", True), ("1637398800000000", False), ("1e30", False), ("-99999999999999", False)])
def test_times_out_of_range_are_rejects(spark, value, valid):
    from pyspark.sql import functions as F

    from ledgerline.functions import json_fields as J
    row = spark.range(1).select(F.lit(value).alias("t")).select(
        J.epoch_ok(F.col("t")).alias("ok"), J.epoch_to_timestamp(F.col("t")).alias("time")).first()
    assert (row.ok, row.time is not None) == (valid, valid)


@pytest.mark.parametrize("value, whole", [("250", 250), ("250.0", None), ('"250"', 250), (r'"250\n"', None),
                                          ("true", None), ("-3", -3)])
def test_whole_numbers_and_repeated_keys(spark, value, whole):
    from pyspark.sql import functions as F

    from ledgerline.functions import json_fields as J
    text = f'{{"n": 1, "n": {value}}}'
    leaf = J.node(J.parse(F.col("text")), "$.n")
    row = spark.createDataFrame([(text,)], "text string").select(
        J.whole_number(J.whole_text(leaf), "int").alias("n")).first()
    assert row.n == whole


def test_busy_account_is_stored_as_many_rows_by_several_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "COPIES_PER_PIECE", 100)
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 1000)
    day = dt.datetime(2021, 11, 20, 12)
    card = spark.createDataFrame([(1, "a", day)] * 70 + [(2, None, day)],
                                 "account_id int, account_number string, transaction_time timestamp")
    core = spark.createDataFrame([(1, "200")] * 90 + [(2, "200")], "account_id int, status string")
    path = str(tmp_path / "runs")
    warehouse.replace_report_run(reports.counted_successful_transactions(card, core, DAY), path, DAY)
    stored = warehouse.read_runs(spark, path)
    assert {(r.account_number, r["count"]) for r in stored.groupBy("account_number").count().collect()} == {
        ("a", 6300), (None, 1)}
    assert len(stored.inputFiles()) > 3
