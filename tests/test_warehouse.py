"""Snapshot import, warehouse versions, report partitions, publishing and event files."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import snapshots
from ledgerline.plans import balances, core_merge, feeds, reports, warehouse_jobs
from ledgerline.sinks import warehouse
from ledgerline.sources import tables
from ledgerline.sources.event_files import load_event_files
from tests import brute

CARD_KINDS = {"id": "uuid", "transaction_time": "time", "request_code": "int",
              "terminal_type": "int", "account_id": "int", "amount": "bigint"}
CARD_LIMITS = {"card_no": 80, "account_number": 80, "terminal_id": 80, "reference_id": 50,
               "credit_name": 50, "debit_name": 50, "occurrence_id": 100, "response_code": 10}
CORE_KINDS = {"id": "uuid", "transaction_date": "time", "transaction_type": "int",
              "account_id": "int", "current_balance": "bigint"}
CORE_LIMITS = {"status": 5, "transaction_code": 50, "occurrence_id": 100}


def _typed_element(el, columns, kinds, unwrap):
    """The warehouse row of a valid element, as a tuple in column order."""
    if unwrap:
        el = {k: (v[0] if isinstance(v, list) and len(v) == 1 else v) for k, v in el.items()}
    out = []
    for c in columns:
        v = el.get(c)
        kind = kinds.get(c)
        if kind == "uuid":
            out.append(v.lower())
        elif kind == "time":
            out.append(brute.epoch(v))
        elif kind in ("int", "bigint"):
            out.append(brute.whole(v, brute.BIGINT_RANGE)[1])
        else:
            out.append(brute.text_of(v))
    return tuple(out)


def _element_ok(el, kinds, limits, unwrap):
    if unwrap:
        el = {k: (v[0] if isinstance(v, list) and len(v) == 1 else v) for k, v in el.items()}
    for key, kind in kinds.items():
        v = el.get(key, brute.MISSING)
        if kind == "uuid":
            if not isinstance(v, str) or not brute.UUID.match(v):
                return False
        elif kind == "time":
            if v is brute.MISSING or brute.epoch(v) is None:
                return False
        else:
            ok, _ = brute.whole(None if v is brute.MISSING else v,
                                brute.INT_RANGE if kind == "int" else brute.BIGINT_RANGE)
            if not ok:
                return False
    for key, limit in limits.items():
        t = brute.text_of(el.get(key))
        if t is not None and len(t) > limit:
            return False
    return True


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_snapshot_import_matches_rules(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    pages = pd.read_parquet(os.path.join(tables_dir, "state_pages.parquet")).drop_duplicates("page_id")
    expected = {"card": 0, "core": 0}
    rows = {"card": [], "core": []}
    bad = set()
    for pid, state, body in zip(pages.page_id, pages.state, pages.body):
        doc = brute.loads(body)
        arr = doc.get("all") if isinstance(doc, dict) else None
        if not isinstance(arr, list):
            bad.add((int(pid), None))
            continue
        for i, el in enumerate(arr):
            ok = isinstance(el, dict) and (
                _element_ok(el, CARD_KINDS, CARD_LIMITS, False) if state == "card"
                else _element_ok(el, CORE_KINDS, CORE_LIMITS, True))
            if ok:
                expected[state] += 1
                if state == "card":
                    rows["card"].append(_typed_element(el, tables.CARD_COLUMNS, CARD_KINDS, False))
                else:
                    rows["core"].append(_typed_element(el, tables.CORE_COLUMNS, CORE_KINDS, True))
            else:
                bad.add((int(pid), i))
    sp = tables.state_pages(spark, tables_dir)
    assert snapshots.card_snapshot_rows(sp).count() == expected["card"]
    assert snapshots.core_snapshot_rows(sp).count() == expected["core"]
    got = {(r.page_id, r.element_index) for r in snapshots.snapshot_rejects(sp).collect()}
    assert got == bad

    def plain(row):
        return tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None
                     and hasattr(v, "hour") else v for v in row)
    card_rows = sorted(map(plain, snapshots.card_snapshot_rows(sp).collect()), key=repr)
    core_rows = sorted(map(plain, snapshots.core_snapshot_rows(sp).collect()), key=repr)
    assert card_rows == sorted(rows["card"], key=repr)
    assert core_rows == sorted(rows["core"], key=repr)


def test_import_replaces_tables_and_keeps_previous_on_failure(spark, odd, tmp_path):
    root = str(tmp_path)
    pages = tables.state_pages(spark, odd)
    warehouse_jobs.import_snapshots(pages, os.path.join(root, "wh"), os.path.join(root, "q"))
    card_root = os.path.join(root, "wh", "card")
    first = warehouse.read_current(spark, card_root).count()
    assert first == snapshots.card_snapshot_rows(pages).count()
    failing = pages.select(F.col("page_id"), F.col("state"), F.col("fetched_at"),
                           F.when(F.col("page_id") > 0, F.raise_error(F.lit("load failed")))
                           .cast("string").alias("body"))
    with pytest.raises(Exception):
        warehouse.replace_table(snapshots.card_snapshot_rows(failing), card_root)
    assert warehouse.read_current(spark, card_root).count() == first
    warehouse_jobs.import_snapshots(pages, os.path.join(root, "wh"), os.path.join(root, "q"))
    assert warehouse.read_current(spark, card_root).count() == first


def test_report_partition_rerun_and_empty_run(spark, sf01, tmp_path):
    path = str(tmp_path / "amount_report")
    card, core = tables.wh_card(spark, sf01), tables.wh_core(spark, sf01)
    for _ in range(2):
        warehouse.replace_report_run(reports.amount_report(card, core, "2021-11-20"), path,
                                     "2021-11-20")
    warehouse.replace_report_run(reports.amount_report(card, core, "2021-11-21"), path,
                                 "2021-11-21")
    one = reports.amount_report(card, core, "2021-11-20").count()
    stored = warehouse.read_runs(spark, path)
    assert stored.where("run_date = '2021-11-20'").count() == one
    empty = reports.amount_report(card.limit(0), core, "2021-11-20")
    warehouse.replace_report_run(empty, path, "2021-11-20")
    stored = warehouse.read_runs(spark, path)
    assert stored.where("run_date = '2021-11-20'").count() == 0
    assert stored.where("run_date = '2021-11-21'").count() == \
        reports.amount_report(card, core, "2021-11-21").count()


@pytest.mark.parametrize("kind", ["amount", "successful", "balance"])
def test_backfill_equals_daily_runs(spark, odd, kind):
    card, core = tables.wh_card(spark, odd), tables.wh_core(spark, odd)
    days = pd.date_range("2021-11-17", "2021-11-24").date
    one_day = {"amount": lambda d: reports.amount_report(card, core, d),
               "successful": lambda d: reports.successful_transactions(card, core, d),
               "balance": lambda d: reports.end_of_day_balance(core, d)}[kind]
    daily = None
    for d in days:
        part = one_day(d).withColumn("run_date", F.lit(d))
        daily = part if daily is None else daily.unionByName(part)
    back = {"amount": lambda: reports.amount_backfill(card, core, days[0], days[-1]),
            "successful": lambda: reports.successful_backfill(card, core, days[0], days[-1]),
            "balance": lambda: reports.balance_backfill(core, days[0], days[-1])}[kind]()
    back = back.select(*daily.columns)
    assert back.exceptAll(daily).count() == 0 and daily.exceptAll(back).count() == 0


def test_balance_rerun_is_idempotent(spark, odd):
    history = tables.balance_history(spark, odd)
    core = tables.wh_core(spark, odd)
    once = balances.balance_rerun_replace(history, core, "2021-12-01")
    twice = balances.balance_rerun_replace(once, core, "2021-12-01")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_incremental_merge_equals_full_state(spark, odd):
    merged = core_merge.run_core_state_incremental_merge(spark, odd, batches=3)
    full = feeds.run_core_current(spark, odd)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_merging_a_batch_twice_changes_nothing(spark, odd, tmp_path):
    from ledgerline.operators import core_changes
    changes = core_changes.core_change_flatten(tables.core_changes(spark, odd))
    state = str(tmp_path / "state")
    core_merge.write_state(changes.where("pos <= 1000"), state)
    later = changes.where("pos > 1000")
    core_merge.merge_batch(spark, later, state, str(tmp_path))
    first = core_merge.read_state(spark, state).collect()
    core_merge.merge_batch(spark, later, state, str(tmp_path))
    assert sorted(map(tuple, core_merge.read_state(spark, state).collect())) == \
        sorted(map(tuple, first))


def test_publish_round_trip(spark, odd, tmp_path):
    folder = str(tmp_path / "messages")
    back = warehouse_jobs.publish_card_rows(spark, odd, folder)
    rows = {r.pos: r.asDict() for r in feeds.run_card_flatten(spark, odd).collect()}
    got = {r.pos: json.loads(r.message) for r in back.collect()}
    assert set(got) == set(rows)
    for pos, msg in got.items():
        assert set(msg) == set(rows[pos])
        for k, v in rows[pos].items():
            if k == "transaction_time":
                assert msg[k].endswith("+00:00") and len(msg[k]) == 32
            else:
                assert msg[k] == v


def test_event_files_keep_order(spark, tmp_path):
    # Made-up array files: objects, a string and a number, in file order.
    folder = tmp_path / "files"
    (folder / "feed=a").mkdir(parents=True)
    (folder / "feed=a" / "part.json").write_text('[{"k": 1},\n "two", 3, {"k": {"n": null}}]')
    (folder / "feed=b").mkdir()
    (folder / "feed=b" / "part.json").write_text('[{"x": "y"}]')
    got = sorted((r.feed, r.seq, r.doc) for r in load_event_files(spark, str(folder)).collect())
    assert [(f, s) for f, s, _ in got] == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 0)]
    assert [json.loads(d) for _, _, d in got] == [{"k": 1}, "two", 3, {"k": {"n": None}}, {"x": "y"}]


def test_balance_table_rerun_replaces_one_day(spark, odd, tmp_path):
    path = str(tmp_path / "balances")
    history = tables.balance_history(spark, odd)
    history.write.partitionBy("transaction_date").parquet(path)
    core = tables.wh_core(spark, odd)
    for _ in range(2):
        balances.rerun_balance_table(path, core, "2021-12-01")
    stored = spark.read.parquet(path).select("transaction_date", "account_id", "current_balance")
    expected = balances.balance_rerun_replace(history, core, "2021-12-01")
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_dedupe_balance_table(spark, odd, tmp_path):
    root = str(tmp_path / "balance_table")
    warehouse.replace_table(tables.balance_history(spark, odd), root)
    balances.dedupe_balance_table(spark, root)
    stored = warehouse.read_current(spark, root)
    assert stored.count() == stored.distinct().count() == \
        tables.balance_history(spark, odd).distinct().count()


def test_extending_history_equals_full_history(spark, odd, tmp_path):
    from ledgerline.operators import cdc, core_changes
    changes = core_changes.core_change_flatten(tables.core_changes(spark, odd))
    path = str(tmp_path / "history")
    core_merge.write_history(changes.where("pos <= 1200"), path)
    core_merge.extend_history(spark, changes.where("pos > 1200 and pos <= 2400"), path,
                              str(tmp_path))
    core_merge.extend_history(spark, changes.where("pos > 2400"), path, str(tmp_path))
    got = core_merge.read_history(spark, path)
    full = cdc.change_history(changes)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
