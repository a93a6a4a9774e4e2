"""Feed parsing and change application against the plain-Python statement."""

from __future__ import annotations

import os

import pytest

from ledgerline.functions.ids import name_uuid
from ledgerline.operators import card_ingest, cdc, core_changes
from ledgerline.plans import feeds
from ledgerline.sources import tables
from tests import brute


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_card_flatten_and_rejects_match_rules(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    messages = brute.feed_messages(os.path.join(tables_dir, "card_events.parquet"))
    valid, rejected = {}, set()
    for pos, value in zip(messages.pos, messages.value):
        row, reason = brute.card_message(value)
        if row is None:
            rejected.add(int(pos))
        else:
            valid[int(pos)] = row
    flat = {r["pos"]: r.asDict() for r in feeds.run_card_flatten(spark, tables_dir).collect()}
    rejects = {r["pos"] for r in feeds.run_card_event_rejects(spark, tables_dir).collect()}
    assert rejects == rejected
    assert set(flat) == set(valid)
    assert not (set(flat) & rejects)
    for pos, expected in valid.items():
        got = flat[pos]
        for name, value in expected.items():
            value = value if name != "transaction_time" else value
            have = _naive(got[name]) if name == "transaction_time" else got[name]
            assert have == value, (pos, name, have, value)


def test_card_ids_are_stable_uuids(spark, odd):
    a = feeds.run_card_flatten(spark, odd).select("pos", "id")
    b = feeds.run_card_flatten(spark, odd).select("pos", "id")
    assert a.exceptAll(b).count() == 0
    ids = [r.id for r in a.collect()]
    assert len(ids) == len(set(ids))
    assert all(brute.UUID.match(i) and i == i.lower() for i in ids)


def test_same_payload_at_two_positions_keeps_two_ids(spark):
    # Made-up card message repeated at two positions.
    payload = ('{"fullDocument": {"create_at": 1637398800, "RequestBody": {"request_code": 10, '
               '"accountNumber": "A-1", "transactionAmount": "250", "occurrenceId": "o1", '
               '"note": {"pan": "CARD-1", "terminal": "T1", "terminalType": "2", '
               '"reference_id": "ref-1"}}, "ResponseBody": {"ResponseCode": "00", '
               '"toCardHolderName": "payee", "fromCardHolderName": "payer", "accountId": "1"}}}')
    import datetime as dt
    t = dt.datetime(2021, 11, 20, tzinfo=dt.timezone.utc)
    rows = [(1, "f/0", t, payload), (2, "f/0", t, payload), (2, "f/0", t, payload),
            (3, "f/0", t, payload.replace('"250"', '12.5')), (4, "f/0", t, None),
            (5, "f/0", t, payload.replace('"note"', '"Note"'))]
    events = spark.createDataFrame(rows, tables.FEED_SCHEMA)
    flat = card_ingest.card_flatten(events).collect()
    assert sorted(r.pos for r in flat) == [1, 2]
    assert len({r.id for r in flat}) == 2
    assert all(r.amount == 250 for r in flat)
    rejects = {r.pos: r.reason for r in card_ingest.card_event_rejects(events).collect()}
    assert set(rejects) == {3, 4, 5} and all(rejects.values())


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_core_changes_match_rules_and_sequential_state(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    messages = brute.feed_messages(os.path.join(tables_dir, "core_changes.parquet"))
    applied, rejected = [], set()
    for pos, value in zip(messages.pos, messages.value):
        kind, row = brute.core_message(value)
        if kind == "apply":
            row["pos"] = int(pos)
            applied.append(row)
        elif kind == "reject":
            rejected.add(int(pos))
    flat = {r["pos"]: r.asDict() for r in feeds.run_core_change_flatten(spark, tables_dir).collect()}
    rejects = {r["pos"] for r in feeds.run_core_change_rejects(spark, tables_dir).collect()}
    assert rejects == rejected
    ignored = {int(p) for p in messages.pos} - set(flat) - rejects
    assert all(brute.core_message(v)[0] == "ignore"
               for p, v in zip(messages.pos, messages.value) if int(p) in ignored)
    assert set(flat) == {r["pos"] for r in applied}
    for row in applied:
        got = flat[row["pos"]]
        for k, v in row.items():
            have = _naive(got[k]) if k == "transaction_date" else got[k]
            assert have == v, (row["pos"], k, have, v)
    expected = brute.apply_sequentially(applied)
    state = {r["id"]: r.asDict() for r in feeds.run_core_current(spark, tables_dir).collect()}
    assert set(state) == set(expected)
    for i, row in expected.items():
        for k, v in row.items():
            have = _naive(state[i][k]) if k == "transaction_date" else state[i][k]
            assert have == v, (i, k, have, v)


def test_core_state_ignores_order_and_redelivery(spark, odd):
    changes = core_changes.core_change_flatten(tables.core_changes(spark, odd))
    shuffled = changes.unionByName(changes.sample(0.3, seed=3)).orderBy("id").repartition(5)
    a = cdc.current_state(changes)
    b = cdc.current_state(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_current_versions_equal_state(spark, odd):
    changes = core_changes.core_change_flatten(tables.core_changes(spark, odd))
    history = cdc.change_history(changes)
    current = history.where("valid_to_pos is null").select(*cdc.STATE_COLUMNS)
    state = cdc.current_state(changes)
    assert current.exceptAll(state).count() == 0 and state.exceptAll(current).count() == 0


def test_state_as_of_top_equals_current(spark, odd):
    changes = core_changes.core_change_flatten(tables.core_changes(spark, odd))
    top = changes.agg({"pos": "max"}).first()[0]
    a, b = cdc.state_as_of(changes, top), cdc.current_state(changes)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_name_uuid_format(spark):
    from pyspark.sql import functions as F
    ids = spark.range(50).select(name_uuid("x", F.col("id")).alias("u")).collect()
    assert all(brute.UUID.match(r.u) and r.u[14] == "3" and r.u[19] in "89ab" for r in ids)
