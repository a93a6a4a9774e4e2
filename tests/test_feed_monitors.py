"""Feed monitors and history jobs against plain-Python statements on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from ledgerline.plans import core_merge, feed_quality, feeds
from tests import brute


@pytest.fixture(scope="module")
def cards(odd):
    return brute.card_rows_frame(os.path.join(odd, "card_events.parquet"))


@pytest.fixture(scope="module")
def changes(odd):
    return brute.change_rows(os.path.join(odd, "core_changes.parquet"))


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_core_change_history(spark, odd, changes):
    expected = {(v["id"], v["pos"]): v for v in brute.history(changes)}
    got = {(r.id, r.pos): r.asDict() for r in core_merge.run_core_change_history(spark, odd).collect()}
    assert set(got) == set(expected)
    for key, v in expected.items():
        g = got[key]
        for k in ("op_type", "valid_to_pos", "transaction_type", "account_id", "occurrence_id",
                  "status", "transaction_code", "current_balance"):
            assert g[k] == v[k], (key, k)
        assert _naive(g["transaction_date"]) == v["transaction_date"]


def test_core_status_transitions(spark, odd, changes):
    by_id = collections.defaultdict(list)
    for v in brute.history(changes):
        by_id[v["id"]].append(v)
    counts, ids = collections.Counter(), collections.defaultdict(set)
    for i, vs in by_id.items():
        vs.sort(key=lambda v: v["pos"])
        for a, b in zip(vs, vs[1:]):
            counts[(a["status"], b["status"])] += 1
            ids[(a["status"], b["status"])].add(i)
    got = {(r.from_status, r.to_status): (r.transitions, r.ids)
           for r in feed_quality.run_core_status_transitions(spark, odd).collect()}
    assert got == {k: (n, len(ids[k])) for k, n in counts.items()}


def test_orphan_core_updates(spark, odd, changes):
    per_id = collections.defaultdict(list)
    for c in changes:
        per_id[c["id"]].append(c)
    expected = {}
    for i, cs in per_id.items():
        ups = [c for c in cs if c["op_type"] == "U"]
        if ups and not any(c["op_type"] == "I" for c in cs):
            last = max(ups, key=lambda c: c["pos"])
            expected[i] = (len(ups), min(c["pos"] for c in ups), last["pos"], last["status"])
    got = {r.id: (r.updates, r.first_pos, r.last_pos, r.last_status)
           for r in feed_quality.run_orphan_core_updates(spark, odd).collect()}
    assert got == expected


def test_settlement_latency(spark, odd, changes):
    by_id = collections.defaultdict(list)
    for v in brute.history(changes):
        by_id[v["id"]].append(v)
    expected = {}
    for i, vs in by_id.items():
        ok = sorted((v for v in vs if v["op_type"] == "U" and v["status"] == "200"),
                    key=lambda v: v["pos"])
        if not ok:
            continue
        s = ok[0]
        ins = [v for v in vs if v["op_type"] == "I" and v["pos"] < s["pos"]]
        if not ins:
            continue
        ins = max(ins, key=lambda v: v["pos"])
        expected[i] = (ins["pos"], s["pos"],
                       (s["published_at"] - ins["published_at"]).total_seconds())
    got = {r.id: (r.insert_pos, r.success_pos, r.latency_seconds)
           for r in feed_quality.run_settlement_latency(spark, odd).collect()}
    assert set(got) == set(expected)
    for i, (a, b, lat) in expected.items():
        assert got[i][:2] == (a, b) and abs(got[i][2] - lat) < 1e-6


def test_late_card_events(spark, odd, cards):
    delay = (cards.published_at - cards.transaction_time).dt.total_seconds()
    late = cards[delay > 3600]
    got = {r.pos: r for r in feed_quality.run_late_card_events(spark, odd).collect()}
    assert set(got) == set(late.pos)
    for pos, t, p in zip(late.pos, late.transaction_time, late.published_at):
        r = got[pos]
        assert abs(r.delay_seconds - (p - t).total_seconds()) < 1e-6
        assert r.days_late == (p.date() - t.date()).days


def test_hourly_card_volume(spark, odd, cards):
    frame = cards.assign(hour=cards.transaction_time.dt.floor("h"))
    expected = {}
    for hour, g in frame.groupby("hour"):
        amounts = [a for a in g.amount if a is not None and a == a]
        expected[hour.to_pydatetime()] = (len(g), int(sum(amounts)) if amounts else None,
                                          g.account_id.dropna().nunique())
    got = {_naive(r.hour_start): (r.events, r.amount_sum, r.distinct_accounts)
           for r in feed_quality.run_hourly_card_volume(spark, odd).collect()}
    assert got == expected


@pytest.mark.parametrize("zone,offset", [("UTC", 0), ("Asia/Tehran", 12600),
                                         ("America/New_York", -18000)])
def test_card_local_time(spark, odd, zone, offset):
    rows = feeds.run_card_local_time(spark, odd, zone).where("utc_time >= '2021-11-08'").collect()
    assert rows
    for r in rows:
        assert r.offset_seconds == offset
        assert r.transaction_time - r.utc_time == dt.timedelta(seconds=offset)


def test_core_state_as_of_law(spark, odd, changes):
    import pandas as pd
    pos = pd.read_parquet(os.path.join(odd, "core_changes.parquet")).pos
    p = int(sorted(pos)[(len(pos) - 1) // 2])
    expected = brute.apply_sequentially([c for c in changes if c["pos"] <= p])
    got = {r.id: r for r in feeds.run_core_state_as_of(spark, odd, p).collect()}
    assert set(got) == set(expected)


@pytest.mark.parametrize("segment", [3, 7, 64])
def test_history_split_into_small_segments(spark, odd, changes, segment):
    from ledgerline.operators import cdc, core_changes
    from ledgerline.sources import tables
    flat = core_changes.core_change_flatten(tables.core_changes(spark, odd))
    expected = {(v["id"], v["pos"]): v["valid_to_pos"] for v in brute.history(changes)}
    got = {(r.id, r.pos): r.valid_to_pos for r in cdc.change_history(flat, segment).collect()}
    assert got == expected
    whole = cdc.status_transitions(flat)
    split = cdc.status_transitions(flat, segment)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
