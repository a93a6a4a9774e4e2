"""Property tests: random change sequences and random card documents.

Inputs are generated (made up for the test) and checked against the
plain-Python statement of the rules.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import card_ingest, cdc, core_changes
from ledgerline.sources import tables
from tests import brute

IDS = ["00000000-0000-4000-8000-00000000000%d" % i for i in range(4)]
T0 = dt.datetime(2021, 11, 20, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _change(op, ident, seed):
    after = {"id": ident, "status": str(100 * (seed % 5)), "transaction_code": f"c{seed}",
             "current_balance": None if seed % 7 == 0 else seed * 10}
    if op == "I":
        after.update({"transaction_type_enum": seed % 3, "account_id": seed % 4,
                      "occurrence_id": f"o{seed}", "transaction_date": 1637398800 + seed})
    return json.dumps({"op_type": op, "after": after})


changes_strategy = st.lists(
    st.tuples(st.sampled_from(["I", "U", "U", "D"]), st.sampled_from(IDS),
              st.integers(0, 1000)), min_size=1, max_size=25)


@SETTINGS
@given(changes=changes_strategy, copies=st.integers(0, 3))
def test_state_equals_sequential_application(spark, changes, copies):
    rows = [(pos + 1, "core/0", T0, _change(op, ident, seed))
            for pos, (op, ident, seed) in enumerate(changes)]
    rows += rows[:copies]  # redelivered copies
    feed = spark.createDataFrame(rows[::-1], tables.FEED_SCHEMA)
    state = {r.id: r.asDict() for r in cdc.current_state(core_changes.core_change_flatten(feed)).collect()}
    applied = []
    for pos, _, _, value in rows[:len(changes)]:
        kind, row = brute.core_message(value)
        if kind == "apply":
            row["pos"] = pos
            applied.append(row)
    expected = brute.apply_sequentially(applied)
    assert set(state) == set(expected)
    for i, row in expected.items():
        for k in ("status", "transaction_code", "current_balance", "account_id", "occurrence_id"):
            assert state[i][k] == row[k]


json_leaf = st.one_of(st.none(), st.booleans(), st.integers(-2**40, 2**40),
                      st.floats(allow_nan=False, allow_infinity=False, width=32),
                      st.text(max_size=6), st.sampled_from(["250", "-3", "12.5", " 7", "abc"]))


@st.composite
def card_documents(draw):
    def leaf():
        return draw(json_leaf)
    doc = {"create_at": draw(st.one_of(st.integers(1_600_000_000, 1_700_000_000),
                                       st.sampled_from(["1637398800", 1637398800.25, None, "x"]))),
           "RequestBody": {"request_code": leaf(), "accountNumber": leaf(),
                           "transactionAmount": leaf(), "occurrenceId": leaf(),
                           "note": {"pan": leaf(), "terminal": leaf(), "terminalType": leaf(),
                                    "reference_id": leaf()}},
           "ResponseBody": {"ResponseCode": leaf(), "toCardHolderName": leaf(),
                            "fromCardHolderName": leaf(), "accountId": leaf()}}
    # Drop one key now and then, at any depth.
    if draw(st.booleans()):
        section = draw(st.sampled_from(["RequestBody", "ResponseBody", "note"]))
        target = doc["RequestBody"]["note"] if section == "note" else doc[section]
        key = draw(st.sampled_from(sorted(target)))
        del target[key]
    return json.dumps({"fullDocument": doc})


@SETTINGS
@given(docs=st.lists(card_documents(), min_size=1, max_size=20))
def test_card_validation_matches_rules(spark, docs):
    rows = [(i + 1, "card/0", T0, d) for i, d in enumerate(docs)]
    feed = spark.createDataFrame(rows, tables.FEED_SCHEMA)
    valid = {r.pos for r in card_ingest.card_flatten(feed).collect()}
    rejected = {r.pos for r in card_ingest.card_event_rejects(feed).collect()}
    expected = {pos for pos, _, _, d in rows if brute.card_message(d)[0] is not None}
    assert valid == expected
    assert rejected == {pos for pos, *_ in rows} - expected
