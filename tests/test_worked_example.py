"""A small worked example with hand-computed results (all values made up).

Eight card messages and nine core changes exercise the account-level fan-out,
date boundaries, a quoted number, a null amount, an update that must not touch
the type or time, a re-insert, a timestamp tie and an ignored delete.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.operators import card_ingest, cdc, core_changes
from ledgerline.plans import reports
from ledgerline.sources import tables

UTC = dt.timezone.utc


def _epoch(text: str) -> float:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp()


CARDS = [  # pos, account, account number, amount, time, occurrence
    (1, 1, "A-1", 100, "2021-11-20 09:00:00", "o1"),
    (2, 1, "A-1", "250", "2021-11-20 23:59:59.5", "o2"),
    (3, 2, "A-2", 70, "2021-11-20 00:00:00", "o4"),
    (4, 1, "A-1", 40, "2021-11-17 23:59:59", "o8"),
    (5, 1, "A-1", 10, "2021-11-18 00:00:00", "o3"),
    (6, 3, "A-3", 999, "2021-11-20 12:00:00", "o9"),
    (7, 1, "A-1", 5, "2021-11-21 08:00:00", "o10"),
    (8, 2, "A-2", None, "2021-11-20 10:00:00", "o5"),
]
K = {i: f"00000000-0000-4000-8000-00000000000{i}" for i in range(1, 6)}
CHANGES = [  # pos, op, id, type, account, occurrence, status, code, balance, time
    (1, "I", K[1], 1, 1, "o1", "100", "a", 900, "2021-11-20 09:00:01"),
    (2, "U", K[1], 9, 1, "o1", "200", "b", 800, "2021-11-21 01:00:00"),
    (3, "I", K[2], 1, 1, "o2", "200", "c", 550, "2021-11-20 23:59:59"),
    (4, "I", K[3], 2, 1, "o3", "500", "d", 1000, "2021-11-18 00:00:01"),
    (5, "I", K[4], 1, 2, "o4", "100", "e", 30, "2021-11-20 10:00:00"),
    (6, "U", K[4], 1, 2, "o4", "200", "f", 20, "2021-11-20 10:00:00"),
    (7, "I", K[4], 1, 2, "o4", "500", "g", 35, "2021-11-20 10:00:00"),
    (8, "I", K[5], 2, 2, "o5", "500", "h", 45, "2021-11-20 10:00:00"),
    (9, "D", K[2], 1, 1, "o2", "200", "c", 0, "2021-11-21 02:00:00"),
]


def _card_message(account, number, amount, when, occurrence):
    return json.dumps({"fullDocument": {
        "create_at": _epoch(when),
        "RequestBody": {"request_code": 10, "accountNumber": number, "transactionAmount": amount,
                        "occurrenceId": occurrence,
                        "note": {"pan": "CARD-1", "terminal": "T1", "terminalType": "2",
                                 "reference_id": "ref-1"}},
        "ResponseBody": {"ResponseCode": "00", "toCardHolderName": "payee",
                         "fromCardHolderName": "payer", "accountId": str(account)}}})


def _core_message(op, ident, kind, account, occurrence, status, code, balance, when):
    return json.dumps({"op_type": op, "after": {
        "id": ident, "transaction_type_enum": kind, "account_id": account,
        "occurrence_id": occurrence, "status": status, "transaction_code": code,
        "current_balance": balance, "transaction_date": int(_epoch(when))}})


@pytest.fixture(scope="module")
def example(spark):
    t = dt.datetime(2021, 11, 22, tzinfo=UTC)
    card_feed = spark.createDataFrame(
        [(p, "card/0", t, _card_message(*rest)) for p, *rest in CARDS], tables.FEED_SCHEMA)
    core_feed = spark.createDataFrame(
        [(p, "core/0", t, _core_message(*rest)) for p, *rest in CHANGES], tables.FEED_SCHEMA)
    card = card_ingest.card_flatten(card_feed)
    core = cdc.current_state(core_changes.core_change_flatten(core_feed))
    return card, core


def test_core_state(example):
    _, core = example
    got = {(r.id, r.status, r.transaction_code, r.current_balance, r.transaction_type)
           for r in core.collect()}
    assert got == {(K[1], "200", "b", 800, 1), (K[2], "200", "c", 550, 1),
                   (K[3], "500", "d", 1000, 2), (K[4], "500", "g", 35, 1),
                   (K[5], "500", "h", 45, 2)}


def test_amount_report(example):
    card, core = example
    got = {(r.account_id, r.transaction_type, r.transaction_count, r.transaction_amount)
           for r in reports.amount_report(card, core, "2021-11-20").collect()}
    assert got == {(1, 1, 4, 700), (1, 2, 2, 350), (2, 1, 2, 70), (2, 2, 2, 70)}


def test_amount_report_by_occurrence(example):
    card, core = example
    got = {(r.account_id, r.transaction_type, r.transaction_count, r.transaction_amount)
           for r in reports.amount_report_by_occurrence(card, core, "2021-11-20").collect()}
    assert got == {(1, 1, 2, 350), (2, 1, 1, 70), (2, 2, 1, None)}


def test_successful_transactions(example):
    card, core = example
    rows = sorted((r.account_number, r.transaction_date.isoformat())
                  for r in reports.successful_transactions(card, core, "2021-11-20").collect())
    assert rows == [("A-1", "2021-11-18")] * 2 + [("A-1", "2021-11-20")] * 4 + \
        [("A-1", "2021-11-21")] * 2
    distinct = sorted((r.account_number, r.transaction_date.isoformat())
                      for r in reports.successful_accounts(card, core, "2021-11-20").collect())
    assert distinct == [("A-1", "2021-11-18"), ("A-1", "2021-11-20")]


def test_end_of_day_balance(example):
    _, core = example
    assert reports.end_of_day_balance(core, "2021-11-20").count() == 0
    got = {(r.transaction_date.isoformat(), r.account_id, r.current_balance)
           for r in reports.end_of_day_balance(core, "2021-11-21").collect()}
    assert got == {("2021-11-20", 1, 550), ("2021-11-20", 2, 45)}


def test_card_core_wide(example):
    card, core = example
    days = ["2021-11-17", "2021-11-18", "2021-11-20", "2021-11-21"]
    assert sum(reports.card_core_wide(card, core, d).count() for d in days) == 19
    same = sum(reports.card_core_wide(card, core, d)
               .where("card_occurrence_id = core_occurrence_id").count() for d in days)
    assert same == 5
