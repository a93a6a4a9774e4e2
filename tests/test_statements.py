"""Monthly statements and overdrawn payments: plain SQL on the tables, and small odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import analytics_sql as A
from ledgerline.plans import reports, statements
from ledgerline.sources.tables import CARD_SCHEMA, CORE_SCHEMA
from tests.compare import assert_same


def _at(day, hour=12, second=0, month=12):
    return dt.datetime(2021, month, day, hour, 0, second, tzinfo=dt.timezone.utc)


def _core(spark, rows):
    """Core rows from ``(id, account, occurrence, balance, time)``."""
    return spark.createDataFrame([(i, 1, a, o, "200", None, b, t) for i, a, o, b, t in rows], CORE_SCHEMA)


def _card(spark, rows):
    """Approved payments from ``(id, account, occurrence, amount, time)``."""
    return spark.createDataFrame([(i, t, 1, None, None, "t", 1, None, m, o, "00", "payee", None, a)
                                  for i, a, o, m, t in rows], CARD_SCHEMA)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_jobs_match_their_sql_statements(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(statements.run_overdrawn_card_payments(spark, tables_dir), A.OVERDRAWN_CARD_PAYMENTS_SQL,
                tables_dir)
    assert_same(statements.run_monthly_account_statement(spark, tables_dir, "2021-12-31"),
                A.MONTHLY_ACCOUNT_STATEMENT_SQL.format(month="2021-12"), tables_dir)


def test_a_payments_own_core_rows_do_not_count(spark):
    core = _core(spark, [
        ("a", 1, "x", 500, _at(1)), ("b", 1, "own", 10, _at(2)), ("c", 1, "own", 20, _at(2, 13)),
        ("d", 1, "own", 5, _at(3, 9)),                                   # three rows of the payment itself
        ("e", 2, None, 700, _at(1)), ("f", 2, None, None, _at(2)),      # the last balance is unknown
        ("g", 3, "y", 90, _at(3)), ("h", 3, "y", 30, _at(3)), ("h", 3, "y", None, _at(3)),  # ties
        ("i", 4, "z", 1, _at(4)), ("j", None, None, 0, _at(1)), ("k", 1, "q", 0, None)])
    card = _card(spark, [
        ("p1", 1, "own", 600, _at(3, 10)), ("p2", 1, "own", 400, _at(3, 10)), ("p3", 1, None, 6, _at(3, 10)),
        ("p4", 2, None, 10 ** 6, _at(3)), ("p5", 3, "w", 31, _at(3, 12, 1)), ("p6", 3, "w", 99, _at(3)),
        ("p7", 4, "z", 5, _at(9)), ("p8", None, "w", 5, _at(9)), ("p9", 1, "w", None, _at(9))])
    got = {r.id: (r.balance_before, r.balance_time) for r in statements.overdrawn_card_payments(card, core).collect()}
    assert {i: b for i, (b, _) in got.items()} == {"p1": 500, "p3": 5, "p5": 30}
    assert statements.overdrawn_card_payments(card, core.limit(0)).count() == 0


def test_lines_run_on_across_hours_and_months(spark):
    core = _core(spark, [("a", 1, None, 5, _at(30, month=11)), ("b", 1, "o", None, _at(1, 0)),
                         ("c", 1, "o", 7, _at(1, 0)), ("c", 1, "o", 7, _at(1, 0)), ("d", 1, None, 9, _at(20)),
                         ("e", 2, None, 1, _at(31, 23)), ("f", 1, None, 2, dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc))])
    card = _card(spark, [("p2", 1, "o", 3, _at(1)), ("p1", 1, "o", 4, _at(2)), ("p0", 2, None, 8, _at(2))])
    rows = statements.account_statements(card, core, "2021-12-15").orderBy("account_id", "line_no").collect()
    assert [(r.account_id, r.line_no, r.id, r.previous_balance, r.current_balance, r.card_amount) for r in rows] == [
        (1, 1, "b", 5, None, 4), (1, 2, "c", None, 7, 4), (1, 3, "c", 7, 7, 4), (1, 4, "d", 7, 9, None),
        (2, 1, "e", None, 1, None)]


def test_a_rerun_replaces_the_month(spark, sf001, tmp_path):
    card, core = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("wh_card", "wh_core"))
    path = str(tmp_path / "statements")
    november = statements.write_statements(card, core, "2021-11-30", path).collect()
    first = statements.write_statements(card, core, "2021-12-01", path)
    # The last line of an account's day holds its end-of-day balance.
    last = {}
    for r in first.orderBy("line_no").collect():
        last[r.account_id, r.transaction_date.date()] = r.current_balance
    balances = reports.balance_backfill(core, "2021-12-02", "2022-01-01").where("account_id IS NOT NULL").collect()
    assert last == {(r.account_id, r.transaction_date): r.current_balance for r in balances}
    assert statements.write_statements(card, core.limit(0), "2021-12-01", path).count() == 0
    assert spark.read.parquet(path).count() == len(november) > 0
