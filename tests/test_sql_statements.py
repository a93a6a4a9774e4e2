"""Warehouse reports and analytics against their plain SQL statements, on two table sets.

The Spark plans are written differently from the SQL on purpose (aggregate
before joining, ``max_by`` instead of row numbering, bucketed windows instead
of a self-join), so agreement checks the rewrites.
"""

from __future__ import annotations

import pytest

from ledgerline.plans import analytics, analytics_sql as A, balances, feed_quality, reports
from tests.compare import assert_same

DAY = "2021-11-20"
RANGE = {"first": "2021-11-17", "last": "2021-12-31"}

CASES = {
    "daily_account_activity": (analytics.run_daily_account_activity, A.DAILY_ACCOUNT_ACTIVITY_SQL),
    "response_code_daily": (analytics.run_response_code_daily, A.RESPONSE_CODE_DAILY_SQL),
    "terminal_daily_activity": (analytics.run_terminal_daily_activity,
                                A.TERMINAL_DAILY_ACTIVITY_SQL),
    "top_accounts_by_amount": (lambda s, d: analytics.run_top_accounts_by_amount(s, d, DAY, 10),
                               A.TOP_ACCOUNTS_BY_AMOUNT_SQL.format(run_date=DAY, k=10)),
    "account_status_summary": (analytics.run_account_status_summary,
                               A.ACCOUNT_STATUS_SUMMARY_SQL),
    "card_amount_outliers": (analytics.run_card_amount_outliers, A.CARD_AMOUNT_OUTLIERS_SQL),
    "card_velocity_alerts": (analytics.run_card_velocity_alerts, A.CARD_VELOCITY_ALERTS_SQL),
    "card_core_reconciliation": (analytics.run_card_core_reconciliation,
                                 A.CARD_CORE_RECONCILIATION_SQL),
    "card_usage_summary": (analytics.run_card_usage_summary, A.CARD_USAGE_SUMMARY_SQL),
    "warehouse_card_duplicates": (analytics.run_warehouse_card_duplicates,
                                  A.WAREHOUSE_CARD_DUPLICATES_SQL),
    "core_duplicate_ids": (analytics.run_core_duplicate_ids, A.CORE_DUPLICATE_IDS_SQL),
    "daily_balance_carry_forward": (
        lambda s, d: balances.run_daily_balance_carry_forward(s, d, **RANGE),
        A.DAILY_BALANCE_CARRY_FORWARD_SQL.format(**RANGE)),
    "balance_day_over_day": (balances.run_balance_day_over_day, A.BALANCE_DAY_OVER_DAY_SQL),
    "balance_key_violations": (balances.run_balance_key_violations, A.BALANCE_KEY_VIOLATIONS_SQL),
    "balance_history_audit": (balances.run_balance_history_audit, A.BALANCE_HISTORY_AUDIT_SQL),
    "balance_history_dedupe": (balances.run_balance_history_dedupe, A.BALANCE_HISTORY_DEDUPE_SQL),
    "redelivered_messages": (feed_quality.run_redelivered_messages, A.REDELIVERED_MESSAGES_SQL),
    "repeated_card_payloads": (feed_quality.run_repeated_card_payloads,
                               A.REPEATED_CARD_PAYLOADS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql_statement(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_parameterised_sql_equals_dataframe_job(spark, sf01):
    from ledgerline.plans import warehouse_sql
    a = warehouse_sql.run_amount_report_sql(spark, sf01, "2021-11-20")
    b = reports.run_amount_report(spark, sf01, "2021-11-20")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_amount_report_key_has_null_type_groups_only(spark, odd):
    from ledgerline.plans import warehouse_sql
    bad = warehouse_sql.run_amount_report_key_violations(spark, odd).collect()
    assert all(r.transaction_type is None and r.rows == 1 for r in bad)


def test_account_daily_net_flow(spark, odd):
    from tests.compare import assert_same
    assert_same(balances.run_account_daily_net_flow(spark, odd), A.ACCOUNT_DAILY_NET_FLOW_SQL, odd)
