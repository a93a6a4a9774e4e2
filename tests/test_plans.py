"""Plan shapes: date filters reach the scan, no Cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from ledgerline.operators import cdc, core_changes
from ledgerline.plans import analytics, balances, feed_quality, feeds, reports, risk
from ledgerline.sources import tables

DAY = "2021-11-20"


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def amount_report(spark, tables_dir):
    return reports.amount_report(tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), DAY)


def successful_transactions(spark, tables_dir):
    return reports.successful_transactions(
        tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), DAY)


def end_of_day_balance(spark, tables_dir):
    return reports.end_of_day_balance(tables.wh_core(spark, tables_dir), DAY)


JOBS = {
    "amount_report": amount_report,
    "successful_transactions": successful_transactions,
    "end_of_day_balance": end_of_day_balance,
    "amount_backfill": lambda spark, tables_dir: reports.amount_backfill(
        tables.wh_card(spark, tables_dir), tables.wh_core(spark, tables_dir), DAY, "2021-12-31"),
    "card_core_wide": reports.run_card_core_wide,
    "card_velocity_alerts": analytics.run_card_velocity_alerts,
    "card_core_reconciliation": analytics.run_card_core_reconciliation,
    "daily_balance_carry_forward": balances.run_daily_balance_carry_forward,
    "core_current": feeds.run_core_current,
    "core_change_history": lambda spark, tables_dir: cdc.change_history(
        core_changes.core_change_flatten(tables.core_changes(spark, tables_dir))),
    "settlement_latency": feed_quality.run_settlement_latency,
    "duplicate_card_payments": risk.run_duplicate_card_payments,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_row_udf(spark, sf01, capsys, name):
    plan = _plan(JOBS[name](spark, sf01), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("job,column", [(amount_report, "transaction_time"),
                                        (end_of_day_balance, "transaction_date"),
                                        (successful_transactions, "transaction_time")])
def test_date_filters_reach_the_scan(spark, sf01, capsys, job, column):
    plan = _plan(job(spark, sf01), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(f"GreaterThanOrEqual({column}" in line for line in pushed)


def test_amount_report_reads_only_needed_columns(spark, sf01, capsys):
    plan = _plan(amount_report(spark, sf01), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert "struct<transaction_time:timestamp,amount:bigint,account_id:int>" in schemas[0]
    assert "card_no" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_amount_report_joins_aggregates_not_rows(spark, sf01, capsys):
    plan = _plan(amount_report(spark, sf01), capsys)
    join_at = plan.index("Join")
    # Both inputs of the join are aggregates.
    assert plan.count("HashAggregate") >= 4 and join_at < plan.index("HashAggregate")
