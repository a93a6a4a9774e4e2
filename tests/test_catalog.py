"""The dwh schema as catalog tables: creation, fact refresh and report partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import card_ingest, snapshots
from ledgerline.plans import feeds, reports
from ledgerline.plans.daily_run import daily_run, write_reports
from ledgerline.plans.warehouse_sql import AMOUNT_REPORT_KEY, key_violations
from ledgerline.sinks import catalog
from ledgerline.sources import tables


def test_schema_refresh_and_report_runs(spark, odd, tmp_path):
    root = str(tmp_path / "dwh")
    db = "dwh_test"
    catalog.create_warehouse_schema(spark, root, db)
    catalog.create_warehouse_schema(spark, root, db)
    assert spark.table(f"{db}.card").count() == 0
    pages = tables.state_pages(spark, odd)
    catalog.refresh_fact_table(snapshots.card_snapshot_rows(pages), root, "card", db)
    catalog.refresh_fact_table(snapshots.core_snapshot_rows(pages), root, "core", db)
    assert spark.table(f"{db}.card").count() == snapshots.card_snapshot_rows(pages).count()
    card, core = tables.wh_card(spark, odd), tables.wh_core(spark, odd)
    table = f"{db}.amount_report"
    for _ in range(2):
        catalog.insert_report_run(reports.amount_report(card, core, "2021-11-20"), table,
                                  "2021-11-20")
    catalog.insert_report_run(reports.amount_report(card, core, "2021-11-21"), table,
                              "2021-11-21")
    n20 = reports.amount_report(card, core, "2021-11-20").count()
    assert spark.sql(f"SELECT * FROM {table} WHERE run_date = DATE '2021-11-20'").count() == n20
    catalog.insert_report_run(reports.amount_report(card.limit(0), core, "2021-11-20"), table,
                              "2021-11-20")
    assert spark.sql(f"SELECT * FROM {table} WHERE run_date = DATE '2021-11-20'").count() == 0
    assert spark.sql(f"SELECT * FROM {table} WHERE run_date = DATE '2021-11-21'").count() == \
        reports.amount_report(card, core, "2021-11-21").count()
    backfill = reports.amount_backfill(card, core, "2021-11-17", "2021-11-25")
    catalog.insert_report_range(backfill, table, "2021-11-17", "2021-11-25")
    stored = spark.table(table).where("run_date between '2021-11-17' and '2021-11-25'")
    assert stored.count() == backfill.count()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_run_reports_what_the_feeds_hold(spark, odd, tmp_path):
    db, landing, out = "dwh_daily", str(tmp_path / "landing"), str(tmp_path / "run")
    events = tables.read_table(spark, odd, "card_events")
    tables.read_table(spark, odd, "core_changes").write.parquet(f"{landing}/core_changes.parquet")
    events.write.parquet(f"{landing}/card_events.parquet")

    def check(run_date):
        card = feeds.run_card_flatten(spark, landing)
        core = feeds.run_core_current(spark, landing)
        for name, want in (("amount_report", reports.amount_report(card, core, run_date)),
                           ("successful_transactions", reports.successful_transactions(card, core, run_date)),
                           ("end_of_day_balance", reports.end_of_day_balance(core, run_date))):
            stored = spark.table(f"{db}.{name}").where(F.col("run_date") == run_date).drop("run_date")
            assert want.count() > 0 and _same(stored, want), name

    for _ in range(2):
        daily_run(spark, landing, out, "2021-11-20", db)
        check("2021-11-20")
    # A payment of that day arrives late: an earlier message sent again at a new position.
    before = spark.table(f"{db}.amount_report").agg(F.sum("transaction_count")).first()[0]
    reported = spark.table(f"{db}.amount_report").select("account_id").distinct()
    late = (card_ingest.card_flatten(events).where("to_date(transaction_time) = '2021-11-20'")
            .join(reported, "account_id").orderBy("pos").first()["pos"])
    (events.where(F.col("pos") == late).limit(1).withColumn("pos", F.lit(10 ** 12))
     .write.mode("append").parquet(f"{landing}/card_events.parquet"))
    daily_run(spark, landing, out, "2021-11-20", db)
    check("2021-11-20")
    assert spark.table(f"{db}.amount_report").agg(F.sum("transaction_count")).first()[0] > before


def test_a_refresh_switches_only_days_that_changed(spark, odd, tmp_path):
    db, root = "dwh_days", str(tmp_path)
    catalog.create_warehouse_schema(spark, root, db)
    core = tables.wh_core(spark, odd)
    core = core.unionByName(core.limit(1).withColumn("transaction_date", F.lit(None).cast("timestamp")))

    def stored():
        return spark.table(f"{db}.core").drop("day")

    assert len(catalog.refresh_fact_table(core, root, "core", db)) > 30
    assert _same(stored(), core)
    assert catalog.refresh_fact_table(core.repartition(3), root, "core", db) == []
    day, gone = dt.date(2021, 12, 1), dt.date(2021, 12, 2)
    changed = core.where("to_date(transaction_date) IS DISTINCT FROM DATE '2021-12-02'").withColumn(
        "status", F.when(F.to_date("transaction_date") == day, "x").otherwise(F.col("status")))
    assert catalog.refresh_fact_table(changed, root, "core", db) == [day, gone]
    assert _same(stored(), changed)
    # A load that fails half way changes nothing.
    broken = core.withColumn("status", F.when(F.col("id") > "8", F.raise_error(F.lit("lost"))).otherwise("y"))
    with pytest.raises(Exception, match="lost"):
        catalog.refresh_fact_table(broken, root, "core", db)
    assert _same(stored(), changed)
    plan = spark.table(f"{db}.core").where(F.col("day") == day)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "InMemoryFileIndex(1 paths)" in plan


def test_the_stored_report_shows_repeated_keys(spark, odd, tmp_path):
    db, root = "dwh_keys", str(tmp_path)
    catalog.create_warehouse_schema(spark, root, db)
    for name in ("card", "core"):
        catalog.refresh_fact_table(tables.read_table(spark, odd, f"wh_{name}"), root, name, db)
    write_reports(spark, "2021-11-20", db)
    table = f"{db}.amount_report"
    row = spark.table(table).where("transaction_type IS NOT NULL").limit(1).checkpoint()
    row.write.insertInto(table)
    repeated = key_violations(spark.table(table), AMOUNT_REPORT_KEY).where("rows > 1").collect()
    assert [(r.transaction_type, r.account_id, r.rows) for r in repeated] == [
        (r.transaction_type, r.account_id, 2) for r in row.collect()]


def test_command_line_backfill(spark, odd, tmp_path):
    from ledgerline.__main__ import _backfill
    db = "dwh_cli"
    _backfill(spark, odd, str(tmp_path), "2021-11-17", "2021-11-20", db)
    card, core = tables.wh_card(spark, odd), tables.wh_core(spark, odd)
    assert spark.table(f"{db}.end_of_day_balance").count() == \
        reports.balance_backfill(core, "2021-11-17", "2021-11-20").count()
    assert spark.table(f"{db}.successful_transactions").count() == \
        reports.successful_backfill(card, core, "2021-11-17", "2021-11-20").count()
