"""Streaming jobs: their final tables equal the batch results."""

from __future__ import annotations

import os

import pandas as pd

from ledgerline.plans import feeds
from ledgerline.streaming import jobs, queries, sources
from tests import brute


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_card_stream_equals_batch(spark, odd):
    _same(queries.run_card_stream_ingest(spark, odd), feeds.run_card_flatten(spark, odd))


def test_core_stream_equals_batch(spark, odd):
    _same(queries.run_core_stream_current(spark, odd), feeds.run_core_current(spark, odd))


def test_redelivery_dedupe_keeps_each_position_once(spark, odd):
    got = queries.run_stream_redelivery_dedupe(spark, odd)
    raw = pd.read_parquet(os.path.join(odd, "card_events.parquet"))
    assert got.count() == raw.pos.nunique()
    assert got.select("pos").distinct().count() == raw.pos.nunique()


def test_minute_counts_and_daily_totals(spark, odd):
    cards = brute.card_rows_frame(os.path.join(odd, "card_events.parquet"))
    minutes = queries.run_stream_card_minute_counts(spark, odd)
    expected = cards.assign(m=cards.transaction_time.dt.floor("min")).groupby("m").size()
    got = {r.window_start.replace(tzinfo=None): r.events for r in minutes.collect()}
    assert got == {k.to_pydatetime(): v for k, v in expected.items()}
    totals = queries.run_stream_daily_account_totals(spark, odd)
    assert totals.agg({"events": "sum"}).first()[0] == len(cards)


def test_reject_rate_counts_every_message(spark, odd):
    rate = {r.source: r for r in queries.run_stream_reject_rate(spark, odd)
            .groupBy("source").agg({"messages": "sum", "rejected": "sum", "ignored": "sum"})
            .withColumnRenamed("sum(messages)", "messages")
            .withColumnRenamed("sum(rejected)", "rejected")
            .withColumnRenamed("sum(ignored)", "ignored").collect()}
    card = pd.read_parquet(os.path.join(odd, "card_events.parquet"))
    core = pd.read_parquet(os.path.join(odd, "core_changes.parquet"))
    assert rate["card_events"].messages == card.pos.nunique()
    assert rate["core_changes"].messages == core.pos.nunique()
    assert rate["card_events"].rejected == feeds.run_card_event_rejects(spark, odd).count()
    assert rate["core_changes"].rejected == feeds.run_core_change_rejects(spark, odd).count()
    assert rate["card_events"].ignored == 0


def test_card_core_match_equals_brute_join(spark, odd):
    cards = brute.card_rows_frame(os.path.join(odd, "card_events.parquet"))
    inserts = [c for c in brute.change_rows(os.path.join(odd, "core_changes.parquet"))
               if c["op_type"] == "I"]
    expected = set()
    by_key = {}
    for c in inserts:
        if c["occurrence_id"] is not None and c["account_id"] is not None:
            by_key.setdefault((c["occurrence_id"], c["account_id"]), []).append(c)
    for pos, occ, acct, t in zip(cards.pos, cards.occurrence_id, cards.account_id,
                                 cards.transaction_time):
        if occ is None or acct is None or acct != acct:
            continue
        for c in by_key.get((occ, int(acct)), []):
            if abs((c["transaction_date"] - t).total_seconds()) <= 600:
                expected.add((int(pos), c["pos"]))
    got = {(r.card_pos, r.core_pos) for r in queries.run_stream_card_core_match(spark, odd).collect()}
    assert got == expected


def test_account_latest_balance(spark, odd):
    got = {r.account_id: (r.id, r.current_balance)
           for r in queries.run_stream_account_latest_balance(spark, odd).collect()}
    state = feeds.run_core_current(spark, odd).toPandas()
    state = state[state.account_id.notna()]
    expected = {}
    for acct, g in state.groupby("account_id"):
        g = g.assign(_b=g.current_balance.notna(), _v=g.current_balance.fillna(-2**62))
        top = g.sort_values(["transaction_date", "id", "_b", "_v"]).iloc[-1]
        expected[int(acct)] = (top.id, None if pd.isna(top.current_balance)
                               else int(top.current_balance))
    assert got == expected


def test_stream_resumes_from_checkpoint(spark, odd, tmp_path):
    # Landing files: the feed cut in three position ranges, delivered in two steps.
    from pyspark.sql import functions as F
    raw = spark.read.parquet(os.path.join(odd, "core_changes.parquet"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    top = raw.agg(F.max("pos")).first()[0]
    cuts = [0, top // 3, 2 * top // 3, top]
    for i in range(3):
        raw.where((F.col("pos") > cuts[i]) & (F.col("pos") <= cuts[i + 1])).coalesce(1) \
            .write.parquet(os.path.join(landing, f"part{i}"))
        if i == 0:
            jobs.run_core_state(spark, os.path.join(landing, "*"), out, files_per_batch=1)
    jobs.run_core_state(spark, os.path.join(landing, "*"), out, files_per_batch=1)
    _same(jobs.core_state_table(spark, out), feeds.run_core_current(spark, odd))


def test_late_feed_partition_loses_nothing(spark, tmp_path):
    """Made-up messages: one feed partition arrives three days behind, then everything again."""
    import datetime as dt
    from ledgerline.sources.tables import FEED_SCHEMA
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    day = dt.datetime(2021, 11, 20)
    ahead = [(i, "card/0", day + dt.timedelta(hours=i), "{}") for i in range(10, 20)]
    behind = [(i, "card/1", day - dt.timedelta(days=3, hours=i), "{}") for i in range(5)]
    for number, rows in enumerate((ahead, behind, behind + ahead)):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}")
        jobs.run_card_ingest(spark, f"{landing}/*", out, files_per_batch=1)
    rejects = spark.read.parquet(os.path.join(out, "card_rejects"))
    assert sorted(r.pos for r in rejects.collect()) == [0, 1, 2, 3, 4, *range(10, 20)]


def test_moved_transaction_leaves_its_old_account(spark, tmp_path):
    """Made-up changes: an id is inserted again under another account, then under none."""
    import datetime as dt
    import json
    from ledgerline.sources.tables import FEED_SCHEMA
    from ledgerline.streaming.publish import latest_per_key
    from ledgerline.streaming.sources import feed_stream
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for pos, account in enumerate((1, 2, None)):
        row = {"id": "00000000-0000-0000-0000-000000000001", "transaction_type_enum": 1,
               "account_id": account, "occurrence_id": "o", "status": "200", "transaction_code": "c",
               "current_balance": 5, "transaction_date": 1637398800 + pos}
        message = (pos, "core/0", dt.datetime(2021, 11, 20), json.dumps({"op_type": "I", "after": row}))
        spark.createDataFrame([message], FEED_SCHEMA).write.parquet(f"{landing}/{pos}")
        jobs.run_until_caught_up(spark, jobs.start_account_latest_balance(
            feed_stream(spark, f"{landing}/*"), out))
        table = latest_per_key(spark.read.parquet(os.path.join(out, "account_balance")), ["account_id"])
        assert [r.account_id for r in table.where("id IS NOT NULL").collect()] == \
            ([account] if account else [])


def test_stream_start_keeps_session_shuffle_setting(spark, odd, tmp_path):
    from ledgerline.sources.tables import table_path
    from ledgerline.streaming.sources import feed_stream
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.run_until_caught_up(spark, jobs.start_redelivery_dedupe(
        feed_stream(spark, table_path(odd, "card_events")), str(tmp_path)), state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.read.parquet(os.path.join(str(tmp_path), "deduplicated")).count() == \
        pd.read_parquet(os.path.join(odd, "card_events.parquet")).pos.nunique()


def test_backlog_is_read_in_batches_of_bounded_size(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(sources, "BYTES_PER_BATCH", 1)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    events = spark.read.parquet(os.path.join(odd, "card_events.parquet"))
    events.repartition(3, "value").write.parquet(landing)
    jobs.run_card_ingest(spark, landing, out)
    assert spark.read.parquet(os.path.join(out, "card")).select("batch_id").distinct().count() == 3
    _same(jobs.card_table(spark, out), feeds.run_card_flatten(spark, odd))
