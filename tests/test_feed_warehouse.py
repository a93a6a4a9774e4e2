"""Feeds on their way to the warehouse and its reports: files, positions, days and totals."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import feed_quality, feeds, warehouse_jobs
from ledgerline.plans.reports import amount_report
from ledgerline.sources import event_files


def test_unreadable_event_file_is_listed_and_others_load(spark, tmp_path):
    # Made-up files: the second one is cut off in the middle.
    (tmp_path / "whole.json").write_text('[{"a": 1}, 2]')
    (tmp_path / "cut.json").write_text('[{"a": 1}, {"b"')
    loaded = event_files.load_event_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, loaded)) == [("whole.json", 0, '{"a":1}'), ("whole.json", 1, "2")]
    refused = event_files.unreadable_event_files(spark, str(tmp_path)).collect()
    assert [r.feed for r in refused] == ["cut.json"]


def test_blocks_of_one_event_file_load_in_several_tasks(spark, tmp_path):
    # Made-up messages with commas, braces and quotes in strings; one is longer than a block.
    events = [{"n": n, "text": ',"}],[{\\' * (n % 7), "in": [n, {"é": None}]} for n in range(300)]
    events[150]["text"] = "}, {" * 2000
    (tmp_path / "events.json").write_text(json.dumps(events, ensure_ascii=False), encoding="utf-8")
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "4000")
    try:
        loaded = event_files.load_event_files(spark, str(tmp_path)).select(
            "seq", "doc", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(key)
    assert [json.loads(r.doc) for r in sorted(loaded, key=lambda r: r.seq)] == events
    assert len({r.task for r in loaded}) > 2


@pytest.mark.parametrize("positions, middle", [
    ([], 0), ([7], 7), ([1, 2, 3, 4], 2), ([5, 5, 5, 9, 1 << 40], 9), ([-3, 0, 8, 8, 8], 0)])
def test_median_position_counts_each_once(spark, positions, middle):
    feed = spark.createDataFrame([(p,) for p in positions], "pos long")
    assert feeds.median_pos(feed, ranges=3) == middle


def test_feed_refresh_control_totals(spark, odd):
    totals = warehouse_jobs.run_warehouse_refresh_from_feeds(spark, odd)
    rows = {r.table_name: r.n for r in totals.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    assert rows == {"card": feeds.run_card_flatten(spark, odd).count(),
                    "core": feeds.run_core_current(spark, odd).count()}


def test_amount_report_follows_local_days(spark, sf001):
    local = feeds.run_card_local_time(spark, sf001, "Asia/Tehran").select("pos", "transaction_time")
    cards = feeds.run_card_flatten(spark, sf001).drop("transaction_time").join(local, "pos")
    want = amount_report(cards, feeds.core_state(spark, sf001), "2021-11-20").collect()
    got = feed_quality.run_local_day_amount_report(spark, sf001).collect()
    assert sorted(map(str, got)) == sorted(map(str, want))
    utc = feed_quality.run_daily_amount_from_feeds(spark, sf001).collect()
    assert sorted(map(str, got)) != sorted(map(str, utc))
