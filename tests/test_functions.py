"""Column helpers: UTC calendar arithmetic, whole-number checks, ids and session settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import json_fields as J
from ledgerline.functions.timeutil import (
    epoch_seconds, on_utc_day, shift_to_zone, utc_date, utc_hour, utc_minute)
from ledgerline.session import shared_dir, shuffle_partitions_for

UTC = dt.timezone.utc


def test_utc_calendar_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
    try:
        t = [dt.datetime(2021, 11, 20, 23, 59, 59, 999999, tzinfo=UTC),
             dt.datetime(2021, 11, 21, 0, 0, tzinfo=UTC),
             dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
        df = spark.createDataFrame([(x,) for x in t], "t timestamp")
        rows = df.select(utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h"),
                         utc_minute(F.col("t")).alias("m"),
                         on_utc_day(F.col("t"), "2021-11-20").alias("on"),
                         epoch_seconds(F.col("t")).alias("s")).collect()
        assert [r.d for r in rows] == [dt.date(2021, 11, 20), dt.date(2021, 11, 21),
                                       dt.date(1969, 12, 31)]
        assert [r.on for r in rows] == [True, False, False]
        assert rows[0].h.astimezone(UTC) == dt.datetime(2021, 11, 20, 23, tzinfo=UTC)
        assert rows[2].m.astimezone(UTC) == dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
        assert rows[1].s == t[1].timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shift_to_zone_adds_offset_in_force(spark):
    summer = dt.datetime(2021, 7, 1, 12, tzinfo=UTC)
    winter = dt.datetime(2021, 12, 1, 12, tzinfo=UTC)
    df = spark.createDataFrame([(summer,), (winter,)], "t timestamp")
    got = [r.s for r in df.select(
        (F.unix_seconds(shift_to_zone(F.col("t"), "America/New_York")) - F.unix_seconds("t"))
        .alias("s")).collect()]
    assert got == [-4 * 3600, -5 * 3600]


def test_whole_number_rules(spark):
    texts = ["12", "-3", "2147483648", "12.0", " 1", "1e3", None, "abc", "９"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(J.whole_number_ok(F.col("t"), "int").alias("ok"),
                     J.whole_number(F.col("t"), "int").alias("n")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, True, False, False]
    assert [r.n for r in rows][:3] == [12, -3, None]


def test_partition_sizing():
    assert shuffle_partitions_for(100 * 2 ** 40) == 409_600
    assert shuffle_partitions_for(1) == 1


def test_shared_dir_is_stable_in_local_mode(spark):
    assert shared_dir(spark) == shared_dir(spark)
