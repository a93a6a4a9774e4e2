"""Warehouse copies for others: text that restores the tables, tokens that hide values."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import hmac
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.timeutil import iso_utc
from ledgerline.functions.tokens import keyed_token
from ledgerline.plans import exports
from ledgerline.sinks import bulk_text
from ledgerline.sources.tables import CARD_COLUMNS, CARD_SCHEMA, CORE_SCHEMA


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def odd_cards(spark):
    """Made-up cards whose names hold quotes, commas and line breaks, or nothing."""
    names = [None, "", '"', 'a "b", c', "two\nlines", 'x"\n\n",\n', "cr\rlf\r\n", " é\\", "\n", ","]
    time = dt.datetime(2021, 12, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [(f"id{i}", time.replace(microsecond=i * 7 % 3), 1, None, n, "t", None, "", -i, n, "00", n, name, i)
            for i, name in enumerate(names) for n in names]
    return spark.createDataFrame(rows, CARD_SCHEMA)


def test_export_restores_odd_text(spark, odd_cards, tmp_path, monkeypatch):
    monkeypatch.setattr(bulk_text, "RECORDS_PER_FILE", 7)
    bulk_text.write_records(odd_cards, str(tmp_path))
    # Splits that end inside a record must not matter.
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
        records = bulk_text.read_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    want = Counter()
    for row in odd_cards.collect():
        values = ["" if v is None else f'"{v}"'.replace('"', '""')[1:-1] if isinstance(v, str)
                  else v.strftime("%Y-%m-%dT%H:%M:%S") + (f".{v.microsecond:06}" if v.microsecond else "")
                  if isinstance(v, dt.datetime) else str(v) for v in row]
        want[",".join(values)] += 1
    assert Counter(r.record for r in records) == want
    parsed = next(csv.reader(io.StringIO(records[0].record, newline="")))
    assert len(parsed) == len(CARD_COLUMNS)
    assert _same(bulk_text.parse_records(bulk_text.read_records(spark, str(tmp_path)), CARD_SCHEMA), odd_cards)


def test_export_restores_both_tables_and_replaces_the_last_one(spark, odd, tmp_path):
    card, core = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("wh_card", "wh_core"))
    exports.export_warehouse_text(card.limit(5), core, str(tmp_path))
    records = exports.export_warehouse_text(card, core, str(tmp_path))
    for name, schema, table in (("card", CARD_SCHEMA, card), ("core", CORE_SCHEMA, core)):
        assert _same(bulk_text.parse_records(records.where(F.col("table_name") == name), schema), table)


def test_iso_text_does_not_depend_on_the_session_zone(spark):
    times = spark.sql("SELECT timestamp_micros(x) AS t FROM VALUES (0L), (-1L), (1638403199000000L), "
                      "(1638403199000120L), (CAST(NULL AS bigint)) AS v(x)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
        got = [r[0] for r in times.select(iso_utc(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["1970-01-01T00:00:00", "1969-12-31T23:59:59.999999", "2021-12-01T23:59:59",
                   "2021-12-01T23:59:59.000120", None]


@pytest.mark.parametrize("secret", ["s", "é" * 20, "long" * 40])
def test_tokens_are_standard_keyed_hashes(spark, secret):
    values = ["", "7", "Ünï", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        keyed_token(F.col("v"), secret, "name")).collect()
    assert [r[0] for r in rows] == [None if v is None else hmac.new(
        secret.encode(), f"name:{v}".encode(), hashlib.sha256).hexdigest() for v in values]


def test_copies_keep_joins_and_hide_values(spark, odd, odd_cards, tmp_path):
    card, core = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("wh_card", "wh_core"))
    card = card.unionByName(odd_cards)
    exports.write_pseudonymised_copy(card, core, str(tmp_path), "one")
    copies = [spark.read.parquet(str(tmp_path / t)) for t in ("card", "core")]
    kept = [c for c in CARD_COLUMNS if c not in exports.TOKENS]
    assert _same(copies[0].select(*kept), card.select(*kept))
    names = {}
    by_id = {r.id: r for r in copies[0].where("id NOT LIKE 'id%'").collect()}
    for r in card.where("id NOT LIKE 'id%'").collect():
        for column, (token, purpose) in exports.TOKENS.items():
            assert (r[column] is None) == (by_id[r.id][token] is None)
            assert names.setdefault((purpose, r[column]), by_id[r.id][token]) == by_id[r.id][token]
    tokens = [t for t in names.values() if t is not None]
    assert len(set(tokens)) == len(tokens)
    joined = [a.join(b, key).count() for a, b, key in (
        (card, core, "account_id"), (copies[0], copies[1], "account_token"))]
    assert joined[0] == joined[1] > 0
    other = exports.with_tokens(card, "two").join(copies[0], "account_token")
    assert other.count() == 0


def test_registered_copies(spark, sf001):
    assert exports.run_pseudonymised_warehouse_copy(spark, sf001).columns == [
        "id", "transaction_time", "request_code", "card_token", "account_number_token", "terminal_id",
        "terminal_type", "reference_id", "amount", "occurrence_id", "response_code", "credit_name_token",
        "debit_name_token", "account_token"]
    assert exports.run_warehouse_bulk_export(spark, sf001).columns == ["table_name", "record"]
