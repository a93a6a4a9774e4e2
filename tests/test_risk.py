"""Risk rules against plain pandas statements."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ledgerline.plans import risk


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_duplicate_card_payments(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    frame = pd.read_parquet(os.path.join(tables_dir, "wh_card.parquet"))
    frame = frame.dropna(subset=["card_no", "amount", "credit_name", "transaction_time"])
    frame = frame.sort_values(["card_no", "amount", "credit_name", "transaction_time", "id"])
    expected = {}
    for _, g in frame.groupby(["card_no", "amount", "credit_name"]):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                gap = (r.transaction_time - prev.transaction_time).total_seconds()
                same_occ = (r.occurrence_id == prev.occurrence_id) or \
                    (r.occurrence_id is None and prev.occurrence_id is None)
                if gap < 600 and not same_occ:
                    expected[r.id] = prev.id
            prev = r
    got = {r.id: r.previous_id for r in risk.run_duplicate_card_payments(spark, tables_dir).collect()}
    assert got == expected


def test_duplicate_payments_across_bucket_border(spark):
    import datetime as dt
    from ledgerline.sources.tables import CARD_SCHEMA
    # Made-up payments: the second is 2 minutes after the first, across a 10-minute border.
    t1 = dt.datetime(2021, 11, 20, 10, 9, tzinfo=dt.timezone.utc)
    base = dict(request_code=1, account_number="A", terminal_id="T", terminal_type=1,
                reference_id="r", response_code="00", debit_name="d", account_id=1)
    rows = [dict(base, id="a", transaction_time=t1, card_no="C", amount=5, occurrence_id="o1",
                 credit_name="P"),
            dict(base, id="b", transaction_time=t1 + dt.timedelta(minutes=2), card_no="C",
                 amount=5, occurrence_id="o2", credit_name="P"),
            dict(base, id="c", transaction_time=t1 + dt.timedelta(minutes=3), card_no="C",
                 amount=5, occurrence_id="o2", credit_name="P")]
    card = spark.createDataFrame([tuple(r[c] for c in CARD_SCHEMA.names) for r in rows], CARD_SCHEMA)
    got = {r.id: r.previous_id for r in risk.duplicate_card_payments(card).collect()}
    assert got == {"b": "a"}


def test_terminal_decline_spikes(spark, sf01):
    frame = pd.read_parquet(os.path.join(sf01, "wh_card.parquet"))
    frame = frame.dropna(subset=["terminal_id", "response_code"])
    frame["hour"] = frame.transaction_time.dt.floor("h")
    frame["dec"] = (frame.response_code != "00").astype(int)
    hourly = frame.groupby(["terminal_id", "hour"]).agg(rows=("dec", "size"), declines=("dec", "sum"))
    expected = set()
    for (term, hour), r in hourly.iterrows():
        g = hourly.loc[term]
        past = g[(g.index >= hour - pd.Timedelta(hours=24)) & (g.index < hour)]
        hr, hd = past.rows.sum(), past.declines.sum()
        if r.rows >= 5 and hr >= 20:
            share, hs = r.declines / r.rows, hd / hr
            if share >= 2 * hs and share >= hs + 0.2:
                expected.add((term, hour.tz_convert("UTC").tz_localize(None)))
    got = {(r.terminal_id, r.hour_start.replace(tzinfo=None))
           for r in risk.run_terminal_decline_spikes(spark, sf01).collect()}
    assert got == expected
