"""Sketches, sampling, components, name keys and models against exact answers."""

from __future__ import annotations

import math
import os
import unicodedata

import pandas as pd
import pytest

from ledgerline.functions.text import name_key_text
from ledgerline.operators import models
from ledgerline.sources import tables


@pytest.fixture(scope="module")
def wh_card(sf01):
    frame = pd.read_parquet(os.path.join(sf01, "wh_card.parquet"))
    frame["day"] = frame.transaction_time.dt.tz_convert("UTC").dt.date
    return frame


def _day(d):
    return d.isoformat() if hasattr(d, "isoformat") else str(d)


def test_name_key_merges_variants():
    # Made-up holder names differing by case, spacing and accent composition.
    variants = ["  José  Pérez ", "JOSÉ PÉREZ", unicodedata.normalize("NFD", "josé pérez")]
    assert {name_key_text(v) for v in variants} == {"josé pérez"}


def test_decline_model_finds_declined_terminal_types(spark):
    # Made-up payments: every one at a terminal of type 65 is declined, none at type 1.
    card = spark.range(2000).selectExpr(
        "CAST(id AS STRING) AS id", "TIMESTAMP '2021-11-20 10:00:00' AS transaction_time",
        "IF(id % 2 = 0, '51', '00') AS response_code", "100L AS amount",
        "IF(id % 2 = 0, 65, 1) AS terminal_type", "CAST(NULL AS INT) AS request_code")
    scored = models.decline_risk_model(card)
    assert scored.count() == 2000
    assert scored.first().test_auc > 0.99


def test_accounts_that_behave_alike_share_a_cluster(spark):
    # Made-up accounts: the first ten pay little and seldom, the others much and often.
    card = spark.range(20).selectExpr(
        "CAST(id AS INT) AS account_id", "explode(sequence(1, IF(id < 10, 2, 60))) AS n").selectExpr(
        "account_id", "IF(account_id < 10, 5L, 90000L) AS amount",
        "CAST(n AS STRING) AS terminal_id", "'00' AS response_code")
    core = spark.createDataFrame([], "account_id int, status string")
    cluster = {r.account_id: r.cluster
               for r in models.account_activity_clusters(card, core, k=2).collect()}
    assert len(cluster) == 20
    assert {cluster[a] for a in range(10)} != {cluster[a] for a in range(10, 20)}
    assert len({cluster[a] for a in range(10)}) == len({cluster[a] for a in range(10, 20)}) == 1
