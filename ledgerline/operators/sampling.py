"""Reproducible Bernoulli sampling keyed by row id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date

_TWO_POW_63 = float(2 ** 63)


def keep_with_probability(key: F.Column, fraction: float, seed: int) -> F.Column:
    """True for a pseudo-random ``fraction`` of keys, the same on every run.

    The decision hashes the key with the seed, so it does not depend on how
    the data is partitioned or ordered, and each row is kept independently.
    """
    u = F.xxhash64(key, F.lit(seed)).bitwiseAND(0x7FFFFFFFFFFFFFFF) / F.lit(_TWO_POW_63)
    return u < F.lit(fraction)


def audit_sample_per_day(card: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of card rows with their UTC day, for manual audit."""
    return (card.where(keep_with_probability(F.col("id"), fraction, seed))
            .select("id", utc_date(F.col("transaction_time")).alias("transaction_date")))
