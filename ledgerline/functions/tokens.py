"""Keyed tokens that stand for personal values."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def keyed_token(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of a value as text, in hex; null stays null.

    Equal values of one ``purpose`` have equal tokens, and values of different purposes
    never share one.  Nobody can compute or test a token without the secret, however few
    values are possible.  What the tasks need of the secret stands in the query plan, so
    keep the plans and event logs of such a job as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{purpose}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
