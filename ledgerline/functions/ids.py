"""Stable identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_uuid(namespace: str, key: Column) -> Column:
    """A name-based (version 3 style) UUID from ``namespace`` and ``key``.

    The id is the MD5 of ``namespace:key`` with the version and variant bits
    set, formatted 8-4-4-4-12 in lower case.  The same message position always
    gives the same id, so re-processing a message never mints a new one, and
    two positions holding identical payloads still get different ids.
    """
    h = F.md5(F.concat(F.lit(namespace + ":"), key.cast("string")))
    variant_nibble = F.lower(F.hex(
        F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant_nibble, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
