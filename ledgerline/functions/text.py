"""Text keys that merge spelling variants of holder names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key_text(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, case folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def name_key(col: Column) -> Column:
    """The name key of a text column (see :func:`name_key_text`).

    Spark has no Unicode normalisation or full case folding, so this one step
    runs as an Arrow-batched pandas function.  The function is defined here so
    that it travels to the Python workers by value, with no import of this
    package needed there.
    """
    def keys(names: pd.Series) -> pd.Series:
        norm = unicodedata.normalize
        return names.map(
            lambda s: None if s is None else " ".join(norm("NFC", s).split()).casefold())

    return F.pandas_udf(keys, T.StringType())(col)
