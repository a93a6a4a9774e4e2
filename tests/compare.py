"""Comparing Spark results with plain SQL statements run by DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["card_events", "core_changes", "state_pages", "wh_card", "wh_core", "balance_history"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(value):
    if value is None:
        return "null"
    if isinstance(value, float):
        if math.isnan(value):
            return "null"
        return f"{value:.7g}"
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return "null"
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _canon(value.item())
    if isinstance(value, bool):
        return str(value)
    return str(value)


def _missing(v) -> bool:
    return not isinstance(v, (list, tuple, str)) and pd.isna(v)


def canon_rows(frame: pd.DataFrame, columns: list[str], date_columns: set[str]) -> list[tuple]:
    rows = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out = []
        for name, v in zip(columns, rec):
            if _missing(v):
                out.append("null")
            elif name in date_columns:
                out.append(pd.Timestamp(v).date().isoformat())
            else:
                out.append(_canon(v))
        rows.append(tuple(out))
    return sorted(rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    rows = [tuple(_canon(v) for v in r) for r in df.collect()]
    return columns, sorted(rows)


def assert_same(df, sql: str, tables_dir: str) -> None:
    columns, got = spark_rows(df)
    dates = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    expected = canon_rows(duck(sql, tables_dir), columns, dates)
    assert len(got) == len(expected), f"{len(got)} rows, the SQL statement gives {len(expected)}"
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, f"first differences: {diff[:3]}"
