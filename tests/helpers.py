"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("employee_feed", "timeframe_feed", "leave_feed", "quota_feed",
          "holiday_feed", "message_feed", "reserved_words")


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``root`` registered as a view, clock in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    if hasattr(value, "item") and not isinstance(value, str):
        return _norm(value.item())
    if isinstance(value, list | tuple):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(records, columns) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    records = [dict(zip(names, row)) for row in result.fetchall()]
    return rows_of(records, columns)


def assert_same(df, con, sql: str) -> int:
    """The Spark result and the SQL result hold the same multiset of rows."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = sorted(got_set - want_set, key=str)[:5]
        missing = sorted(want_set - got_set, key=str)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
    return len(got)
