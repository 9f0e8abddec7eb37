"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "members", "signup_checks", "activity_summary", "chat_peaks", "mail_actions", "photo_counts",
    "payments", "visits", "contacts", "messages", "essays", "socket_lines",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    """A total order over normalized rows, nulls included at any depth."""
    return tuple(_key(x) if isinstance(x, tuple) else (x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6, ordered: bool = False):
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
