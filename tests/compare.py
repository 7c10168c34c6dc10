"""Comparing Spark results with DuckDB results as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["shop_events", "raw_event_lines", "product_factors", "user_factors", "rec_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", v)


def _sort_key(v):
    if v is None:
        return (0,)
    kind, x = v
    if kind == "f":
        if math.isnan(x):
            return (2, "nan")
        return (1, "f", round(x, 6))
    if kind == "l":
        return (1, "l", tuple(_sort_key(e) for e in x))
    return (1, kind, x)


def _row_key(row):
    return tuple(_sort_key(v) for v in row)


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    ka, xa = a
    kb, xb = b
    if ka == "f" and kb == "f":
        if math.isnan(xa) or math.isnan(xb):
            return math.isnan(xa) and math.isnan(xb)
        return math.isclose(xa, xb, rel_tol=tol, abs_tol=tol)
    if ka == "l" and kb == "l":
        return len(xa) == len(xb) and all(_same(p, q, tol) for p, q in zip(xa, xb))
    return a == b


def rows_of(df):
    return [tuple(None if v is None else _norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, tol: float = 1e-9, columns=None) -> None:
    columns = columns or spark_df.columns
    rel = con.sql(sql)
    missing = set(columns) - set(rel.columns)
    assert not missing, f"reference lacks columns {missing}"
    expected = [tuple(None if v is None else _norm(v) for v in r)
                for r in rel.select(*[f'"{c}"' for c in columns]).fetchall()]
    actual = rows_of(spark_df.select(*columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual.sort(key=_row_key)
    expected.sort(key=_row_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        for c, x, y in zip(columns, a, e):
            assert _same(x, y, tol), f"row {i} column {c}: {x} != {y}\n{a}\n{e}"
