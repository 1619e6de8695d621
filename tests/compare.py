"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

SURVEY_TABLES = ["person_records", "employment_records", "deliveries", "departments",
                 "upload_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SURVEY_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, "" if v is None else
                  (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel: float = 1e-7) -> None:
    """Same multiset of rows, floats equal within ``rel``."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for col, x, y in zip(columns, a, b):
            assert _close(x, y, rel), f"column {col}: {x!r} != {y!r}\n{a}\n{b}"


def compare_query(spark, fn, sql: str, data_dir: str, rel: float = 1e-7) -> int:
    df = fn(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert names == df.columns, f"columns {df.columns} != {names}"
    assert_same_rows(rows, expected, names, rel)
    return len(rows)


def arrays(data_dir: str, query: str) -> dict:
    """Columns of a DuckDB query as NumPy arrays; missing numbers are NaN."""
    found = duck(data_dir).execute(query).fetchnumpy()
    return {name: column if column.dtype.kind in "OUM" else np.ma.filled(column.astype(float), np.nan)
            for name, column in found.items()}
