"""Helpers that compare a Spark result with the DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("marker_trials", "positional_trials", "session_trials")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), (round(v, 6) if isinstance(v, float) else v)
                  if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when the frames hold the same multiset of rows, else a short description."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        cg, cw = Counter(g), Counter(w)
        extra = list((cg - cw).elements())[:3]
        missing = list((cw - cg).elements())[:3]
        return f"row counts {len(g)} vs {len(w)}; extra {extra}; missing {missing}"
    g.sort(key=_sort_key)
    w.sort(key=_sort_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            return f"first differing row: {a} vs {b}"
    return None


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare(df, sql: str, base_dir: str, tol: float = 1e-6) -> str | None:
    want = duck(base_dir).execute(sql).df()
    got = spark_rows(df)
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    return diff_frames(got, want, tol)
