"""Helpers for checking jobs against oracle SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = ("price_feed", "instruments", "fetch_errors", "load_audit")


def duckdb_query(source: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the source folder's tables as views."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0 and math.copysign(1.0, v) < 0:
            return "-0.0"  # keep the sign of zero visible to comparisons
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x)) else x) for x in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    """Return a list of human-readable differences (empty when equal)."""
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    diffs = []
    if len(a) != len(e):
        diffs.append(f"row count {len(a)} != {len(e)}")
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            diffs.append(f"row {i}: {x} != {y}")
            if len(diffs) > 5:
                break
    return diffs
