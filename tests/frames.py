"""Helpers to compare query results as unordered sets of rows."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd


def duckdb_query(folder: str, sql: str, tables) -> pd.DataFrame:
    """Runs SQL over tables of a folder."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9):
    columns = list(columns or expected.columns)
    g = sorted(rows_of(got, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
