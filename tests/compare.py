"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "rating_lines", "movie_lines"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def diff(spark_df: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both hold the same rows (floats within ``tol``), else a short description."""
    if list(spark_df.columns) != list(expected.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(expected.columns)}"
    cols = list(expected.columns)
    got = sorted(_rows(spark_df, cols), key=_key)
    want = sorted(_rows(expected, cols), key=_key)
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            return f"first differing row: {g} vs {w}"
    return None
