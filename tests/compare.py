"""Comparing a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else v
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        import numpy as np
        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return _norm_value(float(v))
        if isinstance(v, np.bool_):
            return bool(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.2f}" if isinstance(x, float) else str(x)) for x in row)


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y)) or abs(x - y) <= 1e-4
    return x == y


def rows_equal(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same(spark_df, tables_dir: str, sql: str):
    left = spark_df.toPandas()
    right = duckdb_result(tables_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a = normalized_rows(left, list(left.columns))
    b = normalized_rows(right, list(left.columns))
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not rows_equal(x, y)]
    assert not diffs, diffs[:5]
