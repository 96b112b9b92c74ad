"""Helpers to compare a Spark result with the same result stated in SQL (run in DuckDB)."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "agg_trades", "trade_archive", "trade_pages", "market_messages", "kline_archive", "klines",
    "subscriptions", "range_requests", "strategy_runs", "strategy_orders", "bracket_positions",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str], rel=1e-9, abs_=1e-9):
    """Spark result and SQL result hold the same rows (keyed, doubles within tolerance)."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g = sorted(rows_of(got, columns), key=lambda r: tuple(_sortable(r[columns.index(k)]) for k in key))
    w = sorted(rows_of(want, columns), key=lambda r: tuple(_sortable(r[columns.index(k)]) for k in key))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b, rel, abs_), f"\n spark {a}\n sql   {b}\n columns {columns}"
    return len(g)


def _sortable(v):
    return (v is None, v if v is not None else 0)
