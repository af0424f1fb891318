"""Helpers for tests: DuckDB views over a data folder and order-free frame comparison."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("retail_lines", "grocery_orders", "subscription_payments", "uploaded_files", "dashboard_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns=None, rel=1e-9):
    """Same multiset of rows, numbers compared with a relative tolerance."""
    columns = list(columns or spark_df.columns)
    left = rows_of([r.asDict() for r in spark_df.collect()], columns)
    right = rows_of(duck_df.to_dict("records"), columns)
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel=rel) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
