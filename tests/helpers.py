"""Comparison helpers for tests: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from orderscope.sources.tables import SCHEMAS


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "f", round(x, 6)) for x in row)


def rows_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        x, y = _norm(x), _norm(y)
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, float) or isinstance(y, float):
            if isinstance(x, float) and math.isnan(x) and isinstance(y, float) and math.isnan(y):
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Assert that a Spark result equals the DuckDB result of ``sql`` as a multiset."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert rows_equal(g, w), f"row differs:\n spark {g}\n sql   {w}"
