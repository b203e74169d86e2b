"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    def one(v):
        if isinstance(v, float):
            v = round(v, 6)
        elif isinstance(v, tuple):
            v = str(tuple(round(x, 6) if isinstance(x, float) else x for x in v))
        return (v is None, str(type(v)), v if v is not None else 0)
    return tuple(one(v) for v in row)


def compare(spark_df, sql: str, tables_dir: str, ordered: bool = False, tol: float = 1e-6):
    """Assert equal columns and equal rows (as multisets unless `ordered`)."""
    con = duck(tables_dir)
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    got_cols = spark_df.columns
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got_rows = rows_of([tuple(r) for r in spark_df.collect()])
    assert len(got_rows) == len(exp_rows), f"row counts differ: {len(got_rows)} vs {len(exp_rows)}"
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        exp_rows = sorted(exp_rows, key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert _close(g, e, tol), f"row differs:\n spark {g}\n duck  {e}"
    return len(got_rows)


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b
