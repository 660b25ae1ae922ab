"""Comparing a Spark result with the DuckDB reference SQL of the same job."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    out = []
    for v in row:
        if isinstance(v, dt.datetime) and v == dt.datetime(v.year, v.month, v.day):
            v = v.date()
        out.append((v is None, "num" if isinstance(v, (int, float)) else type(v).__name__, v if v is not None else 0))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(
    result: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    columns: list[str] | None = None,
    rel: float = 1e-9,
    abs_: float = 1e-9,
) -> None:
    """The two results hold the same multiset of rows, floats within tolerance."""
    got = result.toPandas() if isinstance(result, DataFrame) else result
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: got {len(a)}, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
