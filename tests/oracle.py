"""Compare a Spark result with a DuckDB statement over the same source tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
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
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)
    return sorted(rows, key=key)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """Both results hold the same rows (as multisets), floats within ``rel``."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        for c, a, b in zip(cols, x, y):
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"
    return len(g)
