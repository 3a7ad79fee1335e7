"""Shared test helpers: DuckDB reference runs and order-free row comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str):
    """Run DuckDB SQL with every table of ``root`` registered as a view; rows as tuples."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, digits=6, tol=1e-6):
    """Same multiset of rows; floats compared with a tolerance after sorting on rounded values."""
    raw_got = [tuple(_norm(v, 12) for v in r) for r in spark_df.collect()]
    raw_want = [tuple(_norm(v, 12) for v in r) for r in duck_rows]
    assert len(raw_got) == len(raw_want), f"row count {len(raw_got)} != {len(raw_want)}"
    got = sorted(raw_got, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    want = sorted(raw_want, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"{g} != {w}"
