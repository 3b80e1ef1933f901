"""Helpers comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from conftest import TABLES


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Spark rows equal the reference rows as multisets, floats within tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = duck(folder).sql(sql)
    ref_cols = rel_.columns
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            elif isinstance(b, float) and isinstance(a, int):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)
