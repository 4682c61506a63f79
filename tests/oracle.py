"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits=4):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits=4):
    out = [tuple(_norm_value(v, digits) for v in row) for row in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(root, sql, columns, digits=4):
    cur = duck(root).execute(sql)
    names = [d[0] for d in cur.description]
    recs = cur.fetchall()
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm_value(rec[i], digits) for i in idx) for rec in recs]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, root, sql, digits=4):
    got = spark_rows(df, digits)
    want = duck_rows(root, sql, df.columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, oracle {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: {a} != {b}"
