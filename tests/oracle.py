"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm(v))
        out.append(tuple(vals))
    return cols, out


def assert_same(df, source_dir: str, sql: str, json_cols=()):
    cols, got = rows_of(df, json_cols)
    dcols, want = duck(source_dir, sql)
    assert list(cols) == list(dcols), (cols, dcols)
    fixed = []
    for r in want:
        vals = []
        for c, v in zip(dcols, r):
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm(v))
        fixed.append(tuple(vals))
    key = lambda t: tuple((x is None, str(x)) for x in t)
    got_s, want_s = sorted(got, key=key), sorted(fixed, key=key)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        lost = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(f"{len(got_s)} vs {len(want_s)} rows; spark only {extra}; sql only {lost}")
