"""Shared test helpers: DuckDB over the Parquet tables and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["admissions", "patient_feed", "accounts", "transactions", "requests",
          "metric_samples", "scoring_calls", "cluster_configs", "instance_prices"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return norm(tuple(v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{tables_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same(x, y):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same(a, b) for a, b in zip(x, y))
    num = (int, float)
    if isinstance(x, num) and isinstance(y, num) and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _key(r):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)


def assert_same_rows(a, b):
    a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not same(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
