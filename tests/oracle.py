"""Compare a job's result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["tenants", "bar_feed", "option_feed", "fundamental_feed", "news_feed", "ohlcv_feed", "signal_feed",
          "file_lines", "run_events", "job_requests", "coordinator_log", "schema_snapshots"]


def norm(v):
    if v is None:
        return "∅"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v + 0.0:.9g}"  # -0.0 and 0.0 are the same value
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    return str(v)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    got = sorted(spark_rows(df))
    want = sorted(duck_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
