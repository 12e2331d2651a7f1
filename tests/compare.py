"""Compare a Spark result with a DuckDB result of the equivalent SQL."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("message_log", "account_allowlist", "report_specs")


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, tables_dir: str):
    names, expected = duck(sql, tables_dir)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    a, b = as_bag(got), as_bag(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
