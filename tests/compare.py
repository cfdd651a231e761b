"""Compare a Spark DataFrame with a DuckDB query over the same feed tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEED_TABLES = [
    "catalog_feed",
    "price_snapshots",
    "search_responses",
    "price_responses",
    "provider_responses",
    "ingest_runs",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, sql_rows, columns, ordered=False, rel=1e-9):
    left = [tuple(_norm(x) for x in r) for r in spark_rows]
    right = [tuple(_norm(x) for x in r) for r in sql_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row {i} differs ({columns}):\n spark {a}\n sql   {b}"
