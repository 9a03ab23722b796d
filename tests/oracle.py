"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "logs", "licenses", "usage_export", "failures", "user_requests",
    "subscriptions", "source_errors", "license_configs", "tier_names", "sku_names", "seat_snapshots",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when equal; else a short description of the difference."""
    cols, want = duck_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} duckdb {cols}"
    got = spark_rows(df)
    if got == want:
        return None
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}\n  only spark: {extra}\n  only duckdb: {missing}"
