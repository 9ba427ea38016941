"""Order-free comparison of Spark results with DuckDB statements of them."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["raw_orders", "raw_products", "raw_customers", "pipeline_versions", "landing_files"]


def normalise(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(normalise(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(tables_dir: str, sql: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    columns = columns or names
    idx = [names.index(c) for c in columns]
    return Counter(tuple(normalise(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} actual vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nextra: {extra}"
    )
