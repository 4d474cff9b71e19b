"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["metadatalake", "data_provider", "provider_updates", "weather_features"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def normalize(value, digits: int | None = None):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value if digits is None else round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v, 6) for v in row) for row in rows)


def _sort_key(row):
    return tuple("" if v is None else (f"{v:.3f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.toLocalIterator()]


def assert_same(df, sql: str, data_dir: str) -> None:
    columns, expected = duckdb_rows(sql, data_dir)
    assert df.columns == columns, (df.columns, columns)
    got = sorted((tuple(normalize(v) for v in r) for r in spark_rows(df)), key=_sort_key)
    want = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
