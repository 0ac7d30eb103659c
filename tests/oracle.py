"""Compare a Spark result with DuckDB running the query's SQL statement on the same files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """A comparable form of one value: floats to 9 significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return "nan"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    return value


def _row_values(row) -> tuple:
    if hasattr(row, "asDict"):
        return tuple(normalize(v) for v in row)
    return tuple(normalize(v) for v in row)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_views(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [_row_values(r) for r in rel.fetchall()]


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, same column names."""
    cols, expected = sql_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [_row_values(r) for r in df.collect()]
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
