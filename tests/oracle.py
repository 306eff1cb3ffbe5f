"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from marketlens.model import ALL_TABLES


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each marketplace table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*ALL_TABLES, "deliveries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.000001")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_cell(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str, *, ordered: bool = False) -> int:
    """Assert that ``df`` and ``sql`` return the same column names and the same multiset (or sequence) of rows."""
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    return len(got)
