"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "order_headers", "order_lines", "inspection_rows", "weather_landing", "city_lookup",
    "student_inserts", "roster_fetches", "call_records", "order_header_changes", "order_line_changes",
    "orders", "lineitem", "customer", "nation", "region",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple(
        (x is None, str(type(x)), str(round(x, 5)) if isinstance(x, float) else str(x)) for x in row
    )


def _same(g, e, tol: float) -> bool:
    if isinstance(g, float) and isinstance(e, (float, int)) or isinstance(e, float) and isinstance(g, (float, int)):
        return math.isclose(float(g), float(e), rel_tol=tol, abs_tol=tol)
    if isinstance(g, tuple) and isinstance(e, tuple):
        return len(g) == len(e) and all(_same(a, b, tol) for a, b in zip(g, e))
    return g == e


def rows_of(df: DataFrame, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(v, digits) for v in r) for r in cur.fetchall()), key=_key)


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = sql_rows(tables_dir, sql, digits)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    tol = 10.0 ** -digits
    for g, e in zip(got, expected):
        assert _same(g, e, tol), (g, e)
