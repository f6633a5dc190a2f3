"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "workbook_archives", "model_replies"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result and the DuckDB statement hold the same rows (as a bag)."""
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, f"row {g} != {w}"
