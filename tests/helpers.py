"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ("questions", "answers", "responses", "users", "landed_files", "loaded_inputs", "finished_days")


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(records) -> list[tuple]:
    """Rows (Spark Rows or tuples) as a sorted list of normalised tuples."""
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
