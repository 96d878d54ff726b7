"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb

from tests.conftest import TABLES


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> list:
    return sorted(normalise(tuple(r)) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted(normalise(tuple(r)) for r in con.execute(sql).fetchall())


def write_tables(spark, folder: str, tables: dict) -> None:
    """Write small DataFrames as ``<folder>/<name>.parquet`` tables."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
