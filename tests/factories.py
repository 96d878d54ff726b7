"""Builders of small log tables for tests; every value here is made up for the tests."""

from __future__ import annotations

from adpulse.schema import AD_LOG_LAYOUT, AD_LOG_SCHEMA

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def log_row(**values) -> tuple:
    """A full 85-column log row: '' and 0 everywhere except the given columns."""
    unknown = set(values) - {n for n, _ in AD_LOG_LAYOUT}
    if unknown:
        raise KeyError(unknown)
    return tuple(values.get(name, _DEFAULTS[kind]) for name, kind in AD_LOG_LAYOUT)


def log_frame(spark, rows: list[dict]):
    return spark.createDataFrame([log_row(**r) for r in rows], AD_LOG_SCHEMA)


def raw_line(fields: dict | None = None, count: int = 85) -> str:
    """A comma-joined line of ``count`` fields, field i taken from ``fields`` by name or index."""
    names = [n for n, _ in AD_LOG_LAYOUT]
    values = [""] * count
    for key, value in (fields or {}).items():
        index = names.index(key) if isinstance(key, str) else key
        values[index] = value
    return ",".join(values)
