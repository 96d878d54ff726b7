"""Reference SQL (DuckDB dialect) pieces for device IDs."""

from __future__ import annotations

from adpulse.schema import DEVICE_ID_PREFIXES


def _prefixed(column: str, prefix: str, alias: str = "") -> str:
    c = f"{alias}{column}"
    return f"CASE WHEN coalesce({c}, '') <> '' THEN '{prefix}' || {c} END"


def all_ids(alias: str = "") -> str:
    """List of every present prefixed ID of a row, in priority order."""
    return "list_filter([" + ", ".join(_prefixed(c, p, alias) for c, p in DEVICE_ID_PREFIXES) + "], lambda x: x IS NOT NULL)"


def primary_id(alias: str = "") -> str:
    """The first present prefixed ID of a row, or NULL."""
    return "coalesce(" + ", ".join(_prefixed(c, p, alias) for c, p in DEVICE_ID_PREFIXES) + ")"
