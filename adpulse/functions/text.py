"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c: Column | str) -> Column:
    """Missing text reads as the empty string, as the ingested log stores it."""
    return F.coalesce(col_of(c), F.lit(""))


def present(c: Column | str) -> Column:
    """True when a text field holds a value ('' and NULL are absent; spaces are content)."""
    c = col_of(c)
    return c.isNotNull() & (c != "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col_of(c), "UTF-16BE")) / 2).cast("int")
