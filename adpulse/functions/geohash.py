"""Geohash cells as a pure column expression.

Each axis is quantised to 30 bits, the longitude bit leading each pair, and
the 60-bit code is written in base 32. This equals the textbook bisection
(bit 1 when the value is >= the interval midpoint): all midpoints lie on a
binary grid, so the only rounding slip, a quotient landing one step too high,
is detected and corrected exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Digits as Spark's conv() prints base 32.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_AXIS_BITS = 30
_CELLS = 1 << _AXIS_BITS


def _cell_index(v: Column, lo: float, hi: float) -> Column:
    """30-bit cell index of ``v`` on [lo, hi], equal to 30 bisection steps."""
    span = hi - lo
    q = F.least(F.floor((v - lo) / span * _CELLS), F.lit(_CELLS - 1)).cast("bigint")
    # Undo a quotient rounded up past the cell edge.
    return q - (q * (span / _CELLS) + lo > v).cast("bigint")


def _spread(x: Column) -> Column:
    """Bit k of ``x`` moved to bit 2k: its binary digits read as a base-4 number."""
    return F.conv(F.bin(x), 4, 10).cast("bigint")


def geohash(lat: Column, lon: Column, precision: int = 12) -> Column:
    """Geohash of double columns (lat, lon) in ``precision`` characters (1..12).

    NULL outside [-90, 90] x [-180, 180]. Every intermediate value is used
    once, so the expression stays small even when the optimizer inlines the
    inputs into pushed-down predicates.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    code = F.shiftleft(_spread(_cell_index(lon, -180.0, 180.0)), 1) + _spread(_cell_index(lat, -90.0, 90.0))
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), 12, "0")
    cell = F.translate(digits, _CONV_DIGITS, GEOHASH_ALPHABET)
    if precision < 12:
        cell = F.substring(cell, 1, precision)
    valid = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(valid, cell)


def cell_centre(cell: Column) -> tuple[Column, Column]:
    """(latitude, longitude) of the centre of a 12-character geohash cell."""
    pairs = F.conv(F.translate(cell, GEOHASH_ALPHABET, _CONV_DIGITS), 32, 4)

    def centre(bits: str, lo: float, hi: float) -> Column:
        index = F.conv(F.translate(pairs, "0123", bits), 2, 10).cast("double")
        return (index + 0.5) * ((hi - lo) / _CELLS) + lo

    # A pair of bits has the longitude's first.
    return centre("0101", -90.0, 90.0), centre("0011", -180.0, 180.0)


def add_geohash(df: DataFrame, lat: Column, lon: Column, out: str = "geohash",
                precision: int = 12) -> DataFrame:
    """Add column ``out`` holding the geohash of double expressions (lat, lon).

    The coordinates are projected once into their own columns first, so text
    parsing behind them runs once per row.
    """
    la, lo = f"_{out}_lat", f"_{out}_lon"
    df = df.withColumns({la: lat, lo: lon})
    return df.withColumn(out, geohash(F.col(la), F.col(lo), precision)).drop(la, lo)
