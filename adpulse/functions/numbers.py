"""Reading numbers from log text the way the exchange's Java collectors did.

Integer fields follow ``Integer.parseInt``: an optional sign and ASCII digits,
nothing else, within the 32-bit range. Double fields follow
``Double.parseDouble``: surrounding control characters and spaces are ignored,
``NaN`` and ``Infinity`` are spelt out, and a trailing ``d``/``f`` type letter
is allowed. A field that does not read becomes 0, as at ingest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer.parseInt: sign and digits only; no spaces, no decimal point.
JAVA_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Double.parseDouble on decimal text, after trimming characters up to U+0020.
JAVA_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_int_or_null(c: Column | str) -> Column:
    """The int a field holds by Java's rule, or NULL if it does not read."""
    c = _text(c)
    return F.when(c.rlike(JAVA_INT_PATTERN), c.try_cast("int"))


def java_double_or_null(c: Column | str) -> Column:
    """The double a field holds by Java's rule, or NULL if it does not read."""
    c = _text(c)
    core = F.regexp_replace(c, r"^[\x00-\x20]+|[fFdD]?[\x00-\x20]*\z", "")
    return F.when(c.rlike(JAVA_DOUBLE_PATTERN), core.try_cast("double"))


def java_int(c: Column | str) -> Column:
    """Integer field with failures read as 0."""
    return F.coalesce(java_int_or_null(c), F.lit(0))


def java_double(c: Column | str) -> Column:
    """Double field with failures read as 0.0."""
    return F.coalesce(java_double_or_null(c), F.lit(0.0))


def coerce_numeric_columns(df, types: dict[str, str]):
    """Clean text columns into numbers by the Java rules: ``types`` maps a column
    to 'int' or 'double'; values that do not read become 0."""
    casts = {name: java_int(name) if kind == "int" else java_double(name) for name, kind in types.items()}
    bad = {k for k in types.values()} - {"int", "double"}
    if bad:
        raise ValueError(f"unknown numeric types {sorted(bad)}")
    return df.withColumns(casts)
