"""Device-ID expressions: prefixed keys in priority order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import DEVICE_ID_PREFIXES
from adpulse.functions.text import present


def prefixed_id(column: str, prefix: str) -> Column:
    """``prefix + value`` when the column holds an ID, else NULL."""
    return F.when(present(column), F.concat(F.lit(prefix), F.col(column)))


def primary_user_id() -> Column:
    """The first present ID in priority order, with its namespace prefix (NULL if none)."""
    return F.coalesce(*[prefixed_id(c, p) for c, p in DEVICE_ID_PREFIXES])


def all_user_ids() -> Column:
    """Every present prefixed ID, in priority order (empty array if none)."""
    return F.array_compact(F.array(*[prefixed_id(c, p) for c, p in DEVICE_ID_PREFIXES]))


def has_device_id() -> Column:
    """True when at least one ID column holds a value."""
    cond = F.lit(False)
    for c, _ in DEVICE_ID_PREFIXES:
        cond = cond | present(c)
    return cond
