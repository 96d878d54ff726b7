"""Per-event contributions to the nine ad-funnel measures.

Two rule sets exist. ``exclusive`` is how the exchange's reports have always
counted: a billed bid row that is not a house order (adorderid 1) counts as a
bid and never as a win, so its money is not booked. ``independent`` counts
bids and wins separately, which is what real accounting needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import KPI_COLUMNS

RULES = ("exclusive", "independent")
MONEY_COLUMNS = ("cost", "spend")


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def kpi_flag_columns(rules: str = "exclusive") -> dict[str, Column]:
    """The nine per-row measures as named columns (counts 0/1, money in yuan)."""
    if rules not in RULES:
        raise ValueError(f"unknown rules {rules!r}; expected one of {RULES}")
    mode, node = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    billed = effective & (F.col("isbilling") == 1)
    won = billed & (F.col("iswin") == 1)
    if rules == "exclusive":
        bid_branch = billed & (F.col("isbid") == 1) & (F.col("adorderid") != 1)
        raw = (mode == 1) & node.isin(1, 2, 3)
        valid = (mode == 1) & node.isin(2, 3)
        bids = bid_branch | won
        wins = won & ~bid_branch
    else:
        raw = (mode == 1) & (node >= 1)
        valid = (mode == 1) & (node >= 2)
        bids = billed & (F.col("isbid") == 1) & (F.col("adorderid") != 0)
        wins = won
    wins = F.coalesce(wins, F.lit(False))
    return {
        "raw_requests": _flag(raw),
        "valid_requests": _flag(valid),
        "ad_requests": _flag((mode == 1) & (node == 3)),
        "bids": _flag(bids),
        "wins": _flag(wins),
        "cost": F.when(wins, F.col("winprice") / 1000.0).otherwise(F.lit(0.0)),
        "spend": F.when(wins, F.col("adpayment") / 1000.0).otherwise(F.lit(0.0)),
        "impressions": _flag((mode == 2) & effective),
        "clicks": _flag((mode == 3) & effective),
    }


def kpi_sum_columns(measures: list[str] | None = None) -> list[Column]:
    """Aggregates over rows that already carry the flag columns."""
    measures = measures or KPI_COLUMNS
    out = []
    for m in measures:
        if m in MONEY_COLUMNS:
            out.append(F.coalesce(F.sum(m), F.lit(0.0)).alias(m))
        else:
            out.append(F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m))
    return out
