"""Reference SQL (DuckDB dialect) for ingest of raw log lines."""

from __future__ import annotations

from adpulse.plans.reports_sql import EXCLUSIVE_SUMS
from adpulse.schema import AD_LOG_LAYOUT

# Integer.parseInt and Double.parseDouble text rules as full-match patterns.
INT_TEXT = r"[+-]?[0-9]+"
DOUBLE_TEXT = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*"


def _int_value(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{INT_TEXT}') THEN TRY_CAST({field} AS INTEGER) END"


def _double_value(field: str) -> str:
    core = f"regexp_replace(regexp_replace({field}, '^[\\x00-\\x20]+', ''), '[fFdD]?[\\x00-\\x20]*$', '')"
    return f"CASE WHEN regexp_full_match({field}, '{DOUBLE_TEXT}') THEN TRY_CAST({core} AS DOUBLE) END"


def _typed(index: int, kind: str) -> str:
    field = f"f[{index + 1}]"
    if kind == "string":
        return field
    if kind == "int":
        return f"coalesce({_int_value(field)}, 0)"
    return f"coalesce({_double_value(field)}, 0.0)"


SPLIT_LINES_CTE = "split_lines AS (SELECT string_split(line, ',') AS f FROM raw_log)"
INGESTED_CTE = (
    f"{SPLIT_LINES_CTE},\ningested AS (\n  SELECT "
    + ",\n    ".join(f"{_typed(i, kind)} AS {name}" for i, (name, kind) in enumerate(AD_LOG_LAYOUT))
    + "\n  FROM split_lines WHERE len(f) >= 85\n)"
)

INGEST_AD_LOG_SQL = f"WITH {INGESTED_CTE}\nSELECT * FROM ingested"

REJECTED_LOG_LINES_SQL = """SELECT file_name, line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS fields
FROM raw_log WHERE len(string_split(line, ',')) < 85"""

INGEST_FIELD_QUALITY_SQL = (
    f"WITH {SPLIT_LINES_CTE},\nkept AS (SELECT f FROM split_lines WHERE len(f) >= 85)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, CAST(count(*) FILTER (WHERE "
        f"{_int_value(f'f[{i + 1}]') if kind == 'int' else _double_value(f'f[{i + 1}]')} IS NULL) AS BIGINT) AS failures FROM kept"
        for i, (name, kind) in enumerate(AD_LOG_LAYOUT) if kind != "string")
)

RAW_TO_REGION_KPIS_SQL = (
    f"WITH {INGESTED_CTE}\nSELECT provincename, cityname,\n  {EXCLUSIVE_SUMS}\n"
    "FROM ingested GROUP BY provincename, cityname")
