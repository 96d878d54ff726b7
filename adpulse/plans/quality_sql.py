"""Reference SQL (DuckDB dialect) for log validation and the hourly report."""

from __future__ import annotations

from adpulse.plans.geo_sql import DICTIONARY_BOX
from adpulse.plans.ids_sql import primary_id
from adpulse.plans.reports_sql import EXCLUSIVE_SUMS
from adpulse.schema import AD_LOG_COLUMNS, DEVICE_ID_PREFIXES

VALID_REQUEST_TIME = (
    "(regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND TRY_STRPTIME(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

DUPLICATE_EVENT_ROWS_SQL = """SELECT sessionid, requestmode, requestdate, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, count(*) AS copies FROM ad_log GROUP BY ALL) WHERE copies > 1"""

_ANY_NULL = " OR ".join(f'"{c}" IS NULL' for c in AD_LOG_COLUMNS)
AD_LOG_QUALITY_REPORT_SQL = f"""SELECT * FROM (VALUES
  ('no_device_id', (SELECT CAST(count(*) AS BIGINT) FROM ad_log WHERE {primary_id()} IS NULL)),
  ('empty_appid', (SELECT CAST(count(*) AS BIGINT) FROM ad_log WHERE coalesce(appid, '') = '')),
  ('bad_requestdate', (SELECT CAST(count(*) AS BIGINT) FROM ad_log WHERE NOT coalesce({VALID_REQUEST_TIME}, false))),
  ('outside_box', (SELECT CAST(count(*) AS BIGINT) FROM ad_log WHERE NOT coalesce({DICTIONARY_BOX}, false))),
  ('null_value', (SELECT CAST(count(*) AS BIGINT) FROM ad_log WHERE {_ANY_NULL})),
  ('extra_copy', (SELECT CAST((SELECT count(*) FROM ad_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_log)) AS BIGINT)))
) AS t("check", "rows")"""

ID_NAMESPACE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{prefix}' AS prefix, CAST(count(*) FILTER (WHERE coalesce({c}, '') <> '') AS BIGINT) AS events, "
    f"CAST(count(DISTINCT CASE WHEN coalesce({c}, '') <> '' THEN {c} END) AS BIGINT) AS distinct_ids FROM ad_log"
    for c, prefix in DEVICE_ID_PREFIXES)

HOURLY_KPI_STREAM_SQL = f"""SELECT date_trunc('hour', strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS window_start,
  {EXCLUSIVE_SUMS}
FROM ad_log WHERE coalesce({VALID_REQUEST_TIME}, false)
GROUP BY 1"""
