"""Reference SQL (DuckDB dialect) for app names at the time of the event."""

from __future__ import annotations

from adpulse.plans.quality_sql import VALID_REQUEST_TIME
from adpulse.plans.reports_sql import REPORT_DICTIONARY_CTE

EVENT_APP_NAMES_AT_TIME_SQL = f"""WITH {REPORT_DICTIONARY_CTE},
timed AS (
  SELECT sessionid, appid, requestdate, nullif(appname, '') AS own,
         CASE WHEN {VALID_REQUEST_TIME} THEN TRY_STRPTIME(requestdate, '%Y-%m-%d %H:%M:%S') END AS seen
  FROM ad_log
),
given AS (SELECT appid, seen, max(own) AS name FROM timed WHERE seen IS NOT NULL AND own IS NOT NULL GROUP BY ALL)
SELECT t.sessionid, t.appid, t.requestdate,
       CASE WHEN own IS NOT NULL THEN own WHEN t.appid = '' THEN '未知' ELSE coalesce(g.name, d.appname, t.appid) END AS resolved_name
FROM timed t ASOF LEFT JOIN given g ON t.appid = g.appid AND t.seen >= g.seen
LEFT JOIN report_dict d ON d.appid = t.appid"""
