"""Reference SQL (DuckDB dialect) for the dictionary jobs."""

from __future__ import annotations

from adpulse.plans.reports_sql import REPORT_DICTIONARY_CTE

APP_DICTIONARY_TSV_SQL = f"WITH {REPORT_DICTIONARY_CTE}\nSELECT appid, appname FROM report_dict"

# Tagging-layout app dictionary: comma-separated, at least 6 fields, later line wins.
TAGGING_DICTIONARY_CTE = """tag_dict AS (
  SELECT f[5] AS appid, arg_max(f[1], line_no) AS appname
  FROM (SELECT line_no, string_split(line, ',') AS f FROM app_dict_csv)
  WHERE len(f) >= 6 GROUP BY f[5]
)"""
APP_DICTIONARY_CSV_SQL = f"WITH {TAGGING_DICTIONARY_CTE}\nSELECT appid, appname FROM tag_dict"

APP_NAME_CONFLICTS_SQL = """SELECT f[5] AS appid, list_sort(list(DISTINCT f[2])) AS names, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_tsv)
WHERE len(f) >= 5
GROUP BY f[5]
HAVING count(DISTINCT f[2]) >= 2"""

PUBLISH_APP_NAMES_SQL = f"""WITH {REPORT_DICTIONARY_CTE}
SELECT appid, appname FROM report_dict
UNION ALL
SELECT appid, appname FROM app_store WHERE appid NOT IN (SELECT appid FROM report_dict)"""
