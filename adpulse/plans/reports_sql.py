"""Reference SQL (DuckDB dialect) stating what the funnel reports return.

The tables are visible as views under their own names. These statements
serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

# Per-row condition of each measure under the two rule sets.
_BILLED = "(iseffective = 1 AND isbilling = 1)"
_WON = f"({_BILLED} AND iswin = 1)"
_BID_BRANCH = f"({_BILLED} AND isbid = 1 AND adorderid <> 1)"
EXCLUSIVE_CONDITIONS = {
    "raw_requests": "requestmode = 1 AND processnode IN (1, 2, 3)",
    "valid_requests": "requestmode = 1 AND processnode IN (2, 3)",
    "ad_requests": "requestmode = 1 AND processnode = 3",
    "bids": f"{_BID_BRANCH} OR {_WON}",
    "wins": f"{_WON} AND NOT {_BID_BRANCH}",
    "impressions": "requestmode = 2 AND iseffective = 1",
    "clicks": "requestmode = 3 AND iseffective = 1",
}
INDEPENDENT_CONDITIONS = {
    "raw_requests": "requestmode = 1 AND processnode >= 1",
    "valid_requests": "requestmode = 1 AND processnode >= 2",
    "ad_requests": "requestmode = 1 AND processnode = 3",
    "bids": f"{_BILLED} AND isbid = 1 AND adorderid <> 0",
    "wins": _WON,
    "impressions": "requestmode = 2 AND iseffective = 1",
    "clicks": "requestmode = 3 AND iseffective = 1",
}
MEASURES = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
            "cost", "spend", "impressions", "clicks"]


def measure_sums(conditions: dict[str, str], measures: list[str] = MEASURES) -> str:
    """SELECT-list text summing each measure of ``measures``."""
    parts = []
    for m in measures:
        if m == "cost":
            parts.append(f"coalesce(sum(CASE WHEN {conditions['wins']} THEN winprice / 1000.0 ELSE 0.0 END), 0.0) AS cost")
        elif m == "spend":
            parts.append(f"coalesce(sum(CASE WHEN {conditions['wins']} THEN adpayment / 1000.0 ELSE 0.0 END), 0.0) AS spend")
        else:
            parts.append(f"CAST(coalesce(sum(CASE WHEN {conditions[m]} THEN 1 ELSE 0 END), 0) AS BIGINT) AS {m}")
    return ",\n  ".join(parts)


def measure_flags(conditions: dict[str, str]) -> str:
    """SELECT-list text of each measure for a single row."""
    parts = []
    for m in MEASURES:
        if m == "cost":
            parts.append(f"CASE WHEN {conditions['wins']} THEN winprice / 1000.0 ELSE 0.0 END AS cost")
        elif m == "spend":
            parts.append(f"CASE WHEN {conditions['wins']} THEN adpayment / 1000.0 ELSE 0.0 END AS spend")
        else:
            parts.append(f"CAST(CASE WHEN {conditions[m]} THEN 1 ELSE 0 END AS BIGINT) AS {m}")
    return ",\n  ".join(parts)


EXCLUSIVE_SUMS = measure_sums(EXCLUSIVE_CONDITIONS)
INDEPENDENT_SUMS = measure_sums(INDEPENDENT_CONDITIONS)
DEVICE_NAME = "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
NETWORK_NAME = ("CASE WHEN coalesce(networkmannername, '') = '未知' THEN '其他' "
                "ELSE coalesce(networkmannername, '') END")

KPI_BY_REGION_SQL = f"SELECT provincename, cityname,\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY provincename, cityname"
KPI_BY_REGION_INDEPENDENT_SQL = (
    f"SELECT provincename, cityname,\n  {INDEPENDENT_SUMS}\nFROM ad_log GROUP BY provincename, cityname")
KPI_BY_CARRIER_SQL = f"SELECT ispname,\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY ispname"
KPI_BY_CARRIER_FOLDED_SQL = (
    "SELECT CASE WHEN ispname = '未知' THEN '其他' ELSE ispname END AS ispname,\n  "
    f"{EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY 1")
KPI_BY_NETWORK_SQL = f"SELECT {NETWORK_NAME} AS network,\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY 1"
KPI_BY_DEVICE_SQL = f"SELECT {DEVICE_NAME} AS devicename,\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY 1"
DEVICE_KPI_BY_CODE_SQL = (
    f"SELECT devicetype, {DEVICE_NAME} AS devicename,\n  {INDEPENDENT_SUMS}\nFROM ad_log GROUP BY devicetype")
EVENT_KPI_FLAGS_SQL = f"SELECT sessionid, requestmode,\n  {measure_flags(EXCLUSIVE_CONDITIONS)}\nFROM ad_log"
AREA_KPI_REPORTS_SQL = "\nUNION ALL\n".join([
    f"SELECT 'region' AS report, provincename AS key1, cityname AS key2,\n  {EXCLUSIVE_SUMS}\n"
    "FROM ad_log GROUP BY provincename, cityname",
    f"SELECT 'carrier', ispname, CAST(NULL AS VARCHAR),\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY ispname",
    f"SELECT 'network', {NETWORK_NAME}, CAST(NULL AS VARCHAR),\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY 2",
    f"SELECT 'device', {DEVICE_NAME}, CAST(NULL AS VARCHAR),\n  {EXCLUSIVE_SUMS}\nFROM ad_log GROUP BY 2",
])
REGION_COUNTS_SQL = (
    "SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS ct FROM ad_log GROUP BY provincename, cityname")

# Report-layout app dictionary: tab-separated, at least 5 fields, later line wins.
REPORT_DICTIONARY_CTE = """report_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_tsv)
  WHERE len(f) >= 5 GROUP BY f[5]
)"""
RESOLVED_APP_NAME = """CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname
       WHEN l.appid = '' THEN '未知'
       WHEN d.appid IS NOT NULL THEN d.appname
       ELSE l.appid END"""
NAMED_LOG_CTE = f"""{REPORT_DICTIONARY_CTE},
named AS (
  SELECT l.*, {RESOLVED_APP_NAME} AS resolved_name
  FROM ad_log l LEFT JOIN report_dict d ON l.appid = d.appid
)"""

APP_KPI_REPORT_SQL = (
    f"WITH {NAMED_LOG_CTE}\nSELECT resolved_name AS appname,\n  {EXCLUSIVE_SUMS}\nFROM named GROUP BY 1")
KPI_BY_APP_AND_PROVINCE_SQL = (
    f"WITH {NAMED_LOG_CTE}\nSELECT resolved_name AS appname, provincename,\n  {EXCLUSIVE_SUMS}\n"
    "FROM named GROUP BY 1, 2")
APP_KPI_REPORT_STORED_SQL = f"""WITH named AS (
  SELECT l.*, CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname
                   WHEN l.appid = '' THEN '未知'
                   WHEN coalesce(s.appname, '') <> '' THEN s.appname
                   ELSE l.appid END AS resolved_name
  FROM ad_log l LEFT JOIN app_store s ON l.appid = s.appid
)
SELECT resolved_name AS appname,
  {measure_sums(EXCLUSIVE_CONDITIONS, [m for m in MEASURES if m != 'bids'])}
FROM named GROUP BY 1"""
EVENT_APP_NAMES_SQL = f"WITH {NAMED_LOG_CTE}\nSELECT sessionid, appid, resolved_name FROM named"
UNKNOWN_APP_IDS_SQL = f"""WITH {REPORT_DICTIONARY_CTE}
SELECT appid, CAST(count(*) AS BIGINT) AS events FROM ad_log
WHERE coalesce(appname, '') = '' AND appid <> '' AND appid NOT IN (SELECT appid FROM report_dict)
GROUP BY appid"""
