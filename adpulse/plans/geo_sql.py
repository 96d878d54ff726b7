"""Reference SQL (DuckDB dialect) for the geo jobs.

Geohashes are computed here by literal bisection in a recursive query, an
independent statement of the cell each coordinate falls in.
"""

from __future__ import annotations

from adpulse.plans.ids_sql import primary_id
from adpulse.plans.reports_sql import EXCLUSIVE_SUMS

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
DICTIONARY_BOX = ("TRY_CAST(lat AS DOUBLE) > 15 AND TRY_CAST(lat AS DOUBLE) <= 55 "
                  "AND TRY_CAST(long AS DOUBLE) > 65 AND TRY_CAST(long AS DOUBLE) < 135")
TAGGING_BOX = ("TRY_CAST(lat AS DOUBLE) > 15 AND TRY_CAST(lat AS DOUBLE) <= 55 "
               "AND TRY_CAST(long AS DOUBLE) > 65 AND TRY_CAST(long AS DOUBLE) <= 135")


def geohash_ctes(pairs_sql: str) -> str:
    """CTEs ending in ``cells(lat, long, geohash)`` for the (lat, long) text pairs of ``pairs_sql``."""
    return f"""gh_pairs AS (
  SELECT DISTINCT lat, long, TRY_CAST(lat AS DOUBLE) AS la, TRY_CAST(long AS DOUBLE) AS lo
  FROM ({pairs_sql})
  WHERE TRY_CAST(lat AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(long AS DOUBLE) BETWEEN -180 AND 180
),
bisect(lat, long, la, lo, i, lat_lo, lat_hi, lon_lo, lon_hi, bits) AS (
  SELECT lat, long, la, lo, 0, -90.0::DOUBLE, 90.0::DOUBLE, -180.0::DOUBLE, 180.0::DOUBLE, ''
  FROM gh_pairs
  UNION ALL
  SELECT lat, long, la, lo, i + 1,
    CASE WHEN i % 2 = 1 AND la >= (lat_lo + lat_hi) / 2 THEN (lat_lo + lat_hi) / 2 ELSE lat_lo END,
    CASE WHEN i % 2 = 1 AND la < (lat_lo + lat_hi) / 2 THEN (lat_lo + lat_hi) / 2 ELSE lat_hi END,
    CASE WHEN i % 2 = 0 AND lo >= (lon_lo + lon_hi) / 2 THEN (lon_lo + lon_hi) / 2 ELSE lon_lo END,
    CASE WHEN i % 2 = 0 AND lo < (lon_lo + lon_hi) / 2 THEN (lon_lo + lon_hi) / 2 ELSE lon_hi END,
    bits || CASE WHEN (i % 2 = 0 AND lo >= (lon_lo + lon_hi) / 2)
                   OR (i % 2 = 1 AND la >= (lat_lo + lat_hi) / 2) THEN '1' ELSE '0' END
  FROM bisect WHERE i < 60
),
cells AS (
  SELECT lat, long, array_to_string(list_transform(range(12), lambda k:
    substr('{GEOHASH_ALPHABET}', CAST(1 + list_sum(list_transform(range(5), lambda j:
      CAST(substr(bits, 5 * k + j + 1, 1) AS INTEGER) * CAST(pow(2, 4 - j) AS INTEGER))) AS BIGINT), 1)), '') AS geohash
  FROM bisect WHERE i = 60
)"""


PARSED_REPLIES_CTE = """parsed AS (
  SELECT lat, long,
    CASE WHEN json_valid(body) AND json_extract_string(body, '$.status') = '0' THEN
      CASE WHEN coalesce(json_extract_string(body, '$.result.business'), '') <> ''
           THEN json_extract_string(body, '$.result.business')
           ELSE coalesce(array_to_string(list_transform(
                  coalesce(json_extract_string(body, '$.result.pois[*].tag'), []), lambda t: coalesce(t, '')), ''), '')
      END
    ELSE '' END AS business
  FROM geocoder_responses
)"""

DISTINCT_COORDINATES_SQL = f"SELECT DISTINCT lat, long FROM ad_log WHERE {DICTIONARY_BOX}"
COORDINATE_GEOHASHES_SQL = f"WITH RECURSIVE {geohash_ctes('SELECT lat, long FROM ad_log')}\nSELECT lat, long, geohash FROM cells"
PARSED_GEOCODER_RESPONSES_SQL = f"WITH {PARSED_REPLIES_CTE}\nSELECT lat, long, business FROM parsed"
COORDINATES_TO_GEOCODE_SQL = f"""SELECT lat, long FROM ({DISTINCT_COORDINATES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM geocoder_responses r WHERE r.lat = c.lat AND r.long = c.long)"""

def business_ctes(rows: str = "ad_log", prefix: str = "", extra_pairs: str = "") -> str:
    """CTEs for the geohash -> district dictionary built from ad_log, ending in
    ``{prefix}located``: the rows of relation ``rows`` inside the tagging box with
    their geohash and district. ``extra_pairs`` adds coordinate pairs to geohash."""
    p = prefix
    pairs = f"SELECT lat, long FROM ad_log WHERE {TAGGING_BOX}"
    if extra_pairs:
        pairs += f" UNION ALL {extra_pairs}"
    ctes = geohash_ctes(pairs)
    for name in ("gh_pairs", "bisect", "cells"):
        ctes = ctes.replace(name, p + name)
    box = TAGGING_BOX.replace("lat", "l.lat").replace("long", "l.long")
    return f"""{ctes},
{PARSED_REPLIES_CTE.replace("parsed AS", f"{p}parsed AS")},
{p}coords AS ({DISTINCT_COORDINATES_SQL}),
{p}coord_business AS (
  SELECT c.lat, c.long, coalesce(r.business, '') AS business
  FROM {p}coords c LEFT JOIN {p}parsed r ON r.lat = c.lat AND r.long = c.long
),
{p}districts AS (
  SELECT g.geohash, max(b.business) AS business
  FROM {p}coord_business b JOIN {p}cells g ON g.lat = b.lat AND g.long = b.long
  GROUP BY g.geohash
),
{p}located AS (
  SELECT l.*, g.geohash, coalesce(d.business, '') AS business
  FROM {rows} l JOIN {p}cells g ON g.lat = l.lat AND g.long = l.long
  LEFT JOIN {p}districts d ON d.geohash = g.geohash
  WHERE {box}
)"""


BUSINESS_DICTIONARY_CTES = business_ctes()

BUILD_BUSINESS_DICTIONARY_SQL = f"WITH RECURSIVE {BUSINESS_DICTIONARY_CTES}\nSELECT geohash, business FROM districts"
EVENT_BUSINESS_LOOKUP_SQL = (
    f"WITH RECURSIVE {BUSINESS_DICTIONARY_CTES}\nSELECT sessionid, lat, long, geohash, business FROM located")
KPI_BY_BUSINESS_DISTRICT_SQL = (
    f"WITH RECURSIVE {BUSINESS_DICTIONARY_CTES}\nSELECT business,\n  {EXCLUSIVE_SUMS}\n"
    "FROM located WHERE business <> '' GROUP BY business")

GEOHASH_CELL_ACTIVITY_SQL = f"""WITH RECURSIVE {geohash_ctes(f'SELECT lat, long FROM ad_log WHERE {DICTIONARY_BOX}')}
SELECT substr(g.geohash, 1, 6) AS cell, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT {primary_id('l.')}) AS BIGINT) AS devices
FROM ad_log l JOIN cells g ON g.lat = l.lat AND g.long = l.long
GROUP BY 1"""

DISTRICT_DEVICE_REACH_SQL = f"""WITH RECURSIVE {BUSINESS_DICTIONARY_CTES}
SELECT business, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT {primary_id()}) AS BIGINT) AS devices
FROM located WHERE business <> '' GROUP BY business"""
