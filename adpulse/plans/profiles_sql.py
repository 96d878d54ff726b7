"""Reference SQL (DuckDB dialect) for tags and device profiles."""

from __future__ import annotations

from adpulse.plans.dictionaries_sql import TAGGING_DICTIONARY_CTE
from adpulse.plans.geo_sql import TAGGING_BOX, business_ctes
from adpulse.plans.ids_sql import primary_id
from adpulse.plans.ingest_sql import INGESTED_CTE

UTF16_LENGTH = "(length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"
STOPWORD_FILTER = "w NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)"


def keyword_rows(source: str, cols: str) -> str:
    """Kept keyword occurrences (cols..., w) of relation ``source``."""
    return f"""SELECT {cols}, w FROM (
    SELECT {cols}, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM {source}
  ) WHERE {UTF16_LENGTH} BETWEEN 4 AND 7 AND {STOPWORD_FILTER}"""


KEYWORD_TAGS_SQL = f"SELECT sessionid, 'k' || w AS tag FROM ({keyword_rows('ad_log', 'sessionid')})"
KEYWORD_TAG_COUNTS_SQL = (
    f"SELECT 'k' || w AS tag, CAST(count(*) AS BIGINT) AS occurrences FROM ({keyword_rows('ad_log', 'sessionid')}) "
    "GROUP BY 1")

BASE_TAGS = """list_filter([
    CASE WHEN l.adspacetype > 10 THEN 'LC' || l.adspacetype WHEN l.adspacetype >= 0 THEN 'LC0' || l.adspacetype END,
    CASE WHEN coalesce(l.adspacetypename, '') <> '' THEN 'LN' || l.adspacetypename END,
    CASE WHEN coalesce(l.appname, '') <> '' THEN 'APP' || l.appname
         WHEN coalesce(l.appid, '') = '' THEN NULL
         WHEN d.appid IS NOT NULL THEN 'APP' || d.appname
         ELSE 'APP' || l.appid END,
    CASE WHEN l.adplatformproviderid > 0 THEN 'CN' || l.adplatformproviderid END,
    CASE l.client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END,
    CASE upper(coalesce(l.networkmannername, '')) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
         WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END,
    CASE coalesce(l.ispname, '') WHEN '移动' THEN 'D00030001' WHEN '电信' THEN 'D00030002'
         WHEN '联通' THEN 'D00030003' ELSE 'D00030004' END,
    CASE WHEN coalesce(l.provincename, '') <> '' THEN 'ZP' || l.provincename END,
    CASE WHEN coalesce(l.cityname, '') <> '' THEN 'ZC' || l.cityname END
  ], lambda x: x IS NOT NULL)"""


def tag_rows_ctes(source: str = "ad_log", prefix: str = "", extra_pairs: bool = False) -> str:
    """CTEs ending in ``{prefix}tag_rows(rid, sessionid, user_key, tag, weight)``:
    every tag of every identified row of relation ``source``."""
    p = prefix
    pairs = f"SELECT lat, long FROM {p}id_rows WHERE {TAGGING_BOX}" if extra_pairs else ""
    return f"""{p}id_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS rid, {primary_id()} AS user_key FROM {source})
  WHERE user_key IS NOT NULL
),
{business_ctes(f"{p}id_rows", p, pairs)},
{TAGGING_DICTIONARY_CTE.replace("tag_dict AS", f"{p}tag_dict AS")},
{p}tag_rows AS (
  SELECT l.rid, l.sessionid, l.user_key, unnest({BASE_TAGS}) AS tag, 2 AS weight
  FROM {p}id_rows l LEFT JOIN {p}tag_dict d ON l.appid = d.appid
  UNION ALL
  SELECT rid, sessionid, user_key, 'k' || w, 1 FROM ({keyword_rows(f"{p}id_rows", "rid, sessionid, user_key")})
  UNION ALL
  SELECT rid, sessionid, user_key,
    unnest(list_filter(['GC' || geohash, CASE WHEN business <> '' THEN 'BN' || business END], lambda x: x IS NOT NULL)), 1
  FROM {p}located
)"""


TAG_ROWS_CTES = tag_rows_ctes()
PROFILES = "SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight FROM tag_rows GROUP BY user_key, tag"

EVENT_TAGS_SQL = (
    f"WITH RECURSIVE {TAG_ROWS_CTES}\nSELECT sessionid, user_key, tag, CAST(sum(weight) AS BIGINT) AS weight\n"
    "FROM tag_rows GROUP BY rid, sessionid, user_key, tag")
USER_TAG_PROFILES_SQL = f"WITH RECURSIVE {TAG_ROWS_CTES}\n{PROFILES}"
TAG_AUDIENCE_SIZES_SQL = f"""WITH RECURSIVE {TAG_ROWS_CTES}, profiles AS ({PROFILES})
SELECT tag, CAST(count(DISTINCT user_key) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS weight
FROM profiles GROUP BY tag"""
TOP_TAGS_PER_USER_SQL = f"""WITH RECURSIVE {TAG_ROWS_CTES}, profiles AS ({PROFILES})
SELECT user_key, rank, tag, weight FROM (
  SELECT user_key, CAST(row_number() OVER (PARTITION BY user_key ORDER BY weight DESC, tag ASC) AS INTEGER) AS rank,
         tag, weight
  FROM profiles
) WHERE rank <= 5"""
MERGE_DAILY_PROFILES_SQL = f"""WITH RECURSIVE {TAG_ROWS_CTES},
{INGESTED_CTE},
{tag_rows_ctes("ingested", "new_", extra_pairs=True)}
SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
  SELECT user_key, tag, weight FROM tag_rows
  UNION ALL
  SELECT user_key, tag, weight FROM new_tag_rows
) GROUP BY user_key, tag"""
