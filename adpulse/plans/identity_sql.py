"""Reference SQL (DuckDB dialect) for the identity graph.

Components are stated as the full reachability relation of the undirected
edge set (a recursive query with set semantics), labelled by the smallest
reachable ID: correct by definition, and fine for test-sized logs.
"""

from __future__ import annotations

from adpulse.plans.ids_sql import all_ids, primary_id
from adpulse.plans.ingest_sql import INGESTED_CTE
from adpulse.plans.profiles_sql import TAG_ROWS_CTES
from adpulse.plans.reports_sql import EXCLUSIVE_SUMS

EVENT_PRIMARY_IDS_SQL = (
    f"SELECT sessionid, {primary_id()} AS user_key FROM ad_log WHERE {primary_id()} IS NOT NULL")
EVENT_ALL_IDS_SQL = f"SELECT sessionid, ids FROM (SELECT sessionid, {all_ids()} AS ids FROM ad_log) WHERE len(ids) > 0"


def edges_sql(source: str = "ad_log") -> str:
    return (f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM "
            f"(SELECT {all_ids()} AS ids FROM {source}) WHERE len(ids) > 0")


def components_ctes(edges: str) -> str:
    """CTEs ending in ``components(id, person_key)`` over the (src, dst) rows of ``edges``."""
    return f"""und AS (SELECT src AS a, dst AS b FROM ({edges}) UNION SELECT dst, src FROM ({edges})),
reach(id, r) AS (
  SELECT a, a FROM und
  UNION
  SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a
),
components AS (SELECT id, min(r) AS person_key FROM reach GROUP BY id)"""


IDENTITY_EDGES_SQL = edges_sql()
COMPONENTS_CTES = components_ctes(IDENTITY_EDGES_SQL)
ID_COMPONENTS_SQL = f"WITH RECURSIVE {COMPONENTS_CTES}\nSELECT id, person_key FROM components"
COMPONENT_SIZE_DISTRIBUTION_SQL = f"""WITH RECURSIVE {COMPONENTS_CTES}
SELECT size, CAST(count(*) AS BIGINT) AS persons
FROM (SELECT person_key, CAST(count(*) AS BIGINT) AS size FROM components GROUP BY person_key)
GROUP BY size"""
EVENT_PERSON_KEYS_SQL = f"""WITH RECURSIVE {COMPONENTS_CTES}
SELECT l.sessionid, l.user_key, c.person_key
FROM (SELECT sessionid, {primary_id()} AS user_key FROM ad_log) l JOIN components c ON c.id = l.user_key"""
KPI_BY_PERSON_SQL = f"""WITH RECURSIVE {COMPONENTS_CTES}
SELECT c.person_key,
  {EXCLUSIVE_SUMS}
FROM (SELECT *, {primary_id()} AS user_key FROM ad_log) l JOIN components c ON c.id = l.user_key
GROUP BY c.person_key"""
HUB_IDS_SQL = f"""WITH rows_ids AS (SELECT {all_ids()} AS ids FROM ad_log),
partners AS (
  SELECT a AS id, count(DISTINCT b) AS partners
  FROM (SELECT a, unnest(ids) AS b FROM (SELECT unnest(ids) AS a, ids FROM rows_ids))
  WHERE a <> b GROUP BY a
),
carried AS (SELECT id, count(*) AS rows FROM (SELECT unnest(ids) AS id FROM rows_ids) GROUP BY id)
SELECT p.id, CAST(p.partners AS BIGINT) AS partners, CAST(c.rows AS BIGINT) AS rows
FROM partners p JOIN carried c ON c.id = p.id WHERE p.partners >= 100"""
IDENTITY_VERTICES_CTES = f"""{TAG_ROWS_CTES},
vertex_rows AS (
  SELECT user_key AS id, tag, weight FROM tag_rows
  UNION ALL
  SELECT user_key, unnest({all_ids()}), 0 FROM id_rows
),
vertices AS (SELECT id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM vertex_rows GROUP BY id, tag)"""
IDENTITY_VERTICES_SQL = f"WITH RECURSIVE {IDENTITY_VERTICES_CTES}\nSELECT id, tag, weight FROM vertices"
UNIFIED_PROFILES_CTES = f"""{IDENTITY_VERTICES_CTES},
{COMPONENTS_CTES},
unified AS (
  SELECT c.person_key, v.tag, CAST(sum(v.weight) AS BIGINT) AS weight
  FROM vertices v JOIN components c ON c.id = v.id GROUP BY c.person_key, v.tag
)"""
UNIFIED_IDENTITY_PROFILES_SQL = f"WITH RECURSIVE {UNIFIED_PROFILES_CTES}\nSELECT person_key, tag, weight FROM unified"
PERSON_AUDIENCE_SIZES_SQL = f"""WITH RECURSIVE {UNIFIED_PROFILES_CTES}
SELECT tag, CAST(count(DISTINCT person_key) AS BIGINT) AS persons, CAST(sum(weight) AS BIGINT) AS weight
FROM unified WHERE weight > 0 GROUP BY tag"""
INCREMENTAL_IDENTITY_UPDATE_SQL = f"""WITH RECURSIVE {INGESTED_CTE},
{components_ctes(f"{edges_sql()} UNION ALL {edges_sql('ingested')}")}
SELECT id, person_key FROM components"""
