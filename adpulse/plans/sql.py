"""Reference SQL of the jobs, by job name, for DuckDB over the stored tables."""

from __future__ import annotations

from adpulse.plans import dictionaries_sql as dq
from adpulse.plans import geo_sql as gq
from adpulse.plans import identity_sql as xq
from adpulse.plans import ingest_sql as iq
from adpulse.plans import profiles_sql as pq
from adpulse.plans import quality_sql as qq
from adpulse.plans import renames_sql as nq
from adpulse.plans import reports_sql as rq


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL stating the job's result."""
    return {
        "kpi_by_region": rq.KPI_BY_REGION_SQL,
        "kpi_by_region_independent": rq.KPI_BY_REGION_INDEPENDENT_SQL,
        "kpi_by_carrier": rq.KPI_BY_CARRIER_SQL,
        "kpi_by_carrier_folded": rq.KPI_BY_CARRIER_FOLDED_SQL,
        "kpi_by_network": rq.KPI_BY_NETWORK_SQL,
        "kpi_by_device": rq.KPI_BY_DEVICE_SQL,
        "device_kpi_by_code": rq.DEVICE_KPI_BY_CODE_SQL,
        "event_kpi_flags": rq.EVENT_KPI_FLAGS_SQL,
        "area_kpi_reports": rq.AREA_KPI_REPORTS_SQL,
        "kpi_by_app_and_province": rq.KPI_BY_APP_AND_PROVINCE_SQL,
        "app_kpi_report": rq.APP_KPI_REPORT_SQL,
        "app_kpi_report_stored": rq.APP_KPI_REPORT_STORED_SQL,
        "region_counts_report": rq.REGION_COUNTS_SQL,
        "region_counts_db_append": rq.REGION_COUNTS_SQL,
        "stream_kpi_by_region": rq.KPI_BY_REGION_SQL,
        "event_app_names": rq.EVENT_APP_NAMES_SQL,
        "event_app_names_at_time": nq.EVENT_APP_NAMES_AT_TIME_SQL,
        "unknown_app_ids": rq.UNKNOWN_APP_IDS_SQL,
        "app_dictionary_tsv": dq.APP_DICTIONARY_TSV_SQL,
        "app_dictionary_csv": dq.APP_DICTIONARY_CSV_SQL,
        "app_name_conflicts": dq.APP_NAME_CONFLICTS_SQL,
        "publish_app_names": dq.PUBLISH_APP_NAMES_SQL,
        "ingest_ad_log": iq.INGEST_AD_LOG_SQL,
        "stream_ingest_log": iq.INGEST_AD_LOG_SQL,
        "rejected_log_lines": iq.REJECTED_LOG_LINES_SQL,
        "ingest_field_quality": iq.INGEST_FIELD_QUALITY_SQL,
        "raw_to_region_kpis": iq.RAW_TO_REGION_KPIS_SQL,
        "distinct_coordinates": gq.DISTINCT_COORDINATES_SQL,
        "coordinate_geohashes": gq.COORDINATE_GEOHASHES_SQL,
        "parsed_geocoder_responses": gq.PARSED_GEOCODER_RESPONSES_SQL,
        "coordinates_to_geocode": gq.COORDINATES_TO_GEOCODE_SQL,
        "build_business_dictionary": gq.BUILD_BUSINESS_DICTIONARY_SQL,
        "event_business_lookup": gq.EVENT_BUSINESS_LOOKUP_SQL,
        "kpi_by_business_district": gq.KPI_BY_BUSINESS_DISTRICT_SQL,
        "geohash_cell_activity": gq.GEOHASH_CELL_ACTIVITY_SQL,
        "district_device_reach": gq.DISTRICT_DEVICE_REACH_SQL,
        "keyword_tags": pq.KEYWORD_TAGS_SQL,
        "keyword_tag_counts": pq.KEYWORD_TAG_COUNTS_SQL,
        "event_tags": pq.EVENT_TAGS_SQL,
        "user_tag_profiles": pq.USER_TAG_PROFILES_SQL,
        "profile_text_export": pq.USER_TAG_PROFILES_SQL,
        "stream_user_profiles": pq.USER_TAG_PROFILES_SQL,
        "tag_audience_sizes": pq.TAG_AUDIENCE_SIZES_SQL,
        "top_tags_per_user": pq.TOP_TAGS_PER_USER_SQL,
        "merge_daily_profiles": pq.MERGE_DAILY_PROFILES_SQL,
        "event_primary_ids": xq.EVENT_PRIMARY_IDS_SQL,
        "event_all_ids": xq.EVENT_ALL_IDS_SQL,
        "identity_edges": xq.IDENTITY_EDGES_SQL,
        "id_components": xq.ID_COMPONENTS_SQL,
        "stream_id_components": xq.ID_COMPONENTS_SQL,
        "component_size_distribution": xq.COMPONENT_SIZE_DISTRIBUTION_SQL,
        "event_person_keys": xq.EVENT_PERSON_KEYS_SQL,
        "kpi_by_person": xq.KPI_BY_PERSON_SQL,
        "hub_ids": xq.HUB_IDS_SQL,
        "identity_vertices": xq.IDENTITY_VERTICES_SQL,
        "unified_identity_profiles": xq.UNIFIED_IDENTITY_PROFILES_SQL,
        "person_audience_sizes": xq.PERSON_AUDIENCE_SIZES_SQL,
        "incremental_identity_update": xq.INCREMENTAL_IDENTITY_UPDATE_SQL,
        "duplicate_event_rows": qq.DUPLICATE_EVENT_ROWS_SQL,
        "ad_log_quality_report": qq.AD_LOG_QUALITY_REPORT_SQL,
        "id_namespace_counts": qq.ID_NAMESPACE_COUNTS_SQL,
        "hourly_kpi_stream": qq.HOURLY_KPI_STREAM_SQL,
    }
