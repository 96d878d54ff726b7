"""Identity-graph jobs: edges, components, unified profiles and their reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import all_user_ids, primary_user_id
from adpulse.operators import identity as ops
from adpulse.operators.clicks import effective
from adpulse.operators.communities import split_oversized
from adpulse.operators.components import connected_components
from adpulse.operators.kpi import kpi_report_via
from adpulse.operators.profiles import tag_audience_sizes as audience_sizes
from adpulse.operators.withdrawal import persons_without, without_ids
from adpulse.plans.common import ad_log, job_store, materialise, publish_new, tables_key, tag_side_inputs
from adpulse.plans.ingest import ingest_ad_log
from adpulse.plans.profiles import build_user_profiles
from adpulse.session import new_output_path, output_root, table_path
from adpulse.sources.sinks import write_parquet, write_profile_text


def event_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefixed device ID of each identified event, in priority order."""
    rows = ad_log(spark, data_dir).select("sessionid", all_user_ids().alias("ids"))
    return rows.where(F.size("ids") > 0)


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (primary ID, ID) edges."""
    return ops.identity_edges(ad_log(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed tags per primary ID plus zero-weight ID tags."""
    return ops.identity_vertices(ad_log(spark, data_dir), *tag_side_inputs(spark, data_dir))


def person_labels(log: DataFrame) -> DataFrame:
    """Person of every device ID of the log, in a table written for lookups."""
    return connected_components(ops.identity_edges(log))


def id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person label (smallest ID of the component) of every device ID."""
    return person_labels(ad_log(spark, data_dir))


def build_unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    log = ad_log(spark, data_dir)
    vertices = ops.identity_vertices(log, *tag_side_inputs(spark, data_dir))
    components = person_labels(log)
    return ops.unified_profiles(vertices, components)


def unified_identity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per person, also written as one text line per person."""
    profiles = materialise(spark, build_unified_profiles(spark, data_dir), "unified_profiles")
    write_profile_text(profiles, f"{output_root(spark)}/unified_profiles_text", "person_key")
    return profiles


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of persons per component size."""
    return ops.component_size_distribution(id_components(spark, data_dir))


def hub_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs co-occurring with at least 100 distinct other IDs."""
    return ops.hub_ids(ad_log(spark, data_dir), 100)


def event_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person of every identified event."""
    log = ad_log(spark, data_dir)
    return ops.event_person_keys(log, person_labels(log))


def kpi_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine funnel measures per person across all of the person's IDs."""
    log = ad_log(spark, data_dir)
    components = person_labels(log)
    keyed = log.withColumn("user_key", primary_user_id()).where(F.col("user_key").isNotNull())
    labels = components.select(F.col("id").alias("user_key"), "person_key")
    return kpi_report_via(keyed, ["user_key"], labels, ["user_key"], ["person_key"])


def person_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and total weight per tag (weight-0 ID rows left out)."""
    profiles = build_unified_profiles(spark, data_dir).where(F.col("weight") > 0)
    return audience_sizes(profiles, key="person_key", out="persons")


def incremental_identity_update(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The person assignments stored in the folder ``store`` updated with a new day's
    ingested raw events, as a new version.

    Only the first run on a store resolves persons from the log.
    """
    return job_store(spark, data_dir, store, "persons").updated(
        "persons", tables_key(spark, data_dir, "raw_log"), lambda: id_components(spark, data_dir),
        lambda stored: ops.update_components(stored, ops.identity_edges(ingest_ad_log(spark, data_dir))))


def _trusted_persons(spark: SparkSession, log: DataFrame, hubs: DataFrame) -> DataFrame:
    row_ids = ops.trusted_row_ids(log, hubs)
    seen = materialise(spark, ops.co_occurrence_edges(row_ids), "trusted_edges")
    hashed = ops.hash_edges(seen.select(F.col("dst").alias("id")).distinct())
    return connected_components(seen.unionByName(hashed))


def trusted_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person of every device ID, placeholder IDs left out and hashed IDs joined to their raw IDs."""
    return _trusted_persons(spark, ad_log(spark, data_dir), materialise(spark, hub_ids(spark, data_dir), "hub_ids"))


def split_oversized_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person of every device ID, and its group of IDs that occur together within persons of over 100 IDs."""
    log = ad_log(spark, data_dir)
    return split_oversized(log, person_labels(log))


def advertiser_reach_frequency(spark: SparkSession, data_dir: str, json_path: str | None = None,
                               table: str | None = None) -> DataFrame:
    """How many persons saw each advertiser's ads how often, published as JSON lines and a new table.

    The caller may name both targets; the job fails if one exists and leaves it
    as it is. By default they are new for each run.
    """
    log = ad_log(spark, data_dir)
    hubs = materialise(spark, hub_ids(spark, data_dir), "hub_ids")
    shown = ops.trusted_row_ids(log.where(effective(2)), hubs, ("advertisersid",))
    report = materialise(spark, ops.advertiser_frequencies(shown, _trusted_persons(spark, log, hubs)), "advertiser_reach")
    publish_new(spark, report, "advertiser_reach", json_path, table)
    return report


def withdraw_device_ids(spark: SparkSession, data_dir: str, withdrawn: DataFrame, store: str | None = None) -> DataFrame:
    """Erase the device IDs in ``withdrawn`` (id) and return the person of every remaining one.

    The log, profiles and persons live in the folder ``store``; only its first
    run builds profiles and persons. All three get a new version at once: the
    log without the IDs, profiles without theirs, and persons resolved anew
    where they held one. IDs that are gone already change nothing.
    """
    place = job_store(spark, data_dir, store, "withdrawals")
    if not place.latest():
        place.publish("first build", {"persons": id_components(spark, data_dir), "profiles": build_user_profiles(spark, data_dir)},
                      tables={"log": table_path(data_dir, "ad_log")})
    listed, persons = materialise(spark, withdrawn.select("id").distinct(), "withdrawn_ids"), place.read("persons")
    if not persons.join(listed, "id", "left_semi").isEmpty():
        path = new_output_path(spark, "log_without_ids")
        write_parquet(without_ids(place.read("log"), listed), path)
        place.publish(f"withdrawal {uuid.uuid4().hex}", {
            "persons": persons_without(persons, listed, spark.read.parquet(path)),
            "profiles": place.read("profiles").join(listed.withColumnRenamed("id", "user_key"), "user_key", "left_anti"),
        }, tables={"log": path})
    return place.read("persons")
