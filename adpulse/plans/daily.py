"""The daily run: all stored outputs brought up to date from one new day of raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import geo, identity, kpi, profiles
from adpulse.plans.common import ad_log, districts, job_store, stopwords, tables_key, tagging_dictionary
from adpulse.plans.identity import id_components
from adpulse.plans.ingest import ingest_ad_log, raw_lines
from adpulse.plans.profiles import build_user_profiles
from adpulse.session import table_path
from adpulse.sources.raw_log import rejected_lines
from adpulse.sources.stores import Store
from adpulse.sources.tables import read_table


def _first_outputs(spark: SparkSession, data_dir: str, store: Store) -> None:
    """Publish all outputs as the stored log gives them. The log itself isn't copied."""
    log = ad_log(spark, data_dir)
    store.publish("first build", {
        "rejected": rejected_lines(raw_lines(spark, data_dir).limit(0)), "districts": districts(spark, data_dir),
        "profiles": build_user_profiles(spark, data_dir), "persons": id_components(spark, data_dir),
        "regions": kpi.kpi_by_region(log)}, tables={"log": table_path(data_dir, "ad_log")})


def daily_update_run(spark: SparkSession, data_dir: str, store: str | None = None, day: str | None = None) -> DataFrame:
    """Add a new day to the log, rejected lines, districts, profiles, persons and region report in one go.

    Returns (output, rows_before, rows_after) for each. The outputs live in
    the folder ``store``; only its first run reads the stored log, later ones
    read the new day and the outputs. All six get a new version at once: a run
    that fails leaves them as they were. ``day`` names the new rows, by default
    after the files they are in; a day that was added already changes nothing
    and returns the same again.
    """
    place = job_store(spark, data_dir, store, "daily")
    day = day or tables_key(spark, data_dir, "raw_log", "geocoder_updates")
    if not place.published(day):
        if not place.latest():
            _first_outputs(spark, data_dir, place)
        new, business = ingest_ad_log(spark, data_dir), place.read("districts")
        new_profiles = profiles.user_tag_profiles(new, tagging_dictionary(spark, data_dir), stopwords(spark, data_dir), business)
        place.publish(day, {
            "districts": geo.refresh_business_dictionary(business, read_table(spark, data_dir, "geocoder_updates")),
            "profiles": profiles.merge_profiles(place.read("profiles"), new_profiles),
            "persons": identity.update_components(place.read("persons"), identity.identity_edges(new)),
            "regions": kpi.merged_reports(place.read("regions"), kpi.kpi_by_region(new), ["provincename", "cityname"]),
        }, added={"log": new, "rejected": rejected_lines(raw_lines(spark, data_dir))})
    rows = [(name, r["rows_before"], r["rows_after"]) for name, r in place.published(day).items()]
    return spark.createDataFrame(rows, "output string, rows_before long, rows_after long").orderBy(F.col("output"))
