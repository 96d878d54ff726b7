"""Tag and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import primary_user_id
from adpulse.operators import profiles as ops
from adpulse.operators import similar, tags
from adpulse.plans.common import (ad_log, districts, job_store, materialise, stopwords, tables_key, tag_side_inputs,
                                  tagging_dictionary)
from adpulse.plans.ingest import ingest_ad_log
from adpulse.session import new_output_path, output_root
from adpulse.sources.sinks import read_profile_text, write_profile_text, write_table_version
from adpulse.sources.tables import read_table


def event_primary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified event's primary device key."""
    keyed = ad_log(spark, data_dir).select("sessionid", primary_user_id().alias("user_key"))
    return keyed.where(F.col("user_key").isNotNull())


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of every event, stop words and wrong lengths dropped."""
    return tags.keyword_tags(ad_log(spark, data_dir), stopwords(spark, data_dir))


def keyword_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each keyword tag."""
    return tags.keyword_tag_counts(ad_log(spark, data_dir), stopwords(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated twenty most frequent keyword tags, from a bounded-memory sketch."""
    return tags.approx_top_keywords(ad_log(spark, data_dir), stopwords(spark, data_dir), k=20)


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted tags of every identified event."""
    return tags.event_tags(ad_log(spark, data_dir), *tag_side_inputs(spark, data_dir))


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_tag_profiles(ad_log(spark, data_dir), *tag_side_inputs(spark, data_dir))


def user_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device profiles, also written as one text line per device (replacing that output)."""
    profiles = materialise(spark, build_user_profiles(spark, data_dir), "user_tag_profiles")
    write_profile_text(profiles, f"{output_root(spark)}/user_profiles_text", "user_key")
    return profiles


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and total weight per tag."""
    return ops.tag_audience_sizes(build_user_profiles(spark, data_dir))


def top_tags_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's five heaviest tags."""
    return ops.top_tags(build_user_profiles(spark, data_dir), 5)


def similar_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up to ten devices most like each device by their tags, at least half alike, to extend audiences."""
    return similar.similar_devices(materialise(spark, build_user_profiles(spark, data_dir), "profiles_to_compare"))


def user_profile_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with a tag -> weight map, written as the export table."""
    maps = ops.profile_maps(build_user_profiles(spark, data_dir))
    path = write_table_version(maps, f"{output_root(spark)}/profile_export")
    return spark.read.parquet(path)


def custom_tagger_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles from the base tags plus a caller's own tagger, which marks the apps
    where each device clicks ads."""
    app_dict = tagging_dictionary(spark, data_dir)
    clicks = tags.clicked_app_tagger(read_table(spark, data_dir, "app_store"))
    return ops.profiles_with_taggers(ad_log(spark, data_dir), app_dict, [clicks])


def merge_daily_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The profiles stored in the folder ``store`` plus a new day's ingested raw events, as a new version.

    Only the first run on a store builds profiles, and the districts that go
    into them, from the log.
    """
    place = job_store(spark, data_dir, store, "profiles")

    def merged(stored: DataFrame) -> DataFrame:
        places = place.built("districts", lambda: districts(spark, data_dir))
        new = ops.user_tag_profiles(ingest_ad_log(spark, data_dir), tagging_dictionary(spark, data_dir),
                                    stopwords(spark, data_dir), places)
        return ops.merge_profiles(stored, new)

    return place.updated("profiles", tables_key(spark, data_dir, "raw_log"), lambda: build_user_profiles(spark, data_dir), merged)


def click_app_profiles(spark: SparkSession, data_dir: str, tagger: tags.Tagger | None = None) -> DataFrame:
    """Device profiles extended by the caller's ``tagger``.

    A tagger is a function made with its side tables, which turns events into
    weighted tags. The default one marks the published apps where each device
    clicks ads.
    """
    tagger = tagger or tags.clicked_app_tagger(read_table(spark, data_dir, "app_store"))
    return ops.user_tag_profiles(ad_log(spark, data_dir), *tag_side_inputs(spark, data_dir), extra_taggers=[tagger])


def profile_text_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Device profiles as read back from their text export at ``path``, one line per device.

    Raises ``ValueError`` with some of the differing rows if the text doesn't
    give back exactly the exported profiles.
    """
    path = path or new_output_path(spark, "profile_text")
    profiles = materialise(spark, build_user_profiles(spark, data_dir), "exported_profiles")
    write_profile_text(profiles, path, "user_key", mode="errorifexists")
    found = read_profile_text(spark, path)
    differences = ops.profile_differences(profiles, found).take(5)
    if differences:
        raise ValueError(f"the profile text at {path} differs from the profiles, for example in {differences}")
    return found
