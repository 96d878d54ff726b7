"""Log validation jobs and approximate reach estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import primary_user_id
from adpulse.operators import quality as ops
from adpulse.operators.dictionaries import resolve_app_name
from adpulse.plans.common import ad_log, report_dictionary

# HyperLogLog sketch size (2^14 registers, about 0.8% standard error) for
# distinct devices; exact while a group is small.
REACH_LG_K = 14


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, with their copy counts."""
    return ops.duplicate_rows(ad_log(spark, data_dir))


def ad_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each basic check, to validate a day's log before reporting."""
    return ops.quality_report(ad_log(spark, data_dir))


def id_namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct IDs per ID namespace."""
    return ops.id_namespace_counts(ad_log(spark, data_dir))


def approx_devices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per province and city, close for small and large regions."""
    keyed = ad_log(spark, data_dir).withColumn("_device", primary_user_id()).where(
        F.col("_device").isNotNull())
    return keyed.groupBy("provincename", "cityname").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_device", REACH_LG_K)).cast("double").alias("devices"))


def approx_app_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per resolved app name.

    One HyperLogLog sketch is built per (appid, logged name) before the name
    lookup, so the join sees one row per app; sketches of apps that resolve to
    the same name are then merged.
    """
    keyed = ad_log(spark, data_dir).withColumn("_device", primary_user_id()).where(
        F.col("_device").isNotNull())
    per_app = keyed.groupBy("appid", F.coalesce("appname", F.lit("")).alias("appname")).agg(
        F.hll_sketch_agg("_device", REACH_LG_K).alias("_sketch"))
    named = resolve_app_name(per_app, report_dictionary(spark, data_dir), "_app")
    merged = named.groupBy(F.col("_app").alias("appname")).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("appname", F.hll_sketch_estimate("_sketch").cast("double").alias("devices"))
