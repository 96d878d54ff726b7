"""App dictionaries, the published name store and app-name resolution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import dictionaries as ops
from adpulse.operators.renames import resolve_app_name_at_time
from adpulse.plans.common import ad_log, report_dictionary, tagging_dictionary
from adpulse.session import output_root
from adpulse.sources.dictionaries import app_name_conflicts as conflicts
from adpulse.sources.sinks import write_table_version
from adpulse.sources.tables import read_table


def app_dictionary_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-layout dictionary: one name per app id, later lines winning."""
    return report_dictionary(spark, data_dir)


def app_dictionary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagging-layout dictionary: one name per app id, later lines winning."""
    return tagging_dictionary(spark, data_dir)


def app_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids the report-layout dictionary names in more than one way."""
    return conflicts(read_table(spark, data_dir, "app_dict_tsv"))


def publish_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dictionary names into the app-name store, written as a new store version."""
    store = read_table(spark, data_dir, "app_store")
    updated = ops.publish_app_names(store, report_dictionary(spark, data_dir))
    path = write_table_version(updated, f"{output_root(spark)}/app_store")
    return spark.read.parquet(path)


def event_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its resolved app name."""
    named = ops.resolve_app_name(ad_log(spark, data_dir), report_dictionary(spark, data_dir))
    return named.select("sessionid", "appid", "resolved_name")


def unknown_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids events need named that the report dictionary lacks."""
    return ops.unknown_app_ids(ad_log(spark, data_dir), report_dictionary(spark, data_dir))


def event_app_names_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its app's name as it was when the event happened."""
    named = resolve_app_name_at_time(ad_log(spark, data_dir), report_dictionary(spark, data_dir))
    return named.select("sessionid", "appid", "requestdate", "resolved_name")
