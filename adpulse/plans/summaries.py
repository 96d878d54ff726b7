"""Reports answered from stored daily summaries, and tags that occur together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import summaries as ops
from adpulse.operators import tag_sets
from adpulse.plans.common import ad_log, job_store, report_dictionary, tag_side_inputs
from adpulse.sources.stores import Store


def win_price_quantiles(spark: SparkSession, data_dir: str, store: str | None = None, days: Sequence | None = None) -> DataFrame:
    """Estimated percentiles of the winning price per slot type, over all wins or the given days.

    The daily summaries live in the folder ``store``; only its first run reads the log.
    """
    place = job_store(spark, data_dir, store, "prices")
    return ops.price_quantiles(place.built("prices", lambda: ops.price_summaries(ad_log(spark, data_dir))), days)


def app_device_retention(spark: SparkSession, data_dir: str, store: str | None = None, days: Sequence | None = None) -> DataFrame:
    """Estimated devices that return to each app, and that it loses, between any two days.

    The daily summaries live in the folder ``store``; only its first run reads the log.
    """
    place = job_store(spark, data_dir, store, "devices")
    return ops.device_retention(place.built("devices", lambda: ops.device_summaries(
        ad_log(spark, data_dir), report_dictionary(spark, data_dir))), days)


def add_to_summaries(spark: SparkSession, store: str, day: str, events: DataFrame, dictionary: DataFrame) -> None:
    """Add the summaries of new events to those stored in ``store``, once for each name ``day``."""
    place = Store(spark, store)
    if not place.published(day):
        place.publish(day, {}, added={"prices": ops.price_summaries(events), "devices": ops.device_summaries(events, dictionary)})


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of tags that at least one percent of the identified events have together."""
    return tag_sets.frequent_tag_sets(ad_log(spark, data_dir), *tag_side_inputs(spark, data_dir))
