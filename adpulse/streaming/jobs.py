"""The streaming jobs.

Sources are any streaming DataFrame with the ad-log columns; helpers read a
folder of Parquet log files as such a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.identity import component_changes, identity_edges
from adpulse.operators.kpi import kpi_report
from adpulse.operators.tags import identified, with_event_tag_array, without_stop_tags
from adpulse.operators.quality import request_hour
from adpulse.schema import AD_LOG_SCHEMA
from adpulse.streaming.versioned import (SNAPSHOT_EVERY, change_set_sink, current_rows, latest_version,
                                         upsert_by_key, versioned_sink)

PROFILE_KEYS = ["user_key", "tag"]


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ad log in the Parquet files at ``path`` (a folder or a pattern) as a stream."""
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _schema(df: DataFrame) -> str:
    return df.schema.simpleString()[len("struct<"):-1]


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def run_region_kpi_stream(log_stream: DataFrame, checkpoint: str, target: str,
                          available_now: bool = True):
    """Keep per-province-and-city funnel measures current.

    The running sums live in the checkpointed state store, keyed by region;
    each micro-batch emits the regions it changed (update mode) and upserts
    them into the next version of ``target``. Late rows are never dropped.
    """
    spark = log_stream.sparkSession
    report = kpi_report(log_stream, ["provincename", "cityname"])
    writer = report.writeStream.outputMode("update").foreachBatch(
        versioned_sink(spark, target, _schema(report), upsert_by_key(["provincename", "cityname"])))
    return _run(writer, checkpoint, available_now)


def run_hourly_kpi_stream(log_stream: DataFrame, checkpoint: str, target: str, available_now: bool = True):
    """Hourly funnel measures by request time; a row counts in its hour however late it comes.

    The state holds one row for each hour, so it stays small without a
    watermark, which a single wrong date in the future would push past all
    other rows.
    """
    spark = log_stream.sparkSession
    timed = log_stream.withColumn("window_start", request_hour()).where(F.col("window_start").isNotNull())
    out = kpi_report(timed, ["window_start"])
    writer = out.writeStream.outputMode("update").foreachBatch(
        versioned_sink(spark, target, _schema(out), upsert_by_key(["window_start"])))
    return _run(writer, checkpoint, available_now)


def run_profile_stream(log_stream: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame,
                       business: DataFrame, checkpoint: str, target: str,
                       available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY):
    """Keep device tag profiles current.

    The running weight of every (user_key, tag) lives in the checkpointed
    state store, partitioned by key, so a micro-batch touches only the keys
    it carries. Each batch appends the totals it changed to ``target`` as its
    own change set; ``current_profiles`` reads the newest total per key.
    """
    tagged = with_event_tag_array(identified(log_stream), app_dictionary, business)
    rows = without_stop_tags(tagged.select("user_key", F.inline("_tags")), stopwords)
    totals = rows.groupBy("user_key", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
    spark = log_stream.sparkSession
    writer = totals.writeStream.outputMode("update").foreachBatch(
        change_set_sink(spark, target, _schema(totals), PROFILE_KEYS, snapshot_every=snapshot_every))
    return _run(writer, checkpoint, available_now)


def current_profiles(spark: SparkSession, target: str) -> DataFrame:
    """Newest total per (user_key, tag) of a profile stream."""
    return current_rows(spark, target, PROFILE_KEYS)


def run_component_stream(log_stream: DataFrame, checkpoint: str, target: str,
                         available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY):
    """Keep person assignments current: each batch appends its new IDs and the
    IDs whose person it joined to another as its own change set."""
    def changes(assignments: DataFrame, batch: DataFrame) -> DataFrame:
        return component_changes(assignments, identity_edges(batch))

    writer = log_stream.writeStream.foreachBatch(change_set_sink(
        log_stream.sparkSession, target, "id string, person_key string", ["id"], changes, snapshot_every))
    return _run(writer, checkpoint, available_now)


def current_components(spark: SparkSession, target: str) -> DataFrame:
    """Newest person of every device ID of a component stream."""
    return current_rows(spark, target, ["id"])


def current(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a report stream's result table."""
    return latest_version(spark, target)
