"""Ingest of raw log lines as they arrive: typed rows and a quarantine, each line in one of them, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA
from adpulse.sources.raw_log import ingest_ad_log, rejected_lines
from adpulse.streaming.versioned import output_rows, outputs_sink

LINES = "file_name string, line_no long, line string"
TYPED, REJECTED = "log", "rejected"


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that appear in ``folder``, as a stream. Text files don't say their lines' numbers."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def read_line_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collected lines in Parquet files (file_name, line_no, line) at ``path``, a folder or pattern, as a stream."""
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_ingest(lines: DataFrame, checkpoint: str, target: str, available_now: bool = True):
    """Write typed rows and short lines under ``target``; returns the running query.

    With ``available_now`` it ends when all present lines are in. A stream that
    is started again with the same folders goes on where it stopped.
    """
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {TYPED: ingest_ad_log(batch), REJECTED: rejected_lines(batch)}

    sink = outputs_sink(lines.sparkSession, target, {
        TYPED: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in AD_LOG_SCHEMA), REJECTED: f"{LINES}, fields int"}, outputs)
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def ingested_log(spark: SparkSession, target: str) -> DataFrame:
    """The typed log that a stream has written so far."""
    return output_rows(spark, target, TYPED).select(*AD_LOG_COLUMNS)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines with too few fields that a stream has met so far."""
    return output_rows(spark, target, REJECTED).select("file_name", "line_no", "line", "fields")
