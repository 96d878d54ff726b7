"""Click attribution while the log streams in.

Events are reduced to one row for each session and second. Every batch writes four
outputs, which become visible together:

- ``seconds``: its events, the archive of the stream;
- ``live``: all seconds of the sessions that are still live;
- ``answers``: the clicks of its sessions, each with its last impression so far. A
  later answer for the same second replaces an earlier one;
- ``clock``: the latest event time so far.

A session leaves the live state when its newest event is ``IDLE`` older than the
clock. Rows that come for it later are late: its answers so far can't be mended from
the live state, so they are worked out from the archive when the result is read.
The state is bounded by the clicks and impressions of the idle time, not by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.clicks import effective
from adpulse.operators.quality import request_time
from adpulse.streaming.versioned import VERSION_COLUMN, output_rows, output_version, outputs_sink

IDLE = "2 days"
_SECONDS = "sessionid string, at timestamp_ntz, shown boolean, clicks long"
_SCHEMAS = {"seconds": _SECONDS, "live": _SECONDS, "clock": "latest timestamp_ntz",
            "answers": "sessionid string, clicked_at timestamp_ntz, shown_at timestamp_ntz, clicks long"}


def _merged(seconds: DataFrame) -> DataFrame:
    return seconds.groupBy("sessionid", "at").agg(F.max("shown").alias("shown"), F.sum("clicks").alias("clicks"))


def event_seconds(log: DataFrame) -> DataFrame:
    """(sessionid, at, shown, clicks): whether each session saw an ad in a second, and its clicks then."""
    return _merged(log.where(effective(2) | effective(3)).select(
        "sessionid", request_time().alias("at"), effective(2).alias("shown"), effective(3).cast("long").alias("clicks")))


def _can_match():
    return F.col("at").isNotNull() & F.coalesce(F.col("sessionid") != "", F.lit(False))


def _answers(seconds: DataFrame) -> DataFrame:
    """Seconds with clicks, each with its session's last impression up to then."""
    so_far = Window.partitionBy("sessionid").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    seen = seconds.withColumn("shown_at", F.max(F.when(F.col("shown"), F.col("at"))).over(so_far))
    return seen.where(F.col("clicks") > 0).select("sessionid", F.col("at").alias("clicked_at"), "shown_at", "clicks")


def start_click_attribution(log: DataFrame, checkpoint: str, target: str, available_now: bool = True):
    """Attribute the clicks of a log stream, with results under ``target``; returns the running query.

    With ``available_now`` it ends when all present rows are in. A stream that
    is started again with the same folders goes on where it stopped.
    """
    spark = log.sparkSession

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        seconds = event_seconds(batch)
        before = output_version(spark, target, "live", batch_id)
        new = seconds.where(_can_match())
        known = _merged(before.join(new.select("sessionid").distinct(), "sessionid", "left_semi").unionByName(new))
        clock = output_version(spark, target, "clock", batch_id).unionByName(new.select(F.col("at").alias("latest")))
        latest = clock.agg(F.max("latest").alias("latest"))
        everything = _merged(before.unionByName(new)).withColumn("_newest", F.max("at").over(Window.partitionBy("sessionid")))
        live = everything.join(F.broadcast(latest), F.col("_newest") >= F.col("latest") - F.expr(f"interval {IDLE}"))
        return {"seconds": seconds, "answers": _answers(known), "clock": latest,
                "live": live.select("sessionid", "at", "shown", "clicks")}

    writer = log.writeStream.foreachBatch(outputs_sink(spark, target, _SCHEMAS, outputs)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def late_events(spark: SparkSession, target: str) -> DataFrame:
    """(sessionid, at, shown, clicks, batch) of events that came after their session had left the live state."""
    seconds = output_rows(spark, target, "seconds").where(_can_match())
    clocks = output_rows(spark, target, "clock").select((F.col(VERSION_COLUMN) + 1).alias(VERSION_COLUMN), "latest")
    earlier = Window.partitionBy("sessionid").orderBy(VERSION_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    parts = seconds.groupBy("sessionid", VERSION_COLUMN).agg(F.max("at").alias("newest")).withColumn("before", F.max("newest").over(earlier))
    late = parts.join(clocks, VERSION_COLUMN).where(F.col("before") < F.col("latest") - F.expr(f"interval {IDLE}"))
    return seconds.join(late.select("sessionid", VERSION_COLUMN), ["sessionid", VERSION_COLUMN], "left_semi").select(
        "sessionid", "at", "shown", "clicks", VERSION_COLUMN)


def attributed_clicks(spark: SparkSession, target: str) -> DataFrame:
    """(sessionid, clicked_at, shown_at, seconds) of every click row that has streamed in, repeats kept.

    Sessions with late events are answered from the archive, others as the
    newest batch with them did.
    """
    late = late_events(spark, target).select("sessionid").distinct()
    answers = output_rows(spark, target, "answers").groupBy("sessionid", "clicked_at").agg(
        F.max_by(F.struct("shown_at", "clicks"), VERSION_COLUMN).alias("a")).select("sessionid", "clicked_at", "a.*")
    archive = output_rows(spark, target, "seconds")
    mended = _answers(_merged(archive.where(_can_match()).join(late, "sessionid", "left_semi")))
    unmatched = archive.where(~_can_match() & (F.col("clicks") > 0)).select(
        "sessionid", F.col("at").alias("clicked_at"), F.lit(None).cast("timestamp_ntz").alias("shown_at"), "clicks")
    found = answers.join(late, "sessionid", "left_anti").unionByName(mended).unionByName(unmatched)
    gap = (F.col("clicked_at") - F.col("shown_at")).cast("interval second").cast("bigint")
    rows = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("clicks"))))
    return rows.select("sessionid", "clicked_at", "shown_at", gap.alias("seconds"))
