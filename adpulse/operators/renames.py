"""App names as they were when an event happened.

A logged row that names its app gives the app that name from its time on, until
another row names it again. An event without a name takes the one in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import empty_if_null
from adpulse.operators.dictionaries import resolve_app_name
from adpulse.operators.quality import request_time
from adpulse.sources.tables import keep


def names_in_force(log: DataFrame) -> DataFrame:
    """(appid, at, name) for every second in which an app has events and a name.

    Of several names given in the same second the greatest counts. Events are
    reduced to one row for each app and second, and names are carried on within
    each day first, then from day to day. So no task sees more of a busy app
    than the seconds of a day, or its days.
    """
    events = log.where(F.col("appid") != "").select(
        "appid", request_time().alias("at"), F.nullif(F.col("appname"), F.lit("")).alias("name"))
    seconds = keep(events.where(F.col("at").isNotNull()).groupBy("appid", F.to_date("at").alias("day"), "at").agg(
        F.max("name").alias("name")), "app-seconds")
    ends = seconds.where(F.col("name").isNotNull()).groupBy("appid", "day").agg(F.max_by("name", "at").alias("name"))
    days = seconds.select("appid", "day").distinct().join(ends, ["appid", "day"], "left")
    earlier = Window.partitionBy("appid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("appid", "day", F.last("name", ignorenulls=True).over(earlier).alias("_before"))
    so_far = Window.partitionBy("appid", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inside = seconds.withColumn("name", F.last("name", ignorenulls=True).over(so_far)).join(before, ["appid", "day"])
    return inside.select("appid", "at", F.coalesce("name", "_before").alias("name")).where(F.col("name").isNotNull())


def resolve_app_name_at_time(log: DataFrame, dictionary: DataFrame, out: str = "resolved_name") -> DataFrame:
    """As ``resolve_app_name``, but an event without a name takes the one its app had at the time.

    Events without a readable time, and those before their app was first
    named, take the dictionary's name. Later names never count.
    """
    names = keep(names_in_force(log), "names-in-force").withColumnRenamed("name", "_then").withColumnRenamed("at", "_at")
    timed = log.withColumn("_at", request_time())
    # Events that need no name from the log stay out of the join.
    open_ = F.coalesce((empty_if_null("appname") == "") & (F.col("appid") != "") & F.col("_at").isNotNull(), F.lit(False))
    named = timed.where(open_).join(names, ["appid", "_at"], "left").withColumn("appname", F.coalesce("_then", "appname"))
    both = named.select(log.columns).unionByName(timed.where(~open_).select(log.columns))
    return resolve_app_name(both, dictionary, out)
