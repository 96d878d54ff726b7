"""Daily summaries of the log that answer for any set of days without reading it again.

Each day adds its own rows of fixed-size sketches. Rows of a day that come late are
added as a further summary of that day: all answers merge what there is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import primary_user_id
from adpulse.operators.dictionaries import resolve_app_name
from adpulse.operators.quality import request_time

#: Size of the price sketches: ranks are right within about 0.3 percent of the wins.
PRICE_SKETCH = 1000
PERCENTS = (10, 25, 50, 75, 90)
#: Binary logarithm of the device sketches' size: counts are right within about 1 percent.
DEVICE_SKETCH = 14


def price_summaries(log: DataFrame) -> DataFrame:
    """(day, adspacetype, wins, prices): a quantile sketch of each day's winning prices in yuan.

    Wins without a valid request time have a summary without a day.
    """
    won = log.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1))
    return won.groupBy(F.to_date(request_time()).alias("day"), "adspacetype").agg(
        F.count(F.lit(1)).alias("wins"), F.kll_sketch_agg_double(F.col("winprice") / 1000.0, PRICE_SKETCH).alias("prices"))


def _of_days(summaries: DataFrame, days: Sequence | None) -> DataFrame:
    return summaries if days is None else summaries.where(F.col("day").isin(*days))


def price_quantiles(summaries: DataFrame, days: Sequence | None = None, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """(adspacetype, percent, wins, price) over the given days, or over all wins."""
    merged = _of_days(summaries, days).groupBy("adspacetype").agg(
        F.sum("wins").alias("wins"), F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices"))
    prices = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_double("prices", F.lit(p / 100)).alias("price"))
              for p in percents]
    return merged.select("adspacetype", "wins", F.inline(F.array(*prices))).select("adspacetype", "percent", "wins", "price")


def device_summaries(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(appname, day, devices): a sketch of the distinct devices of each app and day.

    Devices are summarised by app id and logged name first, so the names are
    looked up for a few rows instead of every event.
    """
    seen = log.select("appid", "appname", F.to_date(request_time()).alias("day"), primary_user_id().alias("user_key")).where(
        F.col("day").isNotNull() & F.col("user_key").isNotNull())
    by_id = seen.groupBy("appid", "appname", "day").agg(F.theta_sketch_agg("user_key", DEVICE_SKETCH).alias("devices"))
    named = resolve_app_name(by_id, dictionary)
    return named.groupBy(F.col("resolved_name").alias("appname"), "day").agg(
        F.theta_union_agg("devices", DEVICE_SKETCH).alias("devices"))


def device_retention(summaries: DataFrame, days: Sequence | None = None) -> DataFrame:
    """(appname, day, later_day, devices, returned, lost) for every pair of an app's days."""
    daily = _of_days(summaries, days).groupBy("appname", "day").agg(F.theta_union_agg("devices", DEVICE_SKETCH).alias("devices"))
    later = daily.select("appname", F.col("day").alias("later_day"), F.col("devices").alias("_later"))
    pairs = daily.join(later, "appname").where(F.col("day") < F.col("later_day"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select("appname", "day", "later_day", estimate(F.col("devices")).alias("devices"),
                        estimate(F.theta_intersection("devices", "_later")).alias("returned"),
                        estimate(F.theta_difference("devices", "_later")).alias("lost"))
