"""Tags that often occur together, by frequent-pattern growth over the events' tag sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.tags import identified, with_event_tag_array, without_stop_tags
from adpulse.sources.tables import keep

MIN_PERCENT = 1
_SETS = "tags array<string>, events long"


def frequent_tag_sets(log: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame, business: DataFrame,
                      min_percent: int = MIN_PERCENT) -> DataFrame:
    """(tags, events): every set of two or more tags that ``min_percent`` of the identified events have together.

    ``tags`` is in binary order, ``events`` the exact number of events that have
    them all. Tags too rare to be in any set are dropped first. At most 100 /
    ``min_percent`` times the mean number of tags of an event are left, a list
    that doesn't grow with the log.
    """
    tagged = with_event_tag_array(identified(log), app_dictionary, business)
    events = keep(tagged.select(F.array_distinct(F.transform("_tags", lambda t: t["tag"])).alias("tags")), "event-tag-sets")
    total = events.count()
    counts = events.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    common = without_stop_tags(counts.where(F.col("n") * 100 >= total * min_percent), stopwords)
    names = [r["tag"] for r in common.select("tag").collect()]
    if not names:
        return log.sparkSession.createDataFrame([], _SETS)
    baskets = events.select(F.array_intersect("tags", F.array(*map(F.lit, names))).alias("items")).where(F.size("items") > 1)
    # The exact limit follows below; support is a share of the baskets that are left.
    share = total * min_percent / 100 / max(baskets.count(), 1)
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, share * (1 - 1e-9))).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") * 100 >= total * min_percent)).select(
        F.array_sort("items").alias("tags"), F.col("freq").alias("events"))
