"""Tags of events and the profiles built from them."""

from __future__ import annotations
from adpulse.operators.tags import event_tags, keyword_tags
from tests.factories import log_frame

EMPTY_DICT = "appid string, appname string"


def _side(spark, words=("free",), apps=()):
    return (spark.createDataFrame(list(apps), EMPTY_DICT),
            spark.createDataFrame([(w,) for w in words], "word string"),
            spark.createDataFrame([], "geohash string, business string"))


def test_keyword_rules(spark):
    # Made-up keywords: an emoji counts two UTF-16 units; padded stop words do not match.
    log = log_frame(spark, [{"sessionid": "s", "keywords": "abcd|abc|abcdefgh|ab😀d|ab😀defg| the|the|四个汉字"}])
    words = spark.createDataFrame([("the",), (" the",), ("",)], "word string")
    tags = sorted(r.tag for r in keyword_tags(log, words).collect())
    assert tags == sorted(["kab😀d", "kabcd", "k四个汉字"])


def test_event_tags_keep_repeated_rows(spark):
    row = {"imei": "x", "keywords": "news|news", "lat": "30", "long": "135"}
    log = log_frame(spark, [row, row])
    business = spark.createDataFrame([], "geohash string, business string")
    rows = event_tags(log, spark.createDataFrame([], EMPTY_DICT),
                      spark.createDataFrame([], "word string"), business).collect()
    news = [r.weight for r in rows if r.tag == "knews"]
    assert news == [2, 2]
    assert sum(1 for r in rows if r.tag.startswith("GC")) == 2

