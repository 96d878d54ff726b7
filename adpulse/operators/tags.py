"""Profile tags of events.

Every event yields weighted tags: its ad slot, app, channel, client, network,
carrier and region (the base tags, weighing ``base_weight`` each, 2 by
default as profiles have always counted them), its keywords, and for events
inside the tagging box its geohash cell and business district (weight 1).

A tagger is a function of (event rows, row key columns) that returns rows of
(key columns..., tag, weight). Keywords and locations are taggers, and a
caller may pass extra ones (see ``tag_rows``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geohash import add_geohash
from adpulse.functions.ids import all_user_ids, primary_user_id
from adpulse.functions.text import empty_if_null, utf16_length
from adpulse.operators.geo import coordinate_value, in_box, lookup_business
from adpulse.schema import CHINA_MOBILE, CHINA_TELECOM, CHINA_UNICOM

Tagger = Callable[[DataFrame, Sequence[str]], DataFrame]

# Keywords are joined by "|"; the split pattern escapes it.
KEYWORD_SPLIT_PATTERN = "[|]"
KEYWORD_MIN_LENGTH = 4
KEYWORD_MAX_LENGTH = 7

# Client codes 1, 2, 3 and anything else.
CLIENT_TAGS = ["D00010001", "D00010002", "D00010003", "D00010004"]
# Upper-cased network names WIFI, 4G, 3G, 2G and anything else.
NETWORK_TAGS = [("WIFI", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004")]
NETWORK_OTHER_TAG = "D00020005"
# Carrier names and anything else.
CARRIER_TAGS = [(CHINA_MOBILE, "D00030001"), (CHINA_TELECOM, "D00030002"), (CHINA_UNICOM, "D00030003")]
CARRIER_OTHER_TAG = "D00030004"


def _prefixed(prefix: str, value: Column) -> Column:
    """``prefix + value`` when value is non-empty, else NULL."""
    return F.when(value != "", F.concat(F.lit(prefix), value))


def slot_type_tag() -> Column:
    code = F.col("adspacetype")
    text = code.cast("string")
    return (F.when(code > 10, F.concat(F.lit("LC"), text))
            .when(code >= 0, F.concat(F.lit("LC0"), text)))


def slot_name_tag() -> Column:
    return _prefixed("LN", empty_if_null("adspacetypename"))


def channel_tag() -> Column:
    code = F.col("adplatformproviderid")
    return F.when(code > 0, F.concat(F.lit("CN"), code.cast("string")))


def client_tag() -> Column:
    c = F.col("client")
    return (F.when(c == 1, F.lit(CLIENT_TAGS[0])).when(c == 2, F.lit(CLIENT_TAGS[1]))
            .when(c == 3, F.lit(CLIENT_TAGS[2])).otherwise(F.lit(CLIENT_TAGS[3])))


def network_tag() -> Column:
    name = F.upper(empty_if_null("networkmannername"))
    expr = None
    for label, tag in NETWORK_TAGS:
        expr = (F.when(name == label, F.lit(tag)) if expr is None
                else expr.when(name == label, F.lit(tag)))
    return expr.otherwise(F.lit(NETWORK_OTHER_TAG))


def carrier_tag() -> Column:
    name = empty_if_null("ispname")
    expr = None
    for label, tag in CARRIER_TAGS:
        expr = (F.when(name == label, F.lit(tag)) if expr is None
                else expr.when(name == label, F.lit(tag)))
    return expr.otherwise(F.lit(CARRIER_OTHER_TAG))


def with_tag_app_name(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``_app_tag_name``: the logged name, else the tagging dictionary's name
    (even ''), else the app id; NULL when name and id are both empty."""
    d = dictionary.select(F.col("appid").alias("_d_appid"), F.col("appname").alias("_d_name"))
    joined = log.join(d, log["appid"] == d["_d_appid"], "left")
    logged = empty_if_null("appname")
    appid = empty_if_null("appid")
    name = (F.when(logged != "", logged)
            .when(appid == "", F.lit(None).cast("string"))
            .when(F.col("_d_appid").isNotNull(), F.col("_d_name"))
            .otherwise(appid))
    return joined.withColumn("_app_tag_name", name).drop("_d_appid", "_d_name")


def base_tags() -> Column:
    """Array of the base tags of a row (absent ones dropped)."""
    app = F.when(F.col("_app_tag_name").isNotNull(), F.concat(F.lit("APP"), F.col("_app_tag_name")))
    return F.array_compact(F.array(
        slot_type_tag(), slot_name_tag(), app, channel_tag(), client_tag(), network_tag(),
        carrier_tag(),
        _prefixed("ZP", empty_if_null("provincename")), _prefixed("ZC", empty_if_null("cityname")),
    ))


def keyword_words(log: DataFrame, row_cols: Sequence[str]) -> DataFrame:
    """Keyword occurrences of the right length, one row each, before stop words."""
    words = log.select(*row_cols, F.explode(F.split(empty_if_null("keywords"), KEYWORD_SPLIT_PATTERN, -1)).alias("word"))
    length = utf16_length("word")
    return words.where((length >= KEYWORD_MIN_LENGTH) & (length <= KEYWORD_MAX_LENGTH))


def keyword_tag_rows(log: DataFrame, stopwords: DataFrame, row_cols: Sequence[str]) -> DataFrame:
    """(row_cols..., tag) for every kept keyword occurrence; stop words dropped exactly."""
    words = keyword_words(log, row_cols)
    stops = stopwords.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull()).distinct()
    kept = words.join(stops, words["word"] == stops["_stop"], "left_anti")
    return kept.select(*row_cols, F.concat(F.lit("k"), F.col("word")).alias("tag"))


def keyword_tags(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(sessionid, tag) per kept keyword occurrence, repeats kept."""
    return keyword_tag_rows(log, stopwords, ["sessionid"])


def keyword_tag_counts(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of each keyword tag across all events."""
    rows = keyword_tag_rows(log, stopwords, [])
    return rows.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def approx_top_keywords(log: DataFrame, stopwords: DataFrame, k: int = 20,
                        max_items_tracked: int = 10000) -> DataFrame:
    """Estimated top-k keyword tags from a frequent-items sketch.

    Each task folds its keywords into a fixed-size sketch; sketches merge
    pairwise, so memory is bounded by ``max_items_tracked`` per task however
    many distinct keywords exist. The error of a count is below
    ``3.5 / max_items_tracked`` of all occurrences.
    """
    rows = keyword_tag_rows(log, stopwords, [])
    top = rows.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("tag"), F.col("count").cast("double").alias("occurrences")
    )


def keyword_tagger(stopwords: DataFrame) -> Tagger:
    """Tagger for keywords: 'k' + each kept word occurrence, weight 1."""
    def tag(rows: DataFrame, row_cols: Sequence[str]) -> DataFrame:
        return keyword_tag_rows(rows, stopwords, row_cols).withColumn("weight", F.lit(1).cast("bigint"))
    return tag


def location_tagger(business: DataFrame) -> Tagger:
    """Tagger for events in the tagging box: 'GC' + geohash and 'BN' + district, weight 1."""
    def tag(rows: DataFrame, row_cols: Sequence[str]) -> DataFrame:
        located = lookup_business(rows.select(*row_cols, "lat", "long"), business)
        tags = F.array_compact(F.array(F.concat(F.lit("GC"), F.col("geohash")),
                                       _prefixed("BN", F.col("business"))))
        return located.select(*row_cols, F.explode(tags).alias("tag")).withColumn(
            "weight", F.lit(1).cast("bigint"))
    return tag


def base_tag_rows(rows: DataFrame, app_dictionary: DataFrame, row_cols: Sequence[str],
                  base_weight: int = 2) -> DataFrame:
    """(row_cols..., tag, weight) of the base tags, each weighing ``base_weight``."""
    named = with_tag_app_name(rows, app_dictionary)
    return named.select(*row_cols, F.explode(base_tags()).alias("tag")).withColumn(
        "weight", F.lit(base_weight).cast("bigint"))


def tag_rows(rows: DataFrame, app_dictionary: DataFrame, row_cols: Sequence[str],
             taggers: Sequence[Tagger], base_weight: int = 2) -> DataFrame:
    """Base tags plus the rows of every tagger, unioned; tags may repeat per row."""
    row_cols = list(row_cols)
    out = base_tag_rows(rows, app_dictionary, row_cols, base_weight)
    for tagger in taggers:
        out = out.unionByName(tagger(rows, row_cols).select(*row_cols, "tag", F.col("weight").cast("bigint")))
    return out


def identified(log: DataFrame) -> DataFrame:
    """Rows that carry a device ID, with their ``user_key``."""
    return log.withColumn("user_key", primary_user_id()).where(F.col("user_key").isNotNull())


_TAG_STRUCT = "array<struct<tag:string,weight:bigint>>"


def without_stop_tags(rows: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tag rows without the keyword tags of stop words. Only keyword tags start with 'k'."""
    stops = stopwords.where(F.col("word").isNotNull()).select(F.concat(F.lit("k"), F.col("word")).alias("tag")).distinct()
    return rows.join(stops, "tag", "left_anti")


def _with_locations(rows: DataFrame, business: DataFrame) -> DataFrame:
    """Add ``_gh`` (geohash inside the tagging box, else NULL) and ``_bn`` (district or '')."""
    lat, lon = coordinate_value("lat"), coordinate_value("long")
    cells = add_geohash(rows.withColumns({"_la": lat, "_lo": lon}), F.col("_la"), F.col("_lo"), "_cell")
    cells = cells.withColumn("_gh", F.when(in_box(F.col("_la"), F.col("_lo"), True), F.col("_cell")))
    # Rows outside the box carry a key no cell has, spread by a hash of the
    # row's session, time and coordinates, so they never pile up in one
    # shuffle partition when the dictionary is too big to broadcast.
    key = F.coalesce(F.col("_gh"), F.concat(F.lit("~"), F.xxhash64("sessionid", "requestdate", "lat", "long").cast("string")))
    d = business.select(F.col("geohash").alias("_d_key"), F.col("business").alias("_bn"))
    joined = cells.withColumn("_key", key).join(d, F.col("_key") == F.col("_d_key"), "left")
    return joined.withColumn("_bn", F.coalesce("_bn", F.lit(""))).drop("_la", "_lo", "_cell", "_key", "_d_key")


def with_event_tag_array(log: DataFrame, app_dictionary: DataFrame, business: DataFrame,
                         base_weight: int = 2, id_tags: bool = False) -> DataFrame:
    """Add ``_tags``: each row's distinct tags with their weights, as one array.

    Everything happens inside the row: base tags weigh ``base_weight``,
    repeated keywords are counted, location tags weigh 1, and with
    ``id_tags`` every device ID of the row is added with weight 0. Stop words
    are still among the keywords; ``without_stop_tags`` drops them once the
    tags are rows.

    No row is without tags, as each has a client, a network and a carrier. So
    ``inline_outer`` gives the same rows as ``inline``, which would make all tags
    once more just to find out whether there are any.
    """
    located = _with_locations(with_tag_app_name(log, app_dictionary), business)
    words = F.split(empty_if_null("keywords"), KEYWORD_SPLIT_PATTERN, -1)
    kept = F.filter(words, lambda w: (utf16_length(w) >= KEYWORD_MIN_LENGTH)
                    & (utf16_length(w) <= KEYWORD_MAX_LENGTH))
    tagged = located.withColumn("_kw", kept)
    # Repeated keywords of a row are counted by comparing within the row's own
    # (short) keyword list.
    keyword_counts = F.transform(
        F.array_distinct("_kw"),
        lambda w: F.struct(F.concat(F.lit("k"), w).alias("tag"),
                           F.size(F.filter("_kw", lambda x: x == w)).cast("bigint").alias("weight")))
    base = F.transform(base_tags(), lambda t: F.struct(t.alias("tag"), F.lit(base_weight).cast("bigint").alias("weight")))
    places = F.array_compact(F.array(F.concat(F.lit("GC"), F.col("_gh")),
                                     F.when(F.col("_gh").isNotNull(), _prefixed("BN", F.col("_bn")))))
    place_tags = F.transform(places, lambda t: F.struct(t.alias("tag"), F.lit(1).cast("bigint").alias("weight")))
    parts = [base, keyword_counts, place_tags]
    if id_tags:
        parts.append(F.transform(all_user_ids(), lambda t: F.struct(t.alias("tag"), F.lit(0).cast("bigint").alias("weight"))))
    out = tagged.withColumn("_tags", F.concat(*parts).cast(_TAG_STRUCT))
    return out.drop("_kw", "_gh", "_bn", "_app_tag_name")


def event_tags(log: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame,
               business: DataFrame, base_weight: int = 2) -> DataFrame:
    """(sessionid, user_key, tag, weight): each identified event's distinct tags."""
    tagged = with_event_tag_array(identified(log), app_dictionary, business, base_weight)
    rows = without_stop_tags(tagged.select("sessionid", "user_key", F.inline_outer("_tags")), stopwords)
    return rows.select("sessionid", "user_key", "tag", "weight")


def clicked_app_tagger(store: DataFrame) -> Tagger:
    """Tagger for clicks: 'CA' + the published name of the app where the ad was clicked, weight 1.

    An app without a published name is marked by its id. Clicks are summed per
    row key and app before the lookup; ``store`` has one row per appid.
    """
    names = store.where(F.col("appname") != "").select("appid", F.col("appname").alias("_published"))

    def tag(rows: DataFrame, row_cols: Sequence[str]) -> DataFrame:
        clicks = rows.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1) & (F.col("appid") != ""))
        per_app = clicks.groupBy(*row_cols, "appid").agg(F.count(F.lit(1)).alias("weight"))
        return per_app.join(names, "appid", "left").select(
            *row_cols, F.concat(F.lit("CA"), F.coalesce("_published", "appid")).alias("tag"), "weight")
    return tag
