"""Geo enrichment: service boxes, geohash cells and the business-district dictionary.

Reverse geocoding is done once per distinct coordinate, never per event: the
log is reduced to its distinct in-box coordinates, the stored geocoder replies
are parsed into district text, and the result is kept as a dictionary keyed
by 12-character geohash that event rows join against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geohash import add_geohash
from adpulse.functions.ids import primary_user_id
from adpulse.functions.kpi import kpi_flag_columns, kpi_sum_columns
from adpulse.functions.numbers import java_double_or_null
from adpulse.schema import KPI_COLUMNS


def coordinate_value(c: Column | str) -> Column:
    """A coordinate as a double; '', NULL and text that is not a number give NULL."""
    return java_double_or_null(F.col(c) if isinstance(c, str) else c)


def in_box(lat: Column, lon: Column, include_east: bool = False) -> Column:
    """China service box: 15 < lat <= 55 and 65 < long < 135 (<= 135 with ``include_east``)."""
    east = (lon <= 135.0) if include_east else (lon < 135.0)
    return F.coalesce((lat > 15.0) & (lat <= 55.0) & (lon > 65.0) & east, F.lit(False))


def in_dictionary_box() -> Column:
    """Rows whose coordinates fall inside the box used to build the dictionary."""
    return in_box(coordinate_value("lat"), coordinate_value("long"), include_east=False)


def in_tagging_box() -> Column:
    """Rows inside the box used for tagging, which also admits longitude 135."""
    return in_box(coordinate_value("lat"), coordinate_value("long"), include_east=True)


def distinct_coordinates(log: DataFrame) -> DataFrame:
    """Distinct in-box (lat, long) pairs, compared as stored text."""
    return log.where(in_dictionary_box()).select("lat", "long").distinct()


def with_geohash(df: DataFrame, precision: int = 12, lat: str = "lat", lon: str = "long",
                 out: str = "geohash") -> DataFrame:
    """Add the geohash cell of each row's stored coordinates (NULL outside the globe)."""
    return add_geohash(df, coordinate_value(lat), coordinate_value(lon), out, precision)


def coordinate_geohashes(log: DataFrame) -> DataFrame:
    """Each distinct readable coordinate pair with its 12-character cell."""
    pairs = log.select("lat", "long").distinct()
    return with_geohash(pairs).where(F.col("geohash").isNotNull())


def _text_at(value: Column, path: str) -> Column:
    """The string at a path of a JSON value; '' for a missing value or another type."""
    found = F.try_variant_get(value, path, "variant")
    text = F.try_variant_get(value, path, "string")
    return F.when(F.coalesce(F.schema_of_variant(found) == "STRING", F.lit(False)), text).otherwise(F.lit(""))


def business_from_reply(body: Column) -> Column:
    """District text of a geocoder reply; '' for failures and text that isn't one JSON value.

    With status 0, the reply's ``business`` when it is a non-empty string,
    else all POI tags joined with no separator.
    """
    # Inside an array, anything before or after the reply breaks the JSON or adds an element.
    replies = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    reply = F.get(replies, F.lit(0))
    business = _text_at(reply, "$.result.business")
    pois = F.coalesce(F.try_variant_get(reply, "$.result.pois", "array<variant>"), F.array().cast("array<variant>"))
    poi_text = F.array_join(F.transform(pois, lambda p: _text_at(p, "$.tag")), "")
    ok = (F.size(replies) == 1) & (F.trim(F.try_variant_get(reply, "$.status", "string")) == "0")
    return F.when(F.coalesce(ok, F.lit(False)), F.when(business != "", business).otherwise(poi_text)).otherwise(F.lit(""))


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """(lat, long, business) for every stored reply."""
    return responses.select("lat", "long", business_from_reply(F.col("body")).alias("business"))


def business_dictionary(log: DataFrame, responses: DataFrame, precision: int = 12) -> DataFrame:
    """Geohash -> district text for every distinct in-box coordinate of the log.

    A coordinate takes the text of every reply with identical lat/long text,
    or '' without one; each cell keeps the greatest text of its coordinates.
    """
    coords = distinct_coordinates(log)
    parsed = parse_geocoder_responses(responses)
    matched = coords.join(parsed, ["lat", "long"], "left").select(
        "lat", "long", F.coalesce("business", F.lit("")).alias("business")
    )
    cells = with_geohash(matched, precision)
    return cells.groupBy("geohash").agg(F.max("business").alias("business"))


def refresh_business_dictionary(dictionary: DataFrame, replies: DataFrame, precision: int = 12) -> DataFrame:
    """``dictionary`` (geohash, business) with newer geocoder replies merged in.

    A cell takes the newest non-empty district among its replies (replied_at,
    then reply_id); failed and empty replies never erase one. Replies outside
    the dictionary box are ignored. Merging the same replies again changes
    nothing.
    """
    inside = with_geohash(replies.where(in_dictionary_box()), precision)
    parsed = inside.select("geohash", "replied_at", "reply_id", business_from_reply(F.col("body")).alias("_text"))
    newest = parsed.groupBy("geohash").agg(
        F.max(F.when(F.col("_text") != "", F.struct("replied_at", "reply_id", "_text")))["_text"].alias("_new"))
    merged = dictionary.select("geohash", "business").join(newest, "geohash", "full")
    return merged.select("geohash", F.coalesce("_new", "business", F.lit("")).alias("business"))


def coordinates_to_geocode(log: DataFrame, responses: DataFrame) -> DataFrame:
    """In-box coordinates with no stored reply of any content."""
    return distinct_coordinates(log).join(
        responses.select("lat", "long"), ["lat", "long"], "left_anti"
    )


def lookup_business(log: DataFrame, dictionary: DataFrame, precision: int = 12) -> DataFrame:
    """In-box events (tagging box) with their geohash and district ('' if unknown)."""
    inside = with_geohash(log.where(in_tagging_box()), precision)
    joined = inside.join(dictionary, "geohash", "left")
    return joined.withColumn("business", F.coalesce("business", F.lit("")))


def geohash_cell_activity(log: DataFrame, precision: int = 6) -> DataFrame:
    """Events and distinct devices per geohash cell of the dictionary box."""
    inside = with_geohash(log.where(in_dictionary_box()), precision, out="cell")
    return inside.groupBy("cell").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(primary_user_id()).alias("devices"),
    )


def _per_coordinate(log: DataFrame, dictionary: DataFrame, sums: list[Column],
                    extra_keys: list[Column] | None = None) -> DataFrame:
    """Tagging-box rows summed per stored coordinate (and ``extra_keys``), with the
    district of each coordinate's cell; only coordinates with a district remain.

    Summing before the lookup means the dictionary join sees one row per
    coordinate, however many events share it.
    """
    inside = log.where(in_tagging_box())
    keys = [F.col("lat"), F.col("long"), *(extra_keys or [])]
    per_coord = inside.groupBy(*keys).agg(*sums)
    located = with_geohash(per_coord).join(dictionary, "geohash", "inner")
    return located.where(F.col("business") != "")


def kpi_by_business(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Funnel measures per non-empty business district of the event's cell."""
    flags = kpi_flag_columns("exclusive")
    with_flags = log.withColumns({m: flags[m] for m in KPI_COLUMNS})
    located = _per_coordinate(with_flags, dictionary, kpi_sum_columns())
    return located.groupBy("business").agg(*kpi_sum_columns())


def district_device_reach(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Events and distinct devices per non-empty business district."""
    located = _per_coordinate(log, dictionary, [F.count(F.lit(1)).alias("n")],
                              [primary_user_id().alias("user_key")])
    return located.groupBy("business").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count_distinct("user_key").alias("devices"),
    )
