"""The nearest known place of each event: a spatial join over neighbouring cells.

Places and events are first reduced to their distinct 12-character geohash cells.
The search radius grows step by step, each time eight times as far. A step cuts the
globe into bands of latitude as wide as its radius, and each band into cells at
least that wide. All places within the radius lie in the few cells that the circle
around the event touches, so the nearest of them is the nearest of all, and the
event is done. Only events without a place that near go on to the next step. Where
places are dense, events are done at a small radius and meet few places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geohash import cell_centre
from adpulse.operators.geo import in_tagging_box, with_geohash
from adpulse.sources.tables import keep

EARTH_RADIUS = 6_371_000.0
MAX_METRES = 20_000.0
STEPS = 5
GROWTH = 8
# Cells and circles are a little larger than needed, so that rounding loses no place.
SLACK = 1 + 1e-9


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of points given in degrees."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    half = lambda a, b: F.pow(F.sin((b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(lat1) * F.cos(lat2) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _band(lat: Column, height: float) -> Column:
    return F.floor(lat / height)


def _width(band: Column, height: float) -> Column:
    """Degrees of longitude of a band's cells: at least ``height`` degrees of arc everywhere in it."""
    farthest = F.greatest(F.abs(band), F.abs(band + 1)) * height
    return F.lit(height) / F.greatest(F.cos(F.radians(farthest)), F.lit(height / 360))


def _touched_cells(cells: DataFrame, metres: float) -> DataFrame:
    """``cells`` once for each (band, column) that the circle of ``metres`` around them touches."""
    arc = metres / EARTH_RADIUS * SLACK
    height = math.degrees(arc)
    # How far the circle reaches east and west; near a pole it goes all around.
    share = F.lit(math.sin(arc)) / F.cos(F.radians("lat"))
    reach = F.when(share < 1, F.degrees(F.asin(F.least(share, F.lit(1.0)))) * SLACK).otherwise(360.0)
    bands = cells.withColumn("reach", reach).withColumn("band", F.explode(F.sequence(
        _band(F.col("lat") - height, height), _band(F.col("lat") + height, height))))
    width = _width(F.col("band"), height)
    return bands.withColumn("column", F.explode(F.sequence(
        F.floor((F.col("lon") - F.col("reach")) / width), F.floor((F.col("lon") + F.col("reach")) / width)))).drop("reach")


def nearest_places(cells: DataFrame, places: DataFrame, max_metres: float = MAX_METRES) -> DataFrame:
    """(geohash, business, metres) of every distinct cell with a place at most ``max_metres`` away.

    ``cells`` has distinct 12-character geohashes; ``places`` (geohash, business)
    are the known ones. Both lie at the centres of their cells. Of equally near
    places the smallest geohash counts. Circles aren't continued across the
    180th meridian. Cells and places are read from written tables, so a cell
    with very many of them is split in the join.
    """
    def located(rows: DataFrame, *columns: str) -> DataFrame:
        lat, lon = cell_centre(F.col("geohash"))
        return rows.select("geohash", *columns, lat.alias("lat"), lon.alias("lon"))

    known = keep(located(places, "business"), "known-places")
    rest, found = keep(located(cells), "cells-to-locate"), None
    for step in reversed(range(STEPS)):
        metres = max_metres / GROWTH ** step
        height = math.degrees(metres / EARTH_RADIUS * SLACK)
        band = _band(F.col("lat"), height)
        gridded = known.select(
            F.col("geohash").alias("place"), "business", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"),
            band.alias("band"), F.floor(F.col("lon") / _width(band, height)).alias("column"))
        pairs = _touched_cells(rest, metres).join(gridded, ["band", "column"]).withColumn(
            "metres", metres_between(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon"))).where(F.col("metres") <= metres)
        near = keep(pairs.groupBy("geohash").agg(F.min(F.struct("metres", "place", "business")).alias("near")), "near-places")
        found = near if found is None else found.unionByName(near)
        if step:
            rest = keep(rest.join(near, "geohash", "left_anti"), "cells-to-locate")
    return found.select("geohash", "near.business", "near.metres")


def nearest_district(log: DataFrame, dictionary: DataFrame, max_metres: float = MAX_METRES) -> DataFrame:
    """Events of the tagging box with ``business`` and ``metres`` of the nearest known district.

    Places without a district don't count. Events without a known one within
    ``max_metres`` have '' and NULL.
    """
    events = with_geohash(log.where(in_tagging_box()))
    near = keep(nearest_places(events.select("geohash").distinct(), dictionary.where(F.col("business") != ""), max_metres), "nearest-districts")
    return events.join(near, "geohash", "left").withColumn("business", F.coalesce("business", F.lit("")))
