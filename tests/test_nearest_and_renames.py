"""Districts of nearest places against all pairs, and app names that change, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.geohash import add_geohash, cell_centre
from adpulse.operators.nearest import EARTH_RADIUS, nearest_places
from adpulse.plans.dictionaries import event_app_names_at_time
from tests.factories import log_frame
from tests.helpers import write_tables


def metres(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    chord = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(chord))


def centres(df):
    lat, lon = cell_centre(F.col("geohash"))
    return {r.geohash: (r.la, r.lo) for r in df.select("geohash", lat.alias("la"), lon.alias("lo")).distinct().collect()}


def nearest_by_hand(cells, places, farthest=20_000.0):
    """(metres, geohash) of the nearest place of each cell, or None."""
    near = {c: min((metres(at, p), name) for name, p in places.items()) for c, at in cells.items()}
    return {c: n if n[0] <= farthest else None for c, n in near.items()}


def test_nearest_places_equal_all_pairs(spark):
    rng = random.Random(1)
    # Clusters of every density, from a few centimetres to beyond the largest distance, near and far from the equator.
    points = [(lat + rng.uniform(-1, 1) * size, min(lon + rng.uniform(-1, 1) * size, 180.0))
              for lat, lon in ((15.1, 65.1), (54.9, 134.9), (0.0, 0.0), (-33.0, 151.0), (84.0, 20.0), (30.6, 104.1))
              for size in (1e-6, 1e-4, 0.01, 0.1, 1.0) for _ in range(16)]
    df = add_geohash(spark.createDataFrame(points, "lat double, lon double"), F.col("lat"), F.col("lon")).select("geohash").distinct()
    cells = df.where(F.xxhash64("geohash") % 3 != 0)
    places = df.where(F.xxhash64("geohash") % 4 == 0).withColumn("business", F.concat(F.lit("at "), "geohash"))
    got = {r.geohash: r for r in nearest_places(cells, places).collect()}
    want = nearest_by_hand(centres(cells), centres(places))
    assert set(got) == {c for c, n in want.items() if n} and 50 < len(got) < len(want)
    for cell, row in got.items():
        assert row.metres == pytest.approx(want[cell][0], abs=1e-3) and row.business == f"at {want[cell][1]}"
    assert nearest_places(cells, places.limit(0)).count() == nearest_places(cells.limit(0), places).count() == 0


def test_names_hold_from_their_time_on(spark, scratch_dir):
    named = [("01 10:00:00", "A"), ("01 12:00:00", "B"), ("01 12:00:00", "C"), ("03 09:00:00", "A"), ("04 00:00:00", None)]
    asked = {"01 09:59:59": "Dict", "01 11:00:00": "A", "01 12:00:00": "C", "02 23:00:00": "C", "03 08:59:59": "C",
             "03 09:00:00": "A", "09 00:00:00": "A", "x": "Dict"}
    rows = [{"appid": "7", "appname": n, "requestdate": f"2026-11-{t}", "sessionid": "named"} for t, n in named]
    rows += [{"appid": "7", "requestdate": f"2026-11-{t}", "sessionid": t} for t in asked]
    rows += [{"appid": "8", "requestdate": "2026-11-01 10:00:00", "sessionid": "other"}, {"sessionid": "none"}]
    random.Random(2).shuffle(rows)
    write_tables(spark, scratch_dir, {"ad_log": log_frame(spark, rows * 2), "app_dict_tsv": spark.createDataFrame(
        [(1, "0\tDict\t2\t3\t7")], "line_no long, line string")})
    got = event_app_names_at_time(spark, scratch_dir).collect()
    assert len(got) == 2 * len(rows)
    names = {r.sessionid: r.resolved_name for r in got if r.sessionid != "named"}
    assert names == asked | {"other": "8", "none": "未知"}
