"""Geohash cells, service boxes and geocoder replies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.geohash import GEOHASH_ALPHABET, add_geohash
from adpulse.operators.geo import (business_dictionary, distinct_coordinates, lookup_business,
                                   parse_geocoder_responses)
from tests.factories import log_frame


def bisection(lat: float, lon: float, chars: int = 12) -> str:
    lat_r, lon_r, bits = [-90.0, 90.0], [-180.0, 180.0], []
    while len(bits) < 5 * chars:
        rng, v = (lon_r, lon) if len(bits) % 2 == 0 else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        bits.append(1 if v >= mid else 0)
        rng[0 if v >= mid else 1] = mid
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, 5 * chars, 5))


@pytest.mark.parametrize("lat,lon,cell", [
    (39.814435, 116.467523, "wx4f6rcpcuxe"), (39.658651, 116.745415, "wx518eekmk6u"),
    (57.64911, 10.40744, "u4pruydqqvj8"), (0.0, 0.0, "s00000000000"), (45.0, 135.0, "z00000000000"),
    (90.0, 180.0, "zzzzzzzzzzzz"), (-90.0, -180.0, "000000000000"),
])
def test_known_cells(spark, lat, lon, cell):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert add_geohash(df, F.col("lat"), F.col("lon")).first().geohash == cell


def test_matches_bisection_on_random_and_edge_points(spark):
    rng = random.Random(7)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1500)]
    for _ in range(1500):
        k = rng.randint(1, 30)
        lat = -90 + 180 * rng.randint(0, 2 ** k) / 2 ** k
        lon = -180 + 360 * rng.randint(0, 2 ** k) / 2 ** k
        points += [(lat, lon), (max(-90.0, lat - 1e-12), lon), (lat, max(-180.0, lon - 1e-13))]
    df = spark.createDataFrame(points, "lat double, lon double")
    out = add_geohash(df, F.col("lat"), F.col("lon"), precision=12).collect()
    assert all(r.geohash == bisection(r.lat, r.lon) for r in out)
    short = add_geohash(df.limit(50), F.col("lat"), F.col("lon"), precision=6).collect()
    assert all(r.geohash == bisection(r.lat, r.lon, 6) for r in short)


def test_out_of_range_is_null(spark):
    df = spark.createDataFrame([(91.0, 0.0), (0.0, -180.5), (None, 1.0)], "lat double, lon double")
    assert [r.geohash for r in add_geohash(df, F.col("lat"), F.col("lon")).collect()] == [None, None, None]


def test_boxes(spark):
    rows = [{"sessionid": s, "lat": la, "long": lo} for s, la, lo in [
        ("a", "15", "100"), ("b", "30", "65"), ("c", "55", "100"), ("d", "30", "135"),
        ("e", "30.0", "120"), ("f", "30.00", "120"), ("g", "abc", "120"), ("h", "", ""), ("i", None, "100")]]
    log = log_frame(spark, rows)
    coords = {(r.lat, r.long) for r in distinct_coordinates(log).collect()}
    assert coords == {("55", "100"), ("30.0", "120"), ("30.00", "120")}
    empty = spark.createDataFrame([], "geohash string, business string")
    tagged = {r.sessionid for r in lookup_business(log, empty).collect()}
    assert tagged == {"c", "d", "e", "f"}


# Made-up geocoder replies covering each branch of the reply layout.
REPLIES = [
    ("1", "1", '{"status":0,"result":{"business":"a,b","pois":[{"tag":"x"}]}}', "a,b"),
    ("2", "2", '{"status":0,"result":{"business":"","pois":[{"tag":"food"},{"tag":""},{"tag":"bank"}]}}', "foodbank"),
    ("3", "3", '{"status":0,"result":{"pois":[{"tag":"park"},{"name":"n"}]}}', "park"),
    ("4", "4", '{"status":302}', ""),
    ("5", "5", "", ""),
    ("6", "6", '{"status":0,"result":{"business":"trunc', ""),
    ("7", "7", '{"status":0,"result":{"business":"\\u91d1\\u5eb7"}}', "金康"),
    ("8", "8", '{"status":1,"result":{"business":"x"}}', ""),
]


def test_reply_parsing(spark):
    responses = spark.createDataFrame([r[:3] for r in REPLIES], "lat string, long string, body string")
    got = {r.lat: r.business for r in parse_geocoder_responses(responses).collect()}
    assert got == {r[0]: r[3] for r in REPLIES}


def test_dictionary_keeps_one_row_per_cell(spark):
    log = log_frame(spark, [{"lat": "30.0", "long": "120.0"}, {"lat": "30.00", "long": "120.00"},
                            {"lat": "31", "long": "121"}])
    responses = spark.createDataFrame(
        [("30.0", "120.0", '{"status":0,"result":{"business":"A"}}'),
         ("30.00", "120.00", '{"status":0,"result":{"business":"B"}}'),
         ("30.00", "120.00", '{"status":2}')], "lat string, long string, body string")
    rows = sorted(tuple(r) for r in business_dictionary(log, responses).collect())
    assert rows == [(bisection(30.0, 120.0), "B"), (bisection(31.0, 121.0), "")]
