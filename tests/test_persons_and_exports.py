"""Trusted persons, advertiser reach, profile text and dictionary refresh, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.errors import AnalysisException

from adpulse.operators.geo import refresh_business_dictionary, with_geohash
from adpulse.plans.identity import advertiser_reach_frequency, trusted_person_ids
from adpulse.session import jdbc_url
from adpulse.sources.sinks import read_jdbc
from tests.factories import log_frame
from tests.helpers import write_tables

PLACEHOLDER = "02:00:00:00:00:00"
SHOWN = {"requestmode": 2, "iseffective": 1, "advertisersid": 5}


@pytest.fixture()
def devices(spark, scratch_dir):
    """120 devices that share a placeholder MAC, and some with hashed IDs."""
    md5, sha1 = hashlib.md5(b"One").hexdigest(), hashlib.sha1(b"One").hexdigest()
    rows = [{"mac": PLACEHOLDER, "imei": f"d{i:03d}"} for i in range(120)]
    rows += [{"mac": PLACEHOLDER, "imei": "d000", "idfa": "f"}, SHOWN | {"mac": PLACEHOLDER, "idfa": "f"},
             SHOWN | {"imei": "d000"}, SHOWN | {"imei": "d000"}, SHOWN | {"mac": PLACEHOLDER},
             SHOWN | {"imei": "One"}, {"imeimd5": md5.upper(), "openudid": "o"}, {"imeimd5": md5}, {"imeisha1": sha1},
             {"macmd5": md5}, {"idfasha1": "AB"}, {"idfasha1": "ab"}, SHOWN | {"openudid": "o", "advertisersid": 0}]
    write_tables(spark, scratch_dir, {"ad_log": log_frame(spark, rows)})
    return scratch_dir, md5, sha1


def test_trusted_persons(spark, devices):
    folder, md5, sha1 = devices
    got = {r.id: r.person_key for r in trusted_person_ids(spark, folder).collect()}
    assert f"MC#{PLACEHOLDER}" not in got and len(got) == 120 + 9
    assert got["IM#d000"] == got["ID#f"] == "ID#f" and got["IM#d001"] == "IM#d001"
    one = {"IM#One", f"IMM#{md5.upper()}", f"IMM#{md5}", f"IMS#{sha1}", "OU#o"}
    assert {i for i, p in got.items() if p == "IM#One"} == one
    assert got[f"MCM#{md5}"] == f"MCM#{md5}" and got["IDS#ab"] == got["IDS#AB"] == "IDS#AB"


def test_advertiser_reach_is_published_once(spark, devices):
    folder = devices[0]
    report = advertiser_reach_frequency(spark, folder, f"{folder}/report", "REACH_CASE")
    want = [(0, 1, 1), (5, 1, 1), (5, 3, 1)]
    assert sorted(map(tuple, report.collect())) == want
    assert sorted(map(tuple, read_jdbc(spark, jdbc_url(spark), "REACH_CASE").collect())) == want
    lines = [json.loads(r.value) for r in spark.read.text(f"{folder}/report").collect()]
    assert sorted((x["advertisersid"], x["frequency"], x["persons"]) for x in lines) == want
    for path, table in ((f"{folder}/report", "REACH_OTHER"), (f"{folder}/other", "REACH_CASE")):
        with pytest.raises(AnalysisException):
            advertiser_reach_frequency(spark, folder, path, table)
    assert read_jdbc(spark, jdbc_url(spark), "REACH_CASE").count() == spark.read.text(f"{folder}/report").count() == 3


def test_dictionary_refresh(spark):
    body = lambda name: json.dumps({"status": 0, "result": {"business": name}})
    cell = {c: with_geohash(spark.createDataFrame([c], "lat string, long string")).first().geohash
            for c in (("30", "100"), ("31", "100"), ("32", "100"), ("33", "100"))}
    a, b, c, d = cell.values()
    stored = spark.createDataFrame([(a, "old"), (b, "kept"), (d, "same")], "geohash string, business string")
    replies = spark.createDataFrame([
        (1, "30", "100", 9, body("first")), (2, "30.00", "100", 9, body("tie")), (3, "30", "100", 10, body("")),
        (4, "3.1E1", "100", 9, '{"status": 2}'), (5, "32", "100", 1, "broken"), (6, "80", "100", 1, body("outside")),
        (7, "x", "100", 1, body("junk"))], "reply_id long, lat string, long string, replied_at long, body string")
    merged = refresh_business_dictionary(stored, replies)
    want = {a: "tie", b: "kept", c: "", d: "same"}
    assert {r.geohash: r.business for r in merged.collect()} == want and merged.count() == 4
    assert {r.geohash: r.business for r in refresh_business_dictionary(merged, replies).collect()} == want
