"""Job results worked out by hand on small logs made up for the tests."""

from __future__ import annotations

import datetime
import itertools

from pyspark.sql import functions as F

from adpulse.operators.geo import business_from_reply
from adpulse.operators.identity import update_components
from adpulse.operators.quality import duplicate_rows, quality_report
from adpulse.plans import quality, streams
from tests.factories import log_frame


def _log_folder(spark, folder, rows, files=3):
    log_frame(spark, rows).repartition(files).write.parquet(f"{folder}/ad_log.parquet")
    return folder


def test_streams_read_every_part_file_and_keep_late_rows(spark, scratch_dir):
    request = {"requestmode": 1, "processnode": 1, "provincename": "P", "cityname": "C", "imei": "1"}
    rows = [request | {"requestdate": f"2026-03-11 02:{m:02d}:00"} for m in range(20)]
    rows.append(request | {"requestdate": "2099-01-01 00:00:00"})
    folder = _log_folder(spark, scratch_dir, rows)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = {r.window_start: r.raw_requests for r in streams.hourly_kpi_stream(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == {datetime.datetime(2026, 3, 11, 2): 20, datetime.datetime(2099, 1, 1): 1}
    assert [r.raw_requests for r in streams.stream_kpi_by_region(spark, folder).collect()] == [21]
    assert streams.stream_id_components(spark, folder).count() == 1


def test_geocoder_replies_are_read_strictly(spark):
    good = '{"status":0,"result":{"business":"A,B","pois":[{"tag":"x"}]}}'
    cases = {
        good: "A,B",
        good + " trailing": "", good + "," + good: "", good.replace('"', "'"): "", good[:-1]: "", "": "", "null": "",
        '{"status":0,"result":{"business":123,"pois":[{"tag":"x"},{"tag":5},{"tag":"y"},{}]}}': "xy",
        '{"status":0,"result":{"business":{"a":1}}}': "", '{"status":1,"result":{"business":"A"}}': ""}
    rows = spark.createDataFrame(list(cases.items()), "body string, expected string")
    for row in rows.select("body", "expected", business_from_reply(F.col("body")).alias("got")).collect():
        assert row.got == row.expected, row.body


def test_duplicates_compare_all_columns(spark):
    rows = [{"sessionid": "a", "appid": "1"}] * 3 + [{"sessionid": "a", "appid": "2"}] + [
        {"sessionid": "b", "appname": None}] * 2
    log = log_frame(spark, rows)
    assert sorted((r.sessionid, r.copies) for r in duplicate_rows(log).collect()) == [("a", 3), ("b", 2)]
    assert {r.check: r.rows for r in quality_report(log).collect()}["extra_copy"] == 3


def test_small_regions_are_counted_closely(spark, scratch_dir):
    rows = [{"provincename": f"P{p}", "imei": f"{p}-{d}"} for p, d in itertools.product(range(200), range(15))]
    folder = _log_folder(spark, scratch_dir, rows)
    assert {round(r.devices) for r in quality.approx_devices_by_region(spark, folder).collect()} == {15}


def test_updates_join_persons_without_their_members(spark):
    kind = "id string, person_key string"
    stored = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "c"), ("x", "x")], kind)
    edges = spark.createDataFrame([("b", "d"), ("n", "x"), ("p", "q")], "src string, dst string")
    got = {r.id: r.person_key for r in update_components(stored, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "n", "n": "n", "p": "p", "q": "p"}
