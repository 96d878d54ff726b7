"""Reports over one small log made up for the tests, with results worked out by hand."""

from __future__ import annotations

import pytest

from adpulse.plans import dictionaries, identity, profiles, quality
from tests.factories import log_frame
from tests.helpers import write_tables

IDS = ["imei", "mac", "idfa", "androidid", "openudid", "imeimd5", "macmd5", "idfamd5", "androididmd5", "openudidmd5",
       "imeisha1", "macsha1", "idfasha1", "androididsha1", "openudidsha1"]
PREFIXES = ["IM#", "MC#", "ID#", "AD#", "OU#", "IMM#", "MCM#", "IDM#", "ADM#", "OUM#", "IMS#", "MCS#", "IDS#", "ADS#", "OUS#"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    twice = {"sessionid": "1", "appname": "Game", "appid": "1", "provincename": "P", "cityname": "C", "ispname": "未知",
             "networkmannername": None, "lat": "30", "long": "100", "imei": "1", "keywords": "news|news",
             "requestdate": "2026-11-01 00:00:00"}
    rows = [
        twice, twice,
        {"sessionid": "3", "appid": "7", "provincename": "P", "ispname": "其他", "networkmannername": "未知", "lat": "30.0",
         "long": "100", "imei": "1", "mac": "m", "keywords": "news", "requestdate": "2026-02-30 00:00:00"},
        {"sessionid": "4", "appname": None, "appid": "8", "provincename": "Q", "ispname": "移动", "networkmannername": "其他",
         "lat": "40", "long": "110", "mac": "m"},
        {"sessionid": "5", "ispname": "移动", "networkmannername": "WIFI", "lat": "x", "long": "100"},
        {"sessionid": "6", "appid": "9", "networkmannername": "Wifi", "lat": "40", "long": "135", "imei": "2", "keywords": "news"},
        {"sessionid": "7", "appid": "9", "lat": "40", "long": "110"}]
    path = str(tmp_path_factory.mktemp("reports"))
    lines = "line_no long, line string"
    write_tables(spark, path, {
        "ad_log": log_frame(spark, [{"requestmode": 1, "processnode": 1} | r for r in rows]),
        "app_dict_tsv": spark.createDataFrame([(1, "x\tSeven\tx\tx\t7"), (2, "x\t\tx\tx\t8")], lines),
        "app_dict_csv": spark.createDataFrame([(1, "Seven,x,x,x,7,x")], lines),
        "app_store": spark.createDataFrame([("7", "Sieben"), ("8", "")], "appid string, appname string"),
        "stopwords": spark.createDataFrame([("the",)], "word string"),
        "geocoder_responses": spark.createDataFrame(
            [("30", "100", '{"status": 0, "result": {"business": "a,b"}}'), ("40", "110", "")],
            "lat string, long string, body string")})
    return path


def test_all_ids_in_priority_order(spark, tmp_path):
    rows = [{c: c for c in IDS[i:]} | {"sessionid": str(i)} for i in range(15)]
    write_tables(spark, str(tmp_path), {"ad_log": log_frame(spark, [*rows, {}])})
    full = [p + c for p, c in zip(PREFIXES, IDS, strict=True)]
    assert {int(r.sessionid): r.ids for r in identity.event_all_ids(spark, str(tmp_path)).collect()} == {
        i: full[i:] for i in range(15)}
    assert {int(r.sessionid): r.user_key for r in profiles.event_primary_ids(spark, str(tmp_path)).collect()} == dict(enumerate(full))


@pytest.mark.parametrize(("job", "requests"), [
    (identity.kpi_by_person, {("IM#1",): 4, ("IM#2",): 1}),
])
def test_requests_per_group(spark, folder, job, requests):
    rows = job(spark, folder).collect()
    keys = rows[0].__fields__.index("raw_requests")
    assert {tuple(r)[:keys]: r.raw_requests for r in rows} == requests and len(rows) == len(requests)


@pytest.mark.parametrize(("job", "rows"), [
    (dictionaries.unknown_app_ids, [("9", 2)]),
    (identity.component_size_distribution, [(1, 1), (2, 1)]),
    (identity.event_person_keys, [("1", "IM#1", "IM#1"), ("1", "IM#1", "IM#1"), ("3", "IM#1", "IM#1"),
                                  ("4", "MC#m", "IM#1"), ("6", "IM#2", "IM#2")]),
    (quality.ad_log_quality_report, [("bad_requestdate", 5), ("empty_appid", 1), ("extra_copy", 1), ("no_device_id", 2),
                                     ("null_value", 3), ("outside_box", 2)]),
])
def test_whole_results(spark, folder, job, rows):
    assert sorted(map(tuple, job(spark, folder).collect())) == rows
