"""Click attribution and the click-probability model, on logs made up for the tests."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from adpulse.plans.clicks import click_attribution, click_probability_model
from tests.factories import log_frame
from tests.helpers import write_tables

SHOWN = {"requestmode": 2, "iseffective": 1}
CLICKED = {"requestmode": 3, "iseffective": 1}


def _at(text):
    return datetime.datetime.fromisoformat(text)


def test_clicks_take_the_last_impression(spark, scratch_dir):
    night, before, after = "2018-03-11 01:59:50", "2018-03-11 03:00:10", "2018-03-11 05:00:00"
    rows = [
        SHOWN | {"sessionid": "a", "requestdate": "2018-03-11 01:00:00"}, SHOWN | {"sessionid": "a", "requestdate": night},
        SHOWN | {"sessionid": "a", "requestdate": after}, SHOWN | {"sessionid": "a", "requestdate": night},
        CLICKED | {"sessionid": "a", "requestdate": before}, CLICKED | {"sessionid": "a", "requestdate": before},
        CLICKED | {"sessionid": "a", "requestdate": after}, CLICKED | {"sessionid": "A", "requestdate": after},
        SHOWN | {"requestdate": night}, CLICKED | {"requestdate": night},
        CLICKED | {"sessionid": "a", "requestdate": "2018-02-30 00:00:00"},
        {"requestmode": 2, "sessionid": "b", "requestdate": night}, CLICKED | {"sessionid": "b", "requestdate": night}]
    write_tables(spark, scratch_dir, {"ad_log": log_frame(spark, rows)})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks went forward that night
    try:
        got = [tuple(r) for r in click_attribution(spark, scratch_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(got, key=str) == sorted([
        ("a", _at(before), _at(night), 3620), ("a", _at(before), _at(night), 3620), ("a", _at(after), _at(after), 0),
        ("A", _at(after), None, None), ("", _at(night), None, None), ("a", None, None, None),
        ("b", _at(night), None, None)], key=str)


def test_log_without_impressions(spark, scratch_dir):
    write_tables(spark, scratch_dir, {"ad_log": log_frame(spark, [{"imei": "1"}])})
    assert click_probability_model(spark, scratch_dir).count() == click_attribution(spark, scratch_dir).count() == 0
