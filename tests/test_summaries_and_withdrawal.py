"""Daily summaries, tag sets and withdrawn IDs against exact results, on rows made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.functions.ids import all_user_ids
from adpulse.operators import summaries as ops
from adpulse.operators.tag_sets import frequent_tag_sets
from adpulse.operators.withdrawal import without_ids
from adpulse.plans import summaries
from adpulse.plans.identity import id_components, withdraw_device_ids
from adpulse.sources.stores import Store
from tests.factories import log_frame
from tests.helpers import rows_of, write_tables

WON = {"iseffective": 1, "isbilling": 1, "iswin": 1}
NAMES = "appid string, appname string"


def test_prices_are_right_within_a_percent_of_rank(spark, scratch_dir):
    rng, prices, rows = random.Random(1), defaultdict(list), []
    for _ in range(30_000):
        day, slot = rng.choice(["2026-11-01", "2026-11-02", "2026-11-03", ""]), rng.choice([1, 1, 1, 2])
        price = rng.choice([0.0, 500.0, rng.lognormvariate(6, 2)])
        rows.append(WON | {"adspacetype": slot, "winprice": price, "requestdate": day and f"{day} 10:00:00"})
        prices[day, slot].append(price / 1000.0)
    log = log_frame(spark, [*rows, {"adspacetype": 9, "winprice": 1.0}])
    names = spark.createDataFrame([], NAMES)
    # Each day is added by itself, and again in vain.
    for _ in range(2):
        for day in ("2026-11-01", "2026-11-02", "2026-11-03", ""):
            summaries.add_to_summaries(spark, scratch_dir, f"day {day}", log.where(F.substring("requestdate", 1, 10) == day), names)
    for days in (None, ["2026-11-01"], ["2026-11-01", "2026-11-03"]):
        got = summaries.win_price_quantiles(spark, "unread", scratch_dir, days and [datetime.date.fromisoformat(d) for d in days]).collect()
        assert sorted((r.adspacetype, r.percent) for r in got) == sorted(itertools.product((1, 2), ops.PERCENTS))
        for r in got:
            every = [p for (day, slot), ps in prices.items() if slot == r.adspacetype and (days is None or day in days) for p in ps]
            assert r.wins == len(every)
            assert sum(p <= r.price for p in every) >= (r.percent - 1) / 100 * len(every)
            assert sum(p >= r.price for p in every) >= (99 - r.percent) / 100 * len(every)


def test_retention_is_close_to_exact_counts(spark):
    rng, days = random.Random(2), defaultdict(set)
    rows = [(rng.choice("ab"), rng.choice([1, 2, 5]), rng.randrange(40_000)) for _ in range(60_000)] + [("c", 1, 1), ("c", 2, 2)]
    log = log_frame(spark, [{"appid": a, "imei": str(i), "requestdate": f"2026-11-0{d} 00:00:00"} for a, d, i in rows] + [{"appid": "a", "imei": "x"}])
    for app, day, device in rows:
        days["Both" if app in "ab" else "c", day].add(device)
    names = spark.createDataFrame([("a", "Both"), ("b", "Both")], NAMES)
    got = ops.device_retention(ops.device_summaries(log, names)).collect()
    assert {(r.appname, r.day.day, r.later_day.day) for r in got} == {("Both", 1, 2), ("Both", 1, 5), ("Both", 2, 5), ("c", 1, 2)}
    for r in got:
        first, later = days[r.appname, r.day.day], days[r.appname, r.later_day.day]
        for estimate, exact in ((r.devices, first), (r.returned, first & later), (r.lost, first - later)):
            assert abs(estimate - len(exact)) <= 0.05 * len(first | later)


def test_tag_sets_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(6)] + ["stop"]
    rows = [{"imei": "1", "provincename": rng.choice("PQ"), "client": rng.choice([1, 2]),
             "keywords": "|".join(rng.choices(words, k=rng.randrange(9)))} for _ in range(150)] + [{"provincename": "P"}]
    rows.append({"imei": "2", "keywords": "|".join(f"k{i:03d}" for i in range(200))})
    empty = spark.createDataFrame([], "geohash string, business string")
    stops = spark.createDataFrame([("stop",)], "word string")
    got = frequent_tag_sets(log_frame(spark, rows), spark.createDataFrame([], NAMES), stops, empty, min_percent=10).collect()
    counts = Counter()
    for r in rows:
        if "imei" in r:
            tags = {"LC00", f"D0001000{r.get('client') or 4}", "D00020005", "D00030004", *(f"ZP{p}" for p in r.get("provincename", ""))}
            tags |= {f"k{w}" for w in r["keywords"].split("|") if w.startswith("word")}
            counts.update(s for n in range(2, len(tags) + 1) for s in itertools.combinations(sorted(tags), n))
    assert {tuple(r.tags): r.events for r in got} == {s: n for s, n in counts.items() if 10 * n >= 151}
    assert frequent_tag_sets(log_frame(spark, []), spark.createDataFrame([], NAMES), stops, empty).count() == 0


def test_withdrawn_ids_leave_log_profiles_and_persons(spark, scratch_dir):
    rows = [{"imei": "a", "mac": "m"}, {"imei": "b", "mac": "m"}, {"imei": "b", "idfa": "i"}, {"imei": "w", "idfa": "i", "openudid": "o"},
            {"imei": "w"}, {"imei": "z", "mac": "y"}, {"imei": "m"}] * 2
    write_tables(spark, scratch_dir, {
        "ad_log": log_frame(spark, rows), "app_dict_csv": spark.createDataFrame([], "line_no long, line string"),
        "stopwords": spark.createDataFrame([], "word string"),
        "geocoder_responses": spark.createDataFrame([], "lat string, long string, body string")})
    folder, gone = f"{scratch_dir}/store", spark.createDataFrame([("MC#m",), ("IM#w",), ("IM#none",), ("IM#w",)], "id string")
    assert rows_of(withdraw_device_ids(spark, scratch_dir, gone.limit(0), folder)) == rows_of(id_components(spark, scratch_dir))
    want = {"IM#a": "IM#a", "IM#b": "ID#i", "ID#i": "ID#i", "OU#o": "ID#i", "IM#z": "IM#z", "MC#y": "IM#z", "IM#m": "IM#m"}
    for _ in range(2):
        assert {r.id: r.person_key for r in withdraw_device_ids(spark, scratch_dir, gone, folder).collect()} == want
    store = Store(spark, folder)
    log = store.read("log")
    assert log.count() == len(rows) and {i for r in log.select(all_user_ids().alias("ids")).collect() for i in r.ids} == set(want)
    assert {r.user_key for r in store.read("profiles").collect()} == {"IM#a", "IM#b", "IM#z", "IM#m"}
    assert rows_of(without_ids(log, gone)) == rows_of(log)
