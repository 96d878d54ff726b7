"""Dictionary readers, name resolution and the writers."""

from __future__ import annotations

import os

import pytest
from adpulse.sources.dictionaries import app_dictionary_csv, app_dictionary_tsv, app_name_conflicts
from adpulse.sources.sinks import (append_jdbc, ensure_jdbc_table, read_jdbc, write_jdbc, write_json_lines,
                                   write_parquet, write_profile_text, write_table_version)


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")


def test_tsv_dictionary_later_line_wins(spark):
    lines = _lines(spark, ["1\told\tc\tco\tA1\tv", "2\tfour\tfields\tA9", "", "3\tnew\tc\tco\tA1",
                           "4\t pad \tc\tco\tA2", "5\t\tc\tco\tA3"])
    got = {r.appid: r.appname for r in app_dictionary_tsv(lines).collect()}
    assert got == {"A1": "new", "A2": " pad ", "A3": ""}
    conflicts = [tuple(r) for r in app_name_conflicts(lines).collect()]
    assert conflicts == [("A1", ["new", "old"], 2)]


def test_csv_dictionary_has_no_quoting(spark):
    lines = _lines(spark, ['"x, y",t,c,1.0,A1,9', "n,t,c,1.0,A2,9", "short,t,c,1.0,A3"])
    got = {r.appid: r.appname for r in app_dictionary_csv(lines).collect()}
    assert got == {"1.0": '"x', "A2": "n"}


def test_jdbc_round_trips(spark):
    url = "jdbc:derby:memory:adpulse_tests;create=true"
    report = spark.createDataFrame([("省", "市", 3)], "provincename string, cityname string, ct bigint")
    write_jdbc(report, url, "COUNTS_A", "overwrite")
    write_jdbc(report, url, "COUNTS_A", "overwrite")
    assert [tuple(r) for r in read_jdbc(spark, url, "COUNTS_A").collect()] == [("省", "市", 3)]
    with pytest.raises(Exception):
        write_jdbc(report, url, "COUNTS_A", "errorifexists")
    ensure_jdbc_table(spark, report, url, "COUNTS_B")
    append_jdbc(report, url, "COUNTS_B")
    append_jdbc(report, url, "COUNTS_B")
    assert read_jdbc(spark, url, "COUNTS_B").count() == 2


def test_file_sinks(spark, scratch_dir):
    report = spark.createDataFrame([("a", 1)], "k string, n bigint")
    path = os.path.join(scratch_dir, "json")
    write_json_lines(report, path)
    assert spark.read.json(path).count() == 1
    with pytest.raises(Exception):
        write_json_lines(report, path)
    single = os.path.join(scratch_dir, "single")
    write_parquet(report, single)
    with pytest.raises(Exception):
        write_parquet(report, single)
    version = write_table_version(report, os.path.join(scratch_dir, "store"))
    assert spark.read.parquet(version).count() == 1
    profiles = spark.createDataFrame([("u", "b", 2), ("u", "a", 1), ("v", "z", 3)] +
                                     [("big", f"t{i:04d}", i) for i in range(500)],
                                     "user_key string, tag string, weight bigint")
    text = os.path.join(scratch_dir, "text")
    write_profile_text(profiles, text, "user_key")
    write_profile_text(profiles.repartition(5), text, "user_key")
    lines = sorted(r.value for r in spark.read.text(text).collect())
    big = "(big,List(" + ", ".join(f"(t{i:04d},{i})" for i in range(500)) + "))"
    assert lines == sorted([big, "(u,List((a,1), (b,2)))", "(v,List((z,3)))"])
