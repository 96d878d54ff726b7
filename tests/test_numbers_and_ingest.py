"""Reading numbers by the collectors' Java rules, and ingest of raw lines."""

from __future__ import annotations

import pytest

from adpulse.functions.numbers import java_double, java_int


@pytest.mark.parametrize("text,expected", [
    ("7", 7), ("+7", 7), ("-7", -7), ("", 0), (" 7", 0), ("7.0", 0), ("x", 0),
    ("2147483647", 2147483647), ("2147483648", 0), ("-2147483648", -2147483648), ("7\n", 0), (None, 0),
])
def test_int_fields(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(java_int("t")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    (" 1.5", 1.5), ("1e3", 1000.0), ("1.5d", 1.5), ("2F", 2.0), ("", 0.0), ("inf", 0.0),
    ("Infinity", float("inf")), ("-Infinity", float("-inf")), ("12.5", 12.5), (".5", 0.5), ("5.", 5.0),
    ("1.5\r", 1.5), ("abc", 0.0), ("1,5", 0.0), (None, 0.0),
])
def test_double_fields(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(java_double("t")).first()[0] == expected


def test_nan_field(spark):
    df = spark.createDataFrame([("NaN",)], "t string")
    value = df.select(java_double("t")).first()[0]
    assert value != value


def _raw(spark, lines):
    rows = [("f.log", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_coerce_numeric_columns(spark):
    from adpulse.functions.numbers import coerce_numeric_columns

    df = spark.createDataFrame([("7", "1e3", "x"), (" 7", "1.5d", "+3")], "a string, b string, c string")
    rows = coerce_numeric_columns(df, {"a": "int", "b": "double", "c": "int"}).collect()
    assert [tuple(r) for r in rows] == [(7, 1000.0, 0), (0, 1.5, 3)]
