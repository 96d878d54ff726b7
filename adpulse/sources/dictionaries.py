"""App dictionaries and the stop-word list.

Dictionary files are line-numbered text. A line is split at every separator
with no quoting, and a line with too few fields never contributes. When an
app id appears on several lines the latest line (largest ``line_no``) wins;
``max_by`` picks it inside one partial-then-final aggregate, so repeated ids
never multiply rows of the tables the dictionary is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report layout: tab-separated, name in field 1, app id in field 4.
TSV_LAYOUT = {"separator": "\t", "min_fields": 5, "id_field": 4, "name_field": 1}
# Tagging layout: comma-separated, name in field 0, app id in field 4.
CSV_LAYOUT = {"separator": ",", "min_fields": 6, "id_field": 4, "name_field": 0}


def dictionary_entries(lines: DataFrame, separator: str, min_fields: int,
                       id_field: int, name_field: int) -> DataFrame:
    """Every kept line as (line_no, appid, appname), verbatim."""
    pattern = "\t" if separator == "\t" else "[" + separator + "]"
    fields = lines.select("line_no", F.split("line", pattern, -1).alias("f"))
    kept = fields.where(F.size("f") >= min_fields)
    return kept.select(
        "line_no",
        F.get("f", id_field).alias("appid"),
        F.get("f", name_field).alias("appname"),
    )


def app_dictionary(lines: DataFrame, separator: str, min_fields: int,
                   id_field: int, name_field: int) -> DataFrame:
    """One (appid, appname) per app id; the line with the largest line_no wins."""
    entries = dictionary_entries(lines, separator, min_fields, id_field, name_field)
    return entries.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def app_dictionary_tsv(lines: DataFrame) -> DataFrame:
    return app_dictionary(lines, **TSV_LAYOUT)


def app_dictionary_csv(lines: DataFrame) -> DataFrame:
    return app_dictionary(lines, **CSV_LAYOUT)


def app_name_conflicts(lines: DataFrame) -> DataFrame:
    """App ids the report-layout dictionary names in more than one way."""
    entries = dictionary_entries(lines, **TSV_LAYOUT)
    grouped = entries.groupBy("appid").agg(
        F.array_sort(F.collect_set("appname")).alias("names"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.where(F.size("names") >= 2)


def stopword_set(words: DataFrame) -> DataFrame:
    """Distinct stop words, matched exactly (case and spaces count)."""
    return words.select("word").where(F.col("word").isNotNull()).distinct()
