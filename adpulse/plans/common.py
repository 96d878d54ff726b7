"""Shared steps of the jobs: side inputs and materialised outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.geo import business_dictionary
from adpulse.sources.dictionaries import app_dictionary_csv, app_dictionary_tsv, stopword_set
from adpulse.sources.sinks import append_jdbc, write_jdbc, write_json_lines, write_parquet
from adpulse.sources.stores import Store, files_key
from adpulse.sources.tables import path_exists, read_ad_log, read_table
from adpulse.session import jdbc_url, new_output_path, output_root, table_path


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_log(spark, data_dir)


def report_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """App dictionary of the report layout (one name per app id), written for lookups."""
    return materialise(spark, app_dictionary_tsv(read_table(spark, data_dir, "app_dict_tsv")), "report_dictionary")


def tagging_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """App dictionary of the tagging layout (one name per app id), written for lookups."""
    return materialise(spark, app_dictionary_csv(read_table(spark, data_dir, "app_dict_csv")), "tagging_dictionary")


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopword_set(read_table(spark, data_dir, "stopwords"))


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored geohash -> business district dictionary, built from the log and stored replies if there is none."""
    return district_store(spark, data_dir).built("districts", lambda: build_districts(spark, data_dir))


def build_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_dictionary(ad_log(spark, data_dir), read_table(spark, data_dir, "geocoder_responses"))


def district_store(spark: SparkSession, data_dir: str) -> Store:
    """The store of the dictionary that belongs to the present files of the log and the replies."""
    return table_store(spark, data_dir, "districts", "ad_log", "geocoder_responses")


def table_store(spark: SparkSession, data_dir: str, name: str, *tables: str) -> Store:
    """The store ``name`` for outputs made from the present files of ``tables``, under the job outputs."""
    return Store(spark, f"{output_root(spark)}/stores/{name}-{tables_key(spark, data_dir, *tables)}")


def tables_key(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A text that stands for the present files of tables, such as those of a new day."""
    return files_key(spark, *[table_path(data_dir, t) for t in tables])


def job_store(spark: SparkSession, data_dir: str, folder: str | None, name: str) -> Store:
    """The store in ``folder``; by default one for outputs made from the log and its side tables."""
    return Store(spark, folder) if folder else table_store(
        spark, data_dir, name, "ad_log", "geocoder_responses", "app_dict_csv", "stopwords")


def tag_side_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """App dictionary, stop words and district dictionary used by tagging."""
    return tagging_dictionary(spark, data_dir), stopwords(spark, data_dir), districts(spark, data_dir)


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the job output folder and read it back.

    Later steps (several sinks, the returned result) then share one
    computation, and the lineage is cut at a table in the shared folder. A
    lookup read from a table also lets adaptive execution split the partition
    of a hot key in the join, which it can't do below an aggregate.
    """
    path = new_output_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def store_report(spark: SparkSession, df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Write a report to the session's relational store."""
    write_jdbc(df, jdbc_url(spark), table, mode)


def publish_new(spark: SparkSession, df: DataFrame, name: str, json_path: str | None, table: str | None) -> None:
    """Write a report as JSON lines and as a relational table, neither of which may exist.

    Targets that the caller doesn't name get a new name after ``name``. If
    one exists, the other isn't made either.
    """
    url, table = jdbc_url(spark), table or f"{name.upper()}_{uuid.uuid4().hex[:12].upper()}"
    path = json_path or new_output_path(spark, f"{name}_json")
    if not path_exists(spark, path):
        write_jdbc(df.limit(0), url, table, "errorifexists")
    write_json_lines(df, path)
    append_jdbc(df, url, table)
