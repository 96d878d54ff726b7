"""Writers for reports, dictionaries and profiles.

Relational targets go through Spark's JDBC writer, which inserts in batches
and commits once per partition. File targets are written by the tasks
themselves; nothing is gathered on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Write ``df`` to a relational table: ``overwrite`` replaces it, ``errorifexists`` refuses."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties or {}))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Insert into an existing table; each partition's inserts commit as one transaction."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    df.write.jdbc(url=url, table=table, mode="append", properties=props)


def ensure_jdbc_table(spark: SparkSession, df: DataFrame, url: str, table: str,
                      properties: dict | None = None) -> None:
    """Create an empty table with ``df``'s columns unless it already exists.

    Other failures, such as a refused login, reach the caller.
    """
    df.limit(0).write.jdbc(url=url, table=table, mode="ignore", properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table back; predicates are not pushed, as some stores compare text as CLOB."""
    props = dict(properties or {})
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("pushDownPredicate", "false").options(**props).load())


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines files at ``path``; fails if the path already exists."""
    df.write.mode("errorifexists").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Snappy Parquet; by default refuses to overwrite."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new immutable version under ``root`` and return its path."""
    path = f"{root.rstrip('/')}/version={version or uuid.uuid4().hex}"
    write_parquet(df, path, mode="errorifexists")
    return path


# Characters that would break a line of the profile text or end a field early, and
# what the text holds instead. Every backslash in it starts one of these pairs.
PROFILE_TEXT_ESCAPES = {"\\": "\\b", ",": "\\c", "\n": "\\n", "\r": "\\r"}


def _escaped(text: Column) -> Column:
    for char, pair in PROFILE_TEXT_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(pair))
    return text


def _unescaped(text: Column) -> Column:
    for char, pair in reversed(PROFILE_TEXT_ESCAPES.items()):
        text = F.replace(text, F.lit(pair), F.lit(char))
    return text


def profile_text_lines(profiles: DataFrame, key: str, tag: str = "tag", weight: str = "weight") -> DataFrame:
    """One text line per key: ``(key,List((tag,weight), ...))``, tags sorted.

    Commas, line breaks and backslashes within a key or tag are escaped; all
    other text stands as it is. The export format puts all of a key's tags on
    one line, so each line is built from that key's pairs in one task; the
    tabular profile (one row per key and tag) is the form to use for further
    processing.
    """
    pairs = F.concat(F.lit("("), _escaped(F.col(tag)), F.lit(","), F.col(weight).cast("string"), F.lit(")"))
    grouped = profiles.groupBy(key).agg(F.array_sort(F.collect_list(pairs)).alias("_pairs"))
    line = F.concat(F.lit("("), _escaped(F.col(key)), F.lit(",List("), F.array_join("_pairs", ", "), F.lit("))"))
    return grouped.select(line.alias("value"))


def write_profile_text(profiles: DataFrame, path: str, key: str, mode: str = "overwrite") -> None:
    """Profile text export; by default it replaces earlier output at ``path`` only."""
    profile_text_lines(profiles, key).write.mode(mode).text(path)


def read_profile_text(spark: SparkSession, path: str, key: str = "user_key") -> DataFrame:
    """(``key``, tag, weight) from the text that ``write_profile_text`` wrote.

    Cut at its commas, a line is the key, then a tag and a weight in turn, each
    with the brackets of the format around it.
    """
    fields = spark.read.text(path).select(F.split("value", ",", -1).alias("f"))
    entries = fields.select(F.get("f", F.lit(0)).alias("k"), "f", F.explode(
        F.sequence(F.lit(1), F.size("f") - 2, F.lit(2))).alias("at"))
    opening = F.when(F.col("at") == 1, F.length(F.lit("List(("))).otherwise(F.length(F.lit(" (")))
    tag, weight = F.get("f", F.col("at")), F.get("f", F.col("at") + 1)
    return entries.select(
        _unescaped(F.substring("k", 2, 2**31 - 1)).alias(key),
        _unescaped(F.substr(tag, opening + 1)).alias("tag"),
        F.regexp_replace(weight, r"\)+$", "").cast("bigint").alias("weight"))
