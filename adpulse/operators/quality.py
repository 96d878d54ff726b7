"""Checks a day's log must pass before reports run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import has_device_id
from adpulse.functions.text import empty_if_null, present
from adpulse.operators.geo import in_dictionary_box
from adpulse.schema import DEVICE_ID_PREFIXES
from adpulse.session import new_output_path

REQUEST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def request_time(c: str = "requestdate"):
    """The request time when the text is exactly 'yyyy-MM-dd HH:mm:ss' and a real
    calendar time, else NULL. Read as wall time, independent of the session zone."""
    text = F.col(c)

    def part(start: int, length: int):
        return F.substring(text, start, length).cast("int")

    value = F.call_function("try_make_timestamp_ntz", part(1, 4), part(6, 2), part(9, 2),
                            part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(REQUEST_TIME_PATTERN), value)


def request_hour(c: str = "requestdate"):
    """The full hour of ``request_time``, from the text's own parts."""
    text = F.col(c)
    parts = [F.substring(text, start, length).cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2))]
    return F.when(request_time(c).isNotNull(), F.call_function("try_make_timestamp_ntz", *parts, F.lit(0), F.lit(0)))


def repeated_rows(log: DataFrame) -> DataFrame:
    """Rows equal in all columns (NULL equal to NULL) that occur more than once, with ``copies``.

    Rows are first counted by a hash, so that only those whose hash repeats
    are compared, and shuffled, in all their columns. The repeated hashes are
    written as a table: a row with very many copies is then split in the join.
    """
    marked = log.withColumn("_hash", F.xxhash64(*log.columns))
    hashes = marked.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    path = new_output_path(log.sparkSession, "repeated_hashes")
    hashes.write.parquet(path)
    candidates = marked.join(log.sparkSession.read.parquet(path), "_hash", "left_semi").drop("_hash")
    return candidates.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows equal in all columns (NULL equal to NULL) that occur more than once."""
    return repeated_rows(log).select(
        "sessionid", "requestmode", "requestdate", F.col("copies").cast("bigint"))


def quality_report(log: DataFrame) -> DataFrame:
    """Rows failing each check; the extra-copy count comes from a grouping of equal rows."""
    any_null = F.lit(False)
    for c in log.columns:
        any_null = any_null | F.col(c).isNull()
    checks = log.agg(
        F.count_if(~has_device_id()).alias("no_device_id"),
        F.count_if(empty_if_null("appid") == "").alias("empty_appid"),
        F.count_if(request_time().isNull()).alias("bad_requestdate"),
        F.count_if(~in_dictionary_box()).alias("outside_box"),
        F.count_if(any_null).alias("null_value"),
    )
    names = ["no_device_id", "empty_appid", "bad_requestdate", "outside_box", "null_value"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("rows")) for n in names]))
    simple = checks.select(stacked.alias("r")).select("r.check", "r.rows")
    copies = repeated_rows(log).agg(
        F.lit("extra_copy").alias("check"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("rows"))
    return simple.unionByName(copies)


def id_namespace_counts(log: DataFrame) -> DataFrame:
    """Per ID namespace: events carrying it and its distinct values, all 15 listed.

    Each row contributes one (prefix, id) pair per present ID; pairs are
    counted per value with partial aggregation, then per namespace.
    """
    pairs = F.array_compact(F.array(*[
        F.when(present(column), F.struct(F.lit(prefix).alias("prefix"), F.col(column).alias("value")))
        for column, prefix in DEVICE_ID_PREFIXES]))
    per_value = log.select(F.explode(pairs).alias("p")).groupBy("p.prefix", "p.value").agg(
        F.count(F.lit(1)).alias("n"))
    per_prefix = per_value.groupBy("prefix").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("distinct_ids"))
    spark = log.sparkSession
    namespaces = spark.createDataFrame([(p,) for _, p in DEVICE_ID_PREFIXES], "prefix string")
    return namespaces.join(per_prefix, "prefix", "left").select(
        "prefix",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )
