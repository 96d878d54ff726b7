"""Jobs stay exact when one device ID and one app hold a third of the log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from adpulse.operators.identity import event_person_keys, unified_profiles
from adpulse.plans import identity, profiles
from adpulse.plans.sql import oracle_queries
from adpulse.schema import DEVICE_ID_PREFIXES
from tests.conftest import TABLES
from tests.helpers import duckdb_rows, rows_of

# A placeholder MAC (made up for the test, like the real all-zero ones) and one app id.
HOT_MAC = "02:00:00:00:00:00"
HOT_APP = "A99999999"


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = f"{data_root}/odd"
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "ad_log":
            hot = F.abs(F.hash("sessionid", "requestdate")) % 3 == 0
            df = df.withColumn("mac", F.when(hot, F.lit(HOT_MAC)).otherwise(F.col("mac"))).withColumn(
                "appid", F.when(hot, F.lit(HOT_APP)).otherwise(F.col("appid")))
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [ identity.id_components,
                                 identity.kpi_by_person, identity.event_person_keys, identity.hub_ids,
                                 profiles.user_tag_profiles, profiles.top_tags_per_user])
def test_hot_keys(spark, skewed_dir, job):
    assert rows_of(job(spark, skewed_dir)) == duckdb_rows(skewed_dir, oracle_queries()[job.__name__])


@pytest.fixture(scope="module")
def hot_rows(spark, tmp_path_factory):
    """Rows of which two thirds have one key, and a lookup with a row for each key."""
    folder = str(tmp_path_factory.mktemp("hot"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    key = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(digest)
    lat = F.when(F.col("id") % 3 > 0, F.lit("30")).otherwise(F.format_string("30.%05d", "id"))
    rows = spark.range(60_000).select(key.alias("key"), digest.alias("value"), lat.alias("lat"), F.lit("100").alias("long"))
    rows.repartition(6).write.parquet(f"{folder}/rows")
    rows.groupBy("key").agg(F.min("value").alias("value")).write.parquet(f"{folder}/lookup")
    return spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/lookup")


@pytest.fixture()
def split_early(spark):
    """Settings under which partitions of 100 kB are large and no side is broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.shuffle.partitions": "12",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _named(kind: str) -> dict:
    return {"key": kind, "value": "appname"}


def _devices(rows):
    others = [F.lit("").alias(c) for c, _ in DEVICE_ID_PREFIXES if c != "imei"]
    return rows.select(F.col("value").alias("sessionid"), F.col("key").alias("imei"), *others)
