"""Versioned result tables written by micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "batch"
SNAPSHOT_EVERY = 50


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_COLUMN}={batch_id}"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def initialise(spark: SparkSession, root: str, schema: str) -> None:
    """Create the empty starting version -1 unless the table already exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(version_path(root, -1))
    spark.createDataFrame([(-1,)], "version int").write.mode("ignore").parquet(
        version_path(_commits(root), -1))


def _newest(spark: SparkSession, root: str, before: int | None = None) -> int:
    """Number of the newest committed version (optionally older than batch ``before``).

    A version counts once its commit entry, written after its data, exists.
    """
    commits = spark.read.parquet(_commits(root))
    if before is not None:
        commits = commits.where(F.col("version") < before)
    return commits.agg(F.max("version")).first()[0]


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest committed version (optionally older than batch ``before``)."""
    return spark.read.parquet(version_path(root, _newest(spark, root, before)))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write batch ``batch_id``'s version and then its commit entry; a replayed
    batch overwrites its own version only."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))
    df.sparkSession.createDataFrame([(int(batch_id),)], "version int").write.mode("overwrite").parquet(
        version_path(_commits(root), batch_id))


def upsert_by_key(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: rows of the batch replace stored rows with the same key."""
    def merge(previous: DataFrame, updates: DataFrame) -> DataFrame:
        return previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    return merge


def versioned_sink(spark: SparkSession, root: str, schema: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that merges each batch into the previous version.

    The table starts as an empty version of ``schema``.
    """
    initialise(spark, root, schema)
    def sink(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, root, before=batch_id)
        write_version(merge(previous, batch), root, batch_id)
    return sink


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}/_snapshots"


def change_set_sink(spark: SparkSession, root: str, schema: str, keys: list[str],
                    changes: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                    snapshot_every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function that writes each batch's changed rows only.

    These are the batch's rows, or what ``changes`` makes of the current rows
    and the batch. A replayed batch overwrites its own change set only. After
    every ``snapshot_every`` batches all current rows are written as a
    snapshot, so readers never merge more change sets than that.
    """
    initialise(spark, root, schema)
    initialise(spark, _snapshots(root), schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id % snapshot_every == 0 and _newest(spark, _snapshots(root), batch_id) < batch_id - 1:
            write_version(current_rows(spark, root, keys, batch_id), _snapshots(root), batch_id - 1)
        changed = changes(current_rows(spark, root, keys, batch_id), batch) if changes else batch
        write_version(changed, root, batch_id)
    return sink


def current_rows(spark: SparkSession, root: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest row of each key in a table of change sets (optionally as it was before batch ``before``)."""
    base, last = _newest(spark, _snapshots(root), before), _newest(spark, root, before)
    snapshot = spark.read.parquet(version_path(_snapshots(root), base))
    later = spark.read.parquet(root).where(F.col(VERSION_COLUMN).between(base + 1, last))
    rows = snapshot.withColumn(VERSION_COLUMN, F.lit(base)).unionByName(later)
    return rows.groupBy(*keys).agg(*[
        F.max_by(c, VERSION_COLUMN).alias(c) for c in snapshot.columns if c not in keys])


def outputs_sink(spark: SparkSession, root: str, schemas: dict[str, str],
                 make: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """A ``foreachBatch`` function that writes several outputs of each batch.

    ``make`` gives them for a batch and its number. One commit entry follows
    them all, so they become visible together; a replayed batch overwrites its
    own rows only. Each output starts as an empty table of its schema.
    """
    for name, schema in schemas.items():
        initialise(spark, f"{root.rstrip('/')}/{name}", schema)
    initialise(spark, root, "version int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        for name, rows in make(batch, batch_id).items():
            rows.write.mode("overwrite").parquet(version_path(f"{root.rstrip('/')}/{name}", batch_id))
        write_version(spark.createDataFrame([], "version int"), root, batch_id)
    return sink


def output_rows(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame:
    """One output's rows of all committed batches (optionally those before ``before``), with their ``batch``."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    return rows.where(F.col(VERSION_COLUMN) <= _newest(spark, root, before))


def output_version(spark: SparkSession, root: str, name: str, before: int) -> DataFrame:
    """One output as the newest committed batch before ``before`` wrote it."""
    return spark.read.parquet(version_path(f"{root.rstrip('/')}/{name}", _newest(spark, root, before)))
