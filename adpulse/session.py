"""Session settings and the shared folders jobs write to.

Jobs never pick machine-local scratch space: lineage cuts and job outputs go
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session with no such setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this library: adaptive execution with skew
# splitting for joins on hot keys, and UTC so text times parse the same way
# on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "adpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). Only when neither is set, as in a local test session, a fresh
    folder is made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = configured or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if spark.conf.get("spark.master", "local").partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="adpulse-checkpoints-")
    if sc is not None:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return configured


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.adpulse.output.root`` or a sibling of the checkpoints."""
    configured = spark.conf.get("spark.adpulse.output.root", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/adpulse-output"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path no earlier run has used, for outputs that must not overwrite anything."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def jdbc_url(spark: SparkSession) -> str:
    """Relational store for reports: ``spark.adpulse.jdbc.url``, else an in-process Derby database."""
    return spark.conf.get("spark.adpulse.jdbc.url", None) or "jdbc:derby:memory:adpulse;create=true"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
