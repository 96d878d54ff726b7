"""Reading the exchange's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adpulse.schema import AD_LOG_COLUMNS
from adpulse.session import new_output_path, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log, columns in log-layout order."""
    return read_table(spark, data_dir, "ad_log").select(*AD_LOG_COLUMNS)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the job outputs and read it back.

    Later steps share one computation, and a lost executor's work restarts
    from the written table. A lookup read from a table also lets adaptive
    execution split the partition of a hot key in the join, which it can't do
    below an aggregate.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path`` in any store Spark can read."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
