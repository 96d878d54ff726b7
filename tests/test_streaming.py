"""Streams over the log in several files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adpulse.operators.identity import identity_edges
from adpulse.operators.kpi import kpi_by_region
from adpulse.schema import KPI_COLUMNS
from adpulse.sources.tables import read_ad_log
from adpulse.streaming import jobs
from tests.helpers import rows_of


def _split_log(spark, data_dir, folder, parts=4):
    """Write the log as ``parts`` files, rows shuffled so late rows arrive in any file."""
    log = read_ad_log(spark, data_dir)
    shuffled = log.withColumn("_part", (F.abs(F.hash("sessionid", "requestdate")) % parts))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def _stream_twice(spark, folder, run):
    """Run a stream on the first half of the files, then restart it on all of them."""
    files = sorted(os.listdir(folder))
    staged = tempfile.mkdtemp(prefix="staged-", dir=os.path.dirname(folder))
    for name in files[:2]:
        os.symlink(f"{folder}/{name}", f"{staged}/{name}")
    run(jobs.read_log_stream(spark, staged + "/*", max_files_per_trigger=1))
    for name in files[2:]:
        os.symlink(f"{folder}/{name}", f"{staged}/{name}")
    run(jobs.read_log_stream(spark, staged + "/*", max_files_per_trigger=1))


def test_replayed_batch_is_not_counted_twice(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    folder = f"{scratch_dir}/log"
    _split_log(spark, data_dir, folder, parts=2)
    ckpt, out = f"{scratch_dir}/ck", f"{scratch_dir}/out"
    jobs.run_region_kpi_stream(jobs.read_log_stream(spark, folder + "/*"), ckpt, out)
    # A second run over the same files finds nothing new and changes nothing.
    jobs.run_region_kpi_stream(jobs.read_log_stream(spark, folder + "/*"), ckpt, out)
    got = jobs.current(spark, out).select("provincename", "cityname", *KPI_COLUMNS)
    assert rows_of(got) == rows_of(kpi_by_region(read_ad_log(spark, data_dir)))


def test_hourly_stream_in_arrival_order_counts_late_rows(spark, data_root, scratch_dir):
    """The log's row order is its arrival order; streaming it in consecutive chunks
    must still count rows that arrive up to two days late in their own hour."""
    from adpulse.plans.quality_sql import HOURLY_KPI_STREAM_SQL
    from tests.helpers import duckdb_rows

    data_dir = f"{data_root}/sf0.01"
    log = read_ad_log(spark, data_dir).coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    total = log.count()
    folder = f"{scratch_dir}/ordered"
    chunks = 6
    for c in range(chunks):
        lo, hi = c * total // chunks, (c + 1) * total // chunks
        log.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1).write.parquet(
            f"{folder}/chunk{c}")
    ckpt, out = f"{scratch_dir}/ck_hourly", f"{scratch_dir}/out_hourly"
    jobs.run_hourly_kpi_stream(jobs.read_log_stream(spark, folder + "/*", max_files_per_trigger=1), ckpt, out)
    got = jobs.current(spark, out).select("window_start", *KPI_COLUMNS)
    assert rows_of(got) == duckdb_rows(data_dir, HOURLY_KPI_STREAM_SQL)
