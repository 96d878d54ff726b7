"""Streaming jobs run over the stored log until it is exhausted, then read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.common import tag_side_inputs
from adpulse.schema import KPI_COLUMNS
from adpulse.session import checkpoint_dir, output_root
from adpulse.streaming import clicks, ingest, jobs


def _locations(spark: SparkSession, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex
    return (f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{run}",
            f"{output_root(spark)}/streams/{name}-{run}")


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A streaming source lists a folder or pattern: the pattern matches a table that is
    # one file as well as one that is a folder of part files.
    return jobs.read_log_stream(spark, f"{data_dir.rstrip('/')}/ad_log.parque[t]")


def stream_kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region funnel measures kept current by a stateful stream over the log."""
    checkpoint, target = _locations(spark, "region_kpis")
    jobs.run_region_kpi_stream(_log_stream(spark, data_dir), checkpoint, target)
    return jobs.current(spark, target).select("provincename", "cityname", *KPI_COLUMNS)


def hourly_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly funnel measures by request time, late rows included."""
    checkpoint, target = _locations(spark, "hourly_kpis")
    jobs.run_hourly_kpi_stream(_log_stream(spark, data_dir), checkpoint, target)
    return jobs.current(spark, target).select("window_start", *KPI_COLUMNS)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device profiles kept current as log rows stream in."""
    checkpoint, target = _locations(spark, "user_profiles")
    jobs.run_profile_stream(_log_stream(spark, data_dir), *tag_side_inputs(spark, data_dir),
                            checkpoint, target)
    return jobs.current_profiles(spark, target).select("user_key", "tag", "weight")


def stream_id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person assignments kept current as log rows stream in."""
    checkpoint, target = _locations(spark, "id_components")
    jobs.run_component_stream(_log_stream(spark, data_dir), checkpoint, target)
    return jobs.current_components(spark, target).select("id", "person_key")


def stream_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log, ingested as raw lines stream in; short lines go to a quarantine beside it."""
    checkpoint, target = _locations(spark, "ingest")
    lines = ingest.read_line_table_stream(spark, f"{data_dir.rstrip('/')}/raw_log.parque[t]")
    ingest.start_ingest(lines, checkpoint, target).awaitTermination()
    return ingest.ingested_log(spark, target)


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the last impression before it in its session, matched as log rows stream in."""
    checkpoint, target = _locations(spark, "clicks")
    clicks.start_click_attribution(_log_stream(spark, data_dir), checkpoint, target).awaitTermination()
    return clicks.attributed_clicks(spark, target)
