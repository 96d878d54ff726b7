"""Click jobs: attribution to impressions and the click-probability model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import clicks as ops
from adpulse.plans.common import ad_log, materialise
from adpulse.session import new_output_path


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the last impression before it in its session."""
    log = ad_log(spark, data_dir)
    return ops.attribute_clicks(log, materialise(spark, ops.last_impressions(log), "last_impressions"))


def click_probability_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Learned click probability per app, province, carrier and slot.

    The model is saved at ``model_path`` (by default a new folder of the job
    outputs); load it with ``PipelineModel.load`` and score new impressions with
    ``with_click_probability``. A log without impressions gives no rows and no
    model.
    """
    counts = materialise(spark, ops.click_counts(ad_log(spark, data_dir)), "click_counts")
    if counts.isEmpty():
        return counts.withColumn("probability", F.lit(None).cast("double"))
    model = ops.fit_click_model(counts)
    model.write().save(model_path or new_output_path(spark, "click_model"))
    return ops.with_click_probability(counts, model)
