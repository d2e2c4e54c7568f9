"""Model sanity check on a seasonal panel: the daily view must beat a global-mean forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.plans.forecast import ForecastRun


def seasonal_model_check(spark: SparkSession, panel: DataFrame, edges: DataFrame, cfg: FlowConfig,
                         path: str, label: str = "inNums") -> DataFrame:
    """Forecast the panel's last date with the daily view from the dates before it.

    ``panel`` has the standard columns plus ``date``, at ``cfg.bucket_minutes`` grain. Returns
    per station and bucket of that date: actual, predicted (at least 0) and the mean count
    over the training dates.
    """
    last: dt.date = panel.agg(F.max("date")).first()[0]
    actual = panel.filter(F.col("date") == F.lit(last))
    template = actual.select("stationID", "startTime", "endTime")
    history = panel.filter(F.col("date") < F.lit(last))
    run = ForecastRun(spark, history, edges, None, template, last, cfg, path)
    pred = run.predict("daily").select("stationID", "startTime", F.col(label).cast("double").alias("predicted"))
    # One scalar: the global mean count over the training dates.
    mean = history.filter(F.col("date").isin(run.split_dates("daily", label)[0])).agg(F.avg(label).alias("m")).first()["m"]
    return (actual.select("stationID", "startTime", F.col(label).cast("double").alias("actual"))
                  .join(pred, ["stationID", "startTime"], "left")
                  .select("stationID", "startTime", "actual", F.coalesce("predicted", F.lit(0.0)).alias("predicted"),
                          F.lit(mean).cast("double").alias("mean_forecast")))
