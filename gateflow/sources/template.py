"""The forecast template: the (stationID, startTime, endTime) keys to predict."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import FlowConfig
from gateflow.functions.calendar import iso_weekday, slot_key

TEMPLATE_SCHEMA = T.StructType([
    T.StructField("stationID", T.IntegerType()),
    T.StructField("startTime", T.TimestampNTZType()),
    T.StructField("endTime", T.TimestampNTZType()),
])


def read_template(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TEMPLATE_SCHEMA).parquet(path)


def forecast_day(template: DataFrame) -> dt.date:
    """The date being forecast: the earliest date among the template's start times.

    One scalar reaches the Spark driver; it parameterises every later plan.
    """
    row = template.agg(F.min(F.to_date("startTime")).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the forecast template is empty")
    return row["d"]


def template_rows(template: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Template rows of kept stations with slot key and the calendar parts of ``startTime``."""
    st = F.col("startTime")
    kept = template
    if cfg.excluded_stations:
        kept = template.filter(~F.col("stationID").isin(list(cfg.excluded_stations)))
    return kept.select(
        "stationID", "startTime", "endTime",
        slot_key(st).alias("same_period"),
        iso_weekday(st).alias("dayofweek"),
        F.dayofmonth(st).alias("day"),
        F.hour(st).alias("hour"),
        F.minute(st).alias("minute"),
    )
