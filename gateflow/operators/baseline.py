"""Slot-mean baselines, forecast clean-up, blending and error summaries.

The slot-mean baseline predicts a station's count in a slot as its mean count in the same
slot over earlier history dates of a chosen weekday set. It needs no model and is the yard
stick the learned forecasts are compared with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.functions.calendar import excluded_date_filter, iso_weekday, slot_key


def history(panel: DataFrame, cfg: FlowConfig, before: dt.date) -> DataFrame:
    """Panel rows of dates before ``before`` that are not excluded."""
    d = F.col("date") if "date" in panel.columns else F.to_date("startTime")
    return panel.filter((d < F.lit(before)) & ~excluded_date_filter(d, cfg))


def slot_means(hist: DataFrame, weekdays: list[int] | None) -> DataFrame:
    """Mean counts per (stationID, same_period) over history dates with the given weekdays."""
    h = hist if weekdays is None else hist.filter(iso_weekday("startTime").isin(weekdays))
    return (h.groupBy("stationID", slot_key("startTime").alias("same_period"))
             .agg(F.avg("inNums").alias("in_mean"), F.avg("outNums").alias("out_mean"),
                  F.count(F.lit(1)).alias("days")))


def weekly_weekdays(day: dt.date) -> list[int]:
    return [day.isoweekday()]


def daily_weekdays(day: dt.date) -> list[int]:
    """The daily lane: every weekday for a weekend day, otherwise Monday-Friday."""
    return [1, 2, 3, 4, 5, 6, 7] if day.isoweekday() >= 6 else [1, 2, 3, 4, 5]


def attach_to_keys(keys: DataFrame, means: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Left-join slot means onto forecast keys; missing stations or slots get 0."""
    k = keys.withColumn("same_period", slot_key("startTime"))
    out = k.join(means, ["stationID", "same_period"], "left")
    excluded = F.col("stationID").isin(list(cfg.excluded_stations)) if cfg.excluded_stations else F.lit(False)
    return (out.withColumn("in_mean", F.when(excluded, 0.0).otherwise(F.coalesce("in_mean", F.lit(0.0))))
               .withColumn("out_mean", F.when(excluded, 0.0).otherwise(F.coalesce("out_mean", F.lit(0.0)))))


def slot_mean_forecast(panel: DataFrame, keys: DataFrame, cfg: FlowConfig, day: dt.date,
                       weekdays: list[int] | None = None) -> DataFrame:
    """Per key row: mean of the same slot over history dates before ``day`` with ``day``'s weekday."""
    means = slot_means(history(panel, cfg, day), weekdays or weekly_weekdays(day))
    return attach_to_keys(keys, means, cfg)


def clean_forecast(c: Column) -> Column:
    """Missing -> 0, negatives -> 0, then round half to even to a whole count."""
    return F.bround(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)), 0).cast("long")


def blend_weight(day: dt.date, cfg: FlowConfig) -> tuple[float, float]:
    """(weight of the weekly view, damping factor) for a forecast day."""
    if day.day > cfg.late_month_day:
        return cfg.blend_weight_late, cfg.late_month_damping
    return cfg.blend_weight_early, 1.0


def blend(weekly: Column, daily: Column, day: dt.date, cfg: FlowConfig) -> Column:
    w, damp = blend_weight(day, cfg)
    out = weekly.cast("double") * F.lit(w) + daily.cast("double") * F.lit(1.0 - w)
    return out * F.lit(damp) if damp != 1.0 else out


def actuals_vs_baseline(panel: DataFrame, cfg: FlowConfig, day: dt.date) -> DataFrame:
    """Panel rows of ``day`` beside the weekday slot-mean baseline for ``day``."""
    d = F.col("date") if "date" in panel.columns else F.to_date("startTime")
    actual = panel.filter(d == F.lit(day)).select("stationID", "startTime", "inNums", "outNums")
    means = slot_means(history(panel, cfg, day), weekly_weekdays(day))
    return (attach_to_keys(actual, means, cfg)
            .withColumnRenamed("in_mean", "in_forecast").withColumnRenamed("out_mean", "out_forecast"))
