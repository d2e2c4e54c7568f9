"""Slot-mean baseline jobs: blended forecast, validation error and a rolling backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.config import DEFAULT, FlowConfig
from gateflow.operators.baseline import (actuals_vs_baseline, attach_to_keys, blend, clean_forecast,
                                         daily_weekdays, history, slot_means, weekly_weekdays)
from gateflow.functions.calendar import excluded_date_filter
from gateflow.plans.common import Inputs


def blend_baseline_forecasts(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Weekly and daily slot-mean forecasts, cleaned, blended by the forecast day's rule and damped."""
    inp = Inputs(spark, data_dir, cfg)
    day = inp.forecast_day
    hist = history(inp.panel(), cfg, day)
    weekly = attach_to_keys(inp.template, slot_means(hist, weekly_weekdays(day)), cfg)
    daily = (attach_to_keys(inp.template.select("stationID", "startTime"), slot_means(hist, daily_weekdays(day)), cfg)
             .select("stationID", "startTime", F.col("in_mean").alias("d_in"), F.col("out_mean").alias("d_out")))
    out = weekly.join(daily, ["stationID", "startTime"], "left")
    out = out.select(
        "stationID", "startTime", "endTime",
        clean_forecast(F.col("in_mean")).alias("weekly_in"), clean_forecast(F.col("out_mean")).alias("weekly_out"),
        clean_forecast(F.col("d_in")).alias("daily_in"), clean_forecast(F.col("d_out")).alias("daily_out"))
    return out.select("*", blend(F.col("weekly_in"), F.col("daily_in"), day, cfg).alias("inNums"),
                      blend(F.col("weekly_out"), F.col("daily_out"), day, cfg).alias("outNums"))


def baseline_validation_mae(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Error of the same-weekday slot-mean baseline on the day before the forecast day."""
    inp = Inputs(spark, data_dir, cfg)
    v = inp.forecast_day - dt.timedelta(days=1)
    av = actuals_vs_baseline(inp.panel(), cfg, v)
    parts = []
    for d, lab in (("in", "inNums"), ("out", "outNums")):
        parts.append(av.groupBy().agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(F.col(lab) - F.col(f"{d}_forecast"))).alias("mae"),
            F.sum(lab).cast("long").alias("actual_total"),
            F.sum(f"{d}_forecast").cast("double").alias("forecast_total"))
            .filter(F.col("rows") > 0).select(F.lit(d).alias("direction"), "*"))
    return parts[0].unionByName(parts[1])


def station_error_breakdown(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Per-station error of the slot-mean baseline on the day before the forecast day."""
    inp = Inputs(spark, data_dir, cfg)
    v = inp.forecast_day - dt.timedelta(days=1)
    av = actuals_vs_baseline(inp.panel(), cfg, v)
    return av.groupBy("stationID").agg(
        F.avg(F.abs(F.col("inNums") - F.col("in_forecast"))).alias("mae_in"),
        F.avg(F.abs(F.col("outNums") - F.col("out_forecast"))).alias("mae_out"),
        F.sum("inNums").cast("long").alias("actual_in"), F.sum("outNums").cast("long").alias("actual_out"),
        F.sum("in_forecast").cast("double").alias("forecast_in"),
        F.sum("out_forecast").cast("double").alias("forecast_out"))


def rolling_baseline_backtest(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT, k: int = 7) -> DataFrame:
    """Slot-mean baseline error on each of the last ``k`` panel dates, each from earlier dates only.

    All k backtest days run in one plan: every panel row is paired with the backtest days it
    may inform (same weekday, earlier date) through a small broadcast calendar, so one
    aggregation computes every day's baseline.
    """
    inp = Inputs(spark, data_dir, cfg)
    panel = inp.panel()
    dates = panel.select("date").distinct().filter(~excluded_date_filter("date", cfg))
    days = dates.orderBy(F.col("date").desc()).limit(k).select(F.col("date").alias("bt_date"))
    hist = panel.filter(~excluded_date_filter("date", cfg))
    # ``days`` has k rows; the pairing multiplies each history row by the backtest days it feeds.
    paired = (hist.join(F.broadcast(days), (F.col("date") < F.col("bt_date"))
                        & (F.weekday("date") == F.weekday("bt_date")))
                  .withColumn("slot_minute", F.hour("startTime") * 60 + F.minute("startTime")))
    means = paired.groupBy("bt_date", "stationID", "slot_minute").agg(
        F.avg("inNums").alias("in_forecast"), F.avg("outNums").alias("out_forecast"))
    actual = (panel.join(F.broadcast(days), F.col("date") == F.col("bt_date"))
                   .withColumn("slot_minute", F.hour("startTime") * 60 + F.minute("startTime")))
    av = actual.join(means, ["bt_date", "stationID", "slot_minute"], "left")
    fin = F.coalesce(F.col("in_forecast"), F.lit(0.0))
    fout = F.coalesce(F.col("out_forecast"), F.lit(0.0))
    per = av.groupBy("bt_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("inNums") - fin)).alias("mae_in"),
        F.avg(F.abs(F.col("outNums") - fout)).alias("mae_out"))
    return per.select(
        F.col("bt_date").alias("date"),
        F.explode(F.array(F.struct(F.lit("in").alias("direction"), F.col("mae_in").alias("mae")),
                          F.struct(F.lit("out").alias("direction"), F.col("mae_out").alias("mae")))).alias("x"),
        "rows").select("date", "x.direction", "rows", "x.mae")
