"""Jobs of the learned forecast: per-view forecasts, the ensemble file, reports and rescoring."""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import DEFAULT, FlowConfig
from gateflow.operators import model as mdl
from gateflow.operators.baseline import slot_mean_forecast
from gateflow.operators.importance import permutation_errors
from gateflow.plans.forecast import LABELS, VIEWS, ForecastRun, Replay
from gateflow.plans.lane_jobs import LaneInputs
from gateflow.sources.io import fingerprint, work_dir

FORECAST_SCHEMA = T.StructType([
    T.StructField("stationID", T.IntegerType()), T.StructField("startTime", T.TimestampNTZType()),
    T.StructField("endTime", T.TimestampNTZType()), T.StructField("inNums", T.DoubleType()),
    T.StructField("outNums", T.DoubleType())])


def forecast_run(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> ForecastRun:
    """The run of ``data_dir`` under the work folder, keyed by its input files and settings."""
    inp = LaneInputs(spark, data_dir, cfg)
    names = ["taps", "road_map", "station_vectors", "submit_template"]
    fp = fingerprint(spark, [inp.path(n) for n in names], dataclasses.asdict(cfg))
    return ForecastRun(spark, inp.panel(), inp.edges(), inp.vector_table(), inp.template,
                       inp.forecast_day, cfg, f"{work_dir(spark)}/forecast/{fp}")


def weekly_forecast(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Week-over-week boosted-tree forecast of every template row (whole counts)."""
    return forecast_run(spark, data_dir, cfg).predict("weekly")


def daily_forecast(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Day-over-day boosted-tree forecast of every template row (whole counts)."""
    return forecast_run(spark, data_dir, cfg).predict("daily")


def ensemble_forecast(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Taps to the final blended forecast, written as a UTF-8 CSV folder under a per-run name."""
    run = forecast_run(spark, data_dir, cfg)
    out = run.ensemble()
    stamp = dt.datetime.now().strftime("%Y%m%d_%H%M%S_%f")
    path = f"{run.path}/forecasts/forecast_{stamp}"
    fmt = "yyyy-MM-dd HH:mm:ss"
    (out.orderBy("stationID", "startTime").write.mode("errorifexists")
        .option("header", True).option("encoding", "UTF-8").option("timestampNTZFormat", fmt).csv(path))
    return (spark.read.schema(FORECAST_SCHEMA).option("header", True).option("timestampNTZFormat", fmt)
            .csv(path))


def score_with_saved_models(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Rescore the forecast day with the four saved models of a finished run, without training.

    If these inputs and settings have no finished run yet, ``ensemble_forecast`` makes it first.
    """
    run = forecast_run(spark, data_dir, cfg)
    if not run.finished():
        ensemble_forecast(spark, data_dir, cfg)
    return run.ensemble(retrain=False)


def model_validation_report(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Feature count, rows, chosen rounds and validation error of the four models."""
    rows = forecast_run(spark, data_dir, cfg).train_all()
    schema = T.StructType([
        T.StructField("view", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("features", T.IntegerType()), T.StructField("train_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()), T.StructField("best_rounds", T.IntegerType()),
        T.StructField("refit_rounds", T.IntegerType()), T.StructField("valid_mae", T.DoubleType())])
    return spark.createDataFrame(
        [(r["view"], r["label"], r["features"], r["train_rows"], r["valid_rows"], r["best_rounds"],
          r["refit_rounds"], r["valid_mae"]) for r in rows], schema)


def tune_boosting_rounds(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Validation error in counts after every boosting round, per view and label, with the kept round marked."""
    rows = forecast_run(spark, data_dir, cfg).train_all()
    schema = T.StructType([
        T.StructField("view", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("round", T.IntegerType()), T.StructField("valid_error", T.DoubleType()),
        T.StructField("kept", T.BooleanType())])
    data = [(r["view"], r["label"], i + 1, float(v), i + 1 == r["best_rounds"])
            for r in rows for i, v in enumerate(r["tune"])]
    return spark.createDataFrame(data, schema)


def boosting_error_curves(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Error in counts after every round: 'tune' on the validation day, 'refit' on the final model's own rows."""
    data = [(r["view"], r["label"], phase, i + 1, rows, float(mae))
            for r in forecast_run(spark, data_dir, cfg).train_all()
            for phase, rows in (("tune", r["valid_rows"]), ("refit", r["train_rows"] + r["valid_rows"]))
            for i, mae in enumerate(r[phase])]
    return spark.createDataFrame(data, "view string, label string, phase string, round int, rows long, mae double")


def assemble_training_matrix(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT,
                             view: str = "weekly") -> DataFrame:
    """The view's training and validation rows as the models see them: features in order, NULL where missing."""
    run = forecast_run(spark, data_dir, cfg)
    parts = []
    for label in LABELS:
        train, valid = run.split_dates(view, label)
        rows = run.features(view).filter(F.col("date").isin(train + valid) & F.col(label).isNotNull())
        rows = rows.withColumn("split", F.when(F.col("date").isin(valid), "valid").otherwise("train"))
        parts.append(mdl.training_matrix(rows, mdl.model_features(view, label, cfg), label)
                     .select(F.lit(view).alias("view"), F.lit(label).alias("label"), "*"))
    return reduce(DataFrame.unionByName, parts)


def forecast_day_feature_rows(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """The forecast day's feature rows of both views in one table (daily rows lack vectors)."""
    run = forecast_run(spark, data_dir, cfg)
    w = run.test_rows("weekly")
    d = run.test_rows("daily")
    return w.unionByName(d, allowMissingColumns=True).drop("lane", "ordinal")


def ensemble_backtest(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT, days: int = 7,
                      refit_every: int = 7) -> DataFrame:
    """Replay the learned ensemble on the last ``days`` dates of the forecast day's daily lane and score it.

    The lane holds dates like the forecast day: working days, or all dates for a weekend day. Every date is forecast
    from features of earlier dates, by models that are fitted anew every ``refit_every`` dates and never see the
    dates they score. Per date and direction: rows, the ensemble's mean absolute error, that of the same-weekday
    slot-mean baseline on the same rows, and actual and forecast totals.
    """
    base = forecast_run(spark, data_dir, cfg)
    lane = base.lanes().filter((F.col("view") == "daily") & (F.col("ordinal") > 0) & (F.col("date") < F.lit(base.day)))
    # A handful of dates reach the Spark driver: the backtest days.
    chosen = sorted(r["date"] for r in lane.orderBy(F.col("date").desc()).limit(days).collect())
    forecasts = [Replay(base, chosen[i:i + refit_every]).ensemble() for i in range(0, len(chosen), refit_every)]
    baselines = [slot_mean_forecast(base.panel, base.panel.filter(F.col("date") == F.lit(d))
                                    .select("stationID", "startTime", "endTime"), cfg, d)
                 .select("stationID", "startTime", "in_mean", "out_mean") for d in chosen]
    scored = (base.panel.select("date", "stationID", "startTime", F.col("inNums").alias("in"), F.col("outNums").alias("out"))
              .join(reduce(DataFrame.unionByName, forecasts), ["stationID", "startTime"])
              .join(reduce(DataFrame.unionByName, baselines), ["stationID", "startTime"], "left"))
    sides = F.explode(F.array(*[
        F.struct(F.lit(side).alias("direction"), F.col(side).alias("actual"), F.col(f"{side}Nums").alias("forecast"),
                 F.coalesce(f"{side}_mean", F.lit(0.0)).alias("baseline")) for side in ("in", "out")]))
    return (scored.select("date", sides.alias("s")).select("date", "s.*").groupBy("date", "direction")
            .agg(F.count("*").alias("rows"), F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
                 F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("baseline_mae"),
                 F.sum("actual").cast("long").alias("actual_total"), F.sum("forecast").alias("forecast_total")))


def feature_importance(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """How much each model relies on each of its features: its validation error with that feature's values shuffled.

    The models are those fitted on training rows alone, so the validation day is new to them.
    """
    run = forecast_run(spark, data_dir, cfg)
    run.train_all()
    parts = []
    for view in VIEWS:
        for label in LABELS:
            valid = run.features(view).filter(F.col("date").isin(run.split_dates(view, label)[1]) & F.col(label).isNotNull())
            errors = permutation_errors(valid, run.load_model(view, label, "tuned"), mdl.model_features(view, label, cfg), label,
                                        ["stationID", "startTime"], cfg.seed)
            parts.append(errors.select(F.lit(view).alias("view"), F.lit(label).alias("label"), "*"))
    return reduce(DataFrame.unionByName, parts)
