"""Model checks on a small panel built here: one finite, non-negative forecast per template row,
0 for excluded stations, identical forecasts after save and load, and rounds that end by patience."""

import datetime as dt
import math
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.operators.panel import PANEL_COLUMNS
from gateflow.plans.forecast import ForecastRun, Replay


def small_panel(spark, stations=4, days=16):
    start = dt.date(2031, 3, 2)
    rows = []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        for s in range(stations):
            for h in range(24):
                base = (s + 1) * (3 if h in (8, 18) else 1) * (0.5 if day.isoweekday() >= 6 else 1.0)
                rec = {c: 0 for c in PANEL_COLUMNS}
                rec.update(stationID=s, startTime=dt.datetime.combine(day, dt.time(h)),
                           endTime=dt.datetime.combine(day, dt.time(h)) + dt.timedelta(hours=1),
                           dayofweek=day.isoweekday(), day=day.day, hour=h,
                           inNums=int(round(base + (d * 7 + s * 3 + h) % 3)), outNums=int(round(base + (d + h) % 2)))
                for c in PANEL_COLUMNS:
                    if "minute_mean" in c or "minute_skew" in c:
                        rec[c] = 0.0
                rec["date"] = day
                rows.append(Row(**rec))
    return spark.createDataFrame(rows)


def small_run(spark, panel, **settings):
    cfg = FlowConfig(n_stations=5, excluded_stations=(4,), bucket_minutes=60, extra_rounds=1, min_rows_per_leaf=2, **settings)
    day = dt.date(2031, 3, 17)
    template = spark.createDataFrame(
        [Row(stationID=s, startTime=dt.datetime.combine(day, dt.time(h)),
             endTime=dt.datetime.combine(day, dt.time(h)) + dt.timedelta(hours=1)) for s in range(5) for h in range(24)],
        "stationID int, startTime timestamp_ntz, endTime timestamp_ntz")
    edges = spark.createDataFrame([(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2), (3, 4)], "src int, dst int")
    vectors = spark.createDataFrame([(s, [float(s)] * 8) for s in range(5)], "stationID int, vector array<float>")
    return ForecastRun(spark, panel, edges, vectors, template, day, cfg, tempfile.mkdtemp(prefix="model-test-") + "/run")


def test_forecast_rows_save_and_reload(spark):
    run = small_run(spark, small_panel(spark), max_rounds=4, patience=2)
    first = run.predict("daily").toPandas().sort_values(["stationID", "startTime"]).reset_index(drop=True)
    again = run.predict("daily", retrain=False).toPandas().sort_values(["stationID", "startTime"]).reset_index(drop=True)
    assert len(first) == 5 * 24
    assert first.equals(again)
    assert (first[["inNums", "outNums"]] >= 0).all().all()
    assert all(math.isfinite(v) for v in first["inNums"].tolist() + first["outNums"].tolist())
    assert (first.loc[first.stationID == 4, ["inNums", "outNums"]] == 0).all().all()
    rep = run.report("daily", "inNums")
    assert rep["features"] == 14 and 1 <= rep["best_rounds"] <= 4 and rep["refit_rounds"] == rep["best_rounds"] + 1


def test_default_steps_are_small_and_end_by_patience():
    cfg = FlowConfig()
    assert (cfg.learning_rate, cfg.patience, cfg.max_rounds) == (0.03, 100, 10_000)


def test_boosting_stops_before_the_round_limit(spark):
    run = small_run(spark, small_panel(spark), max_rounds=1000, patience=3, learning_rate=0.9)
    rep = run.train_all(["daily"])[0]
    assert len(rep["tune"]) == rep["best_rounds"] + 3 < 1000
    assert rep["valid_mae"] == min(rep["tune"]) == rep["tune"][rep["best_rounds"] - 1]
    assert len(rep["refit"]) == rep["refit_rounds"] == rep["best_rounds"] + 1


def test_replayed_dates_do_not_see_later_counts(spark):
    days = [dt.date(2031, 3, 13), dt.date(2031, 3, 14)]
    panel = small_panel(spark)
    later = panel.withColumn("inNums", F.when(F.col("date") >= F.lit(days[-1]), F.col("inNums") + 50).otherwise(F.col("inNums")))
    results = []
    for p in (panel, later):
        base = small_run(spark, p, max_rounds=3, patience=2)
        out = Replay(base, days).ensemble().toPandas().sort_values(["stationID", "startTime"]).reset_index(drop=True)
        assert len(out) == 2 * 4 * 24 and out["inNums"].sum() > 0
        results.append(out)
    assert results[0].equals(results[1])
