"""Laws the jobs must keep: conservation, partition independence, no label leakage, approx bounds."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gateflow.config import DEFAULT
from gateflow.operators import lanes as lane_ops
from gateflow.operators.features import feature_table
from gateflow.operators.panel import PANEL_COLUMNS, build_panel
from gateflow.plans import panel_jobs
from gateflow.sources.io import table_path
from gateflow.sources.road_map import matrix_to_edges, read_road_map
from gateflow.sources.taps import read_taps, valid_taps


def test_panel_conserves_taps_and_fills_grid(spark, sf001):
    valid = valid_taps(read_taps(spark, table_path(sf001, "taps")), DEFAULT)
    p = build_panel(valid, DEFAULT)
    tot = p.agg(F.sum("inNums").alias("i"), F.sum("outNums").alias("o"), F.count(F.lit(1)).alias("n")).first()
    n_in = valid.filter("status = 1").count()
    n_out = valid.filter("status = 0").count()
    dates = valid.select("date").distinct().count()
    assert (tot["i"], tot["o"]) == (n_in, n_out)
    assert tot["n"] == dates * len(DEFAULT.stations) * 144


def test_panel_ignores_input_order_and_partitioning(spark, sf0001):
    taps = read_taps(spark, table_path(sf0001, "taps"))
    a = build_panel(valid_taps(taps, DEFAULT), DEFAULT).select(*PANEL_COLUMNS).toPandas()
    shuffled = taps.repartition(13, F.xxhash64("userID", "time")).sortWithinPartitions(F.rand(5))
    b = build_panel(valid_taps(shuffled, DEFAULT), DEFAULT).select(*PANEL_COLUMNS).toPandas()
    key = ["stationID", "startTime"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))


def test_target_day_counts_do_not_leak_into_its_features(spark, sf0001):
    taps = read_taps(spark, table_path(sf0001, "taps"))
    valid = valid_taps(taps, DEFAULT)
    edges = matrix_to_edges(read_road_map(spark, table_path(sf0001, "road_map")))
    day = dt.date(2031, 1, 31)
    target = dt.date(2031, 1, 23)

    def features(p):
        p = p.withColumn("date", F.to_date("startTime"))
        ln = lane_ops.lane_days(p.select("date").distinct(), day, DEFAULT)
        ft = feature_table(p, ln, edges, DEFAULT, "weekly")
        return (ft.filter(F.col("date") == F.lit(target)).drop("inNums", "outNums", "view", "lane", "ordinal")
                  .toPandas().sort_values(["stationID", "startTime"]).reset_index(drop=True))

    base = build_panel(valid, DEFAULT)
    later = F.to_date("startTime") >= F.lit(target)
    changed = base.withColumn("inNums", F.when(later, F.col("inNums") + 5).otherwise(F.col("inNums"))) \
                  .withColumn("outNums", F.when(later, F.col("outNums") * 3 + 1).otherwise(F.col("outNums")))
    pd.testing.assert_frame_equal(features(base), features(changed))


def test_approx_riders_within_ten_percent(spark, sf001):
    est = panel_jobs.approx_station_day_riders(spark, sf001).toPandas()
    valid = valid_taps(read_taps(spark, table_path(sf001, "taps")), DEFAULT)
    exact = valid.groupBy("stationID", "date").agg(F.countDistinct("userID").alias("exact")).toPandas()
    m = est.merge(exact, on=["stationID", "date"], how="outer")
    assert m["riders_estimate"].notna().all() and (m["riders_estimate"] >= 0).all()
    close = (m["riders_estimate"] - m["exact"]).abs() <= 0.1 * m["exact"]
    assert close.mean() >= 0.95
    again = panel_jobs.approx_station_day_riders(spark, sf001).toPandas()
    key = ["stationID", "date"]
    pd.testing.assert_frame_equal(est.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True))


def test_seeded_shuffle_is_a_repeatable_permutation(spark, sf0001):
    from gateflow.plans import lane_jobs
    a = lane_jobs.seeded_shuffle(spark, sf0001).toPandas()
    assert sorted(a["position"]) == list(range(len(a)))
    assert not a.duplicated(["stationID", "startTime"]).any()
    keys = a[["stationID", "startTime"]]
    df = (spark.createDataFrame(keys.sample(frac=1, random_state=4))
          .select(F.col("stationID").cast("int"), F.col("startTime").cast("timestamp_ntz")).repartition(7))
    b = lane_ops.seeded_order(df, ["stationID", "startTime"], seed=1).toPandas()
    m = a.merge(b, on=["stationID", "startTime"])
    assert (m["position_x"] == m["position_y"]).all()
    c = lane_ops.seeded_order(df, ["stationID", "startTime"], seed=2).toPandas()
    assert not (a.merge(c, on=["stationID", "startTime"]).pipe(lambda x: x["position_x"] == x["position_y"]).all())


@pytest.mark.parametrize("values", [[1, 2, 9], [4, 4, 4], [3, 1, 4, 1, 5, 9, 2, 6], [0, 0, 7, 0, 1]])
def test_skew_matches_pandas(spark, values):
    from gateflow.functions import moments
    df = spark.createDataFrame([(v,) for v in values], "x long")
    r = df.agg(*moments.power_sums(F.col("x"), "x")).select(
        moments.skew(F.col("x_n"), F.col("x_s1"), F.col("x_s2"), F.col("x_s3")).alias("s"),
        moments.sample_std(F.col("x_n"), F.col("x_s1"), F.col("x_s2")).alias("sd")).first()
    want = pd.Series(values, dtype=float).skew()
    assert r["s"] == pytest.approx(0.0 if pd.isna(want) else want, abs=1e-9)
    assert r["sd"] == pytest.approx(pd.Series(values, dtype=float).std(), abs=1e-9)


def test_windows_match_pandas_rolling_and_ewm(spark):
    import numpy as np
    from gateflow.operators import windows
    from pyspark.sql import Row
    vals = [int(v) for v in np.random.default_rng(11).integers(0, 20, 144)]
    base = dt.datetime(2031, 1, 5)
    p = spark.createDataFrame([Row(stationID=0, startTime=base + dt.timedelta(minutes=10 * i), inNums=v, outNums=v,
                                   date=base.date()) for i, v in enumerate(vals)])
    out = windows.source_day_features(p, DEFAULT).orderBy("startTime").toPandas()
    s = pd.Series(vals, dtype=float)
    for t in (6, 12):
        pd.testing.assert_series_equal(out[f"roll_{t}_for_in_mean"], s.rolling(t).mean(), check_names=False)
        pd.testing.assert_series_equal(out[f"roll_{t}_for_in_mean_center"], s.rolling(t, center=True).mean(),
                                       check_names=False)
        pd.testing.assert_series_equal(out[f"ewm_{t}_for_in_mean"], s.ewm(span=t).mean(), check_names=False,
                                       rtol=1e-9)


def test_ingest_splits_every_row_once(spark, odd):
    from gateflow.sources.taps import ingest
    taps = read_taps(spark, table_path(odd, "taps"))
    kept, quarantine = ingest(taps, DEFAULT)
    q = quarantine.groupBy("reason").count().toPandas().set_index("reason")["count"].to_dict()
    assert kept.count() + sum(q.values()) == taps.count()
    bad_status = taps.filter(~F.col("status").isin(0, 1) | F.col("status").isNull()).count()
    assert q.get("bad_status", 0) == bad_status
    bad_station = taps.filter(F.col("status").isin(0, 1)
                              & (~F.col("stationID").between(0, 80) | (F.col("stationID") == 54))).count()
    assert q.get("bad_station", 0) == bad_station
    assert kept.filter(~F.col("direction").isin("in", "out")).count() == 0
