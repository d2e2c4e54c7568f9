"""Hand-made edge cases of the bucket, window, pooling, lane and post-processing semantics."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.operators import baseline, buckets, history, lanes, panel as panel_ops, windows
from gateflow.sources.taps import TAP_SCHEMA, valid_taps

CFG = FlowConfig(n_stations=3, excluded_stations=())


def taps(spark, rows):
    full = [Row(time=t, lineID="A", stationID=s, deviceID=d, status=st, userID="U1", payType=0,
                received_at=t, record_file="record_2031-01-05.csv") for t, s, st, d in rows]
    return spark.createDataFrame(full, TAP_SCHEMA)


def ts(h, m, s=0, day=5):
    return dt.datetime(2031, 1, day, h, m, s)


def test_bucket_statistics(spark):
    df = taps(spark, [(ts(6, 1), 0, 1, 1), (ts(6, 2), 0, 1, 2), (ts(6, 9, 59), 0, 1, 1), (ts(6, 20), 0, 1, 1)])
    p = panel_ops.build_panel(valid_taps(df, CFG), CFG).filter("stationID = 0").orderBy("startTime")
    rows = {r["startTime"].strftime("%H:%M"): r for r in p.collect()}
    a, b, c = rows["06:00"], rows["06:10"], rows["06:20"]
    assert (a["inNums"], a["minute_unique_for_inNums"], a["minute_min_for_inNums"], a["minute_max_for_inNums"]) == (3, 3, 1, 9)
    assert a["minute_mean_for_inNums"] == pytest.approx(4.0)
    assert a["minute_skew_for_inNums"] == pytest.approx(1.630059, abs=1e-6)
    assert a["device_unique_for_inNums"] == 2
    assert (b["inNums"], b["minute_mean_for_inNums"], b["minute_skew_for_inNums"]) == (0, 0.0, 0.0)
    assert (c["inNums"], c["minute_min_for_inNums"], c["minute_mean_for_inNums"], c["minute_skew_for_inNums"]) == (1, 20, 20.0, 0.0)
    assert p.count() == 144
    assert len(rows) == 144


def test_bucket_skew_is_null_below_three_and_zero_when_equal(spark):
    df = taps(spark, [(ts(7, 4), 1, 0, 1), (ts(7, 4, 30), 1, 0, 1), (ts(7, 4, 50), 1, 0, 1),
                      (ts(8, 1), 1, 0, 1), (ts(8, 5), 1, 0, 1)])
    st = {r["startTime"].hour: r for r in buckets.bucket_stats(valid_taps(df, CFG), CFG).collect()}
    assert st[7]["minute_skew"] == 0.0
    assert st[8]["minute_skew"] is None


def series_panel(spark, values, station=0, day=5):
    base = dt.datetime(2031, 1, day)
    rows = [Row(stationID=station, startTime=base + dt.timedelta(minutes=10 * i), inNums=v, outNums=v,
                date=base.date()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows)


GOLDEN = [2, 0, 4, 6, 0, 1, 5, 3]


def test_window_golden_series(spark):
    cfg = CFG.with_(roll_widths=(6,), ewm_spans=(6,))
    out = windows.source_day_features(series_panel(spark, GOLDEN), cfg).orderBy("startTime").collect()
    assert [r["shift_b_for_in"] for r in out] == [None, 2, 0, 4, 6, 0, 1, 5]
    assert [r["shift_f_for_in"] for r in out] == [0, 4, 6, 0, 1, 5, 3, None]
    trailing = [None] * 5 + [2.166667, 2.666667, 3.166667]
    centred = [None, None, None, 2.166667, 2.666667, 3.166667, None, None]
    ewm = [2.0, 0.833333, 2.256881, 3.702703, 2.403157, 1.940857, 2.906503, 2.935158]
    for got, want in zip([r["roll_6_for_in_mean"] for r in out], trailing):
        assert (got is None and want is None) or got == pytest.approx(want, abs=1e-6)
    for got, want in zip([r["roll_6_for_in_mean_center"] for r in out], centred):
        assert (got is None and want is None) or got == pytest.approx(want, abs=1e-6)
    assert [r["ewm_6_for_in_mean"] for r in out] == pytest.approx(ewm, abs=1e-6)


def test_station_boundary_default_and_compat(spark):
    a = series_panel(spark, [1] * 143 + [7], station=0)
    b = series_panel(spark, [3] * 144, station=1)
    p = a.unionByName(b)
    cfg = CFG.with_(n_stations=2)
    first = F.col("stationID") == 1
    default = windows.source_day_features(p, cfg, groups=("shift",)).filter(first).orderBy("startTime").first()
    compat = windows.source_day_features(p, cfg, compat=True, groups=("shift",)).filter(first).orderBy("startTime").first()
    assert default["shift_b_for_in"] is None
    assert compat["shift_b_for_in"] == 7


def test_compat_ewm_long_series_matches_direct_sum(spark):
    import numpy as np
    vals = [int(v) for v in np.random.default_rng(3).integers(0, 9, 3 * 144)]
    p = (series_panel(spark, vals[:144], 0).unionByName(series_panel(spark, vals[144:288], 1))
         .unionByName(series_panel(spark, vals[288:], 2)))
    cfg = CFG.with_(n_stations=60, ewm_spans=(12,))
    got = [r["ewm_12_for_in_mean"] for r in windows.source_day_features(p, cfg, compat=True, groups=("ewm",))
           .orderBy("stationID", "startTime").collect()]
    r = 1 - 2 / 13
    want = []
    for i in range(len(vals)):
        w = [r ** (i - j) for j in range(i + 1)]
        want.append(sum(wj * vals[j] for j, wj in enumerate(w)) / sum(w))
    assert got == pytest.approx(want, rel=1e-9)


def test_neighbour_pooling_golden(spark):
    lane = spark.createDataFrame([Row(view="daily", lane=0, date=dt.date(2031, 1, d), ordinal=i)
                                  for i, d in enumerate([5, 6, 7])])
    rows = []
    for st, counts in ((1, [1, 2]), (2, [2, 9])):
        for day, c in zip([5, 6], counts):
            rows.append(Row(stationID=st, startTime=dt.datetime(2031, 1, day, 8), date=dt.date(2031, 1, day),
                            inNums=c, outNums=c))
    p = spark.createDataFrame(rows)
    edges = spark.createDataFrame([Row(src=0, dst=1), Row(src=0, dst=2)])
    nh = history.neighbour_history(history.lane_panel(p, lane), edges, CFG)
    r = nh.filter("stationID = 0 AND ordinal = 2").first()
    assert (r["con_for_in_min"], r["con_for_in_max"], r["con_for_in_mean"]) == (1.0, 9.0, 3.5)
    assert r["con_for_in_std"] == pytest.approx(3.696846, abs=1e-6)
    assert r["con_for_in_skew"] == pytest.approx(1.900104, abs=1e-6)


@pytest.mark.parametrize("days,forecast,checks", [
    (list(range(2, 27)), 27, {("weekly", 27): 20, ("daily", 27): 26}),
    (list(range(2, 26)) + [30], 31, {("weekly", 30): 23, ("daily", 30): 25, ("daily", 7): 4}),
])
def test_lane_sources(spark, days, forecast, checks):
    """Both historical runs, as days of January 2019, keep their source days."""
    dates = spark.createDataFrame([Row(date=dt.date(2019, 1, d)) for d in days])
    ln = lanes.lane_days(dates, dt.date(2019, 1, forecast), CFG)
    got = {(r["view"], r["date"].day): r["source_date"] for r in ln.collect()}
    for (view, day), src in checks.items():
        assert got[(view, day)] == dt.date(2019, 1, src)


def test_post_processing_golden(spark):
    df = spark.createDataFrame([Row(w=2.5, d=3.5), Row(w=-1.2, d=10.4), Row(w=None, d=None)],
                               "w double, d double")
    cfg = FlowConfig()
    out = df.select(baseline.clean_forecast(F.col("w")).alias("cw"), baseline.clean_forecast(F.col("d")).alias("cd"))
    early = out.select(baseline.blend(F.col("cw"), F.col("cd"), dt.date(2031, 1, 20), cfg).alias("b")).collect()
    late = out.select(baseline.blend(F.col("cw"), F.col("cd"), dt.date(2031, 1, 31), cfg).alias("b")).collect()
    assert [(r["cw"], r["cd"]) for r in out.collect()] == [(2, 4), (0, 10), (0, 0)]
    assert [r["b"] for r in early] == pytest.approx([2.8, 4.0, 0.0])
    assert [r["b"] for r in late] == pytest.approx([3.072, 5.76, 0.0])


def test_weekend_forecast_split_rules(spark):
    """Sunday forecast: weekly inNums drops Monday targets, outNums Mondays and Tuesdays;
    the validation Saturday is kept; the daily lane holds every day."""
    days = [dt.date(2031, 3, 1) + dt.timedelta(days=i) for i in range(29)]
    dates = spark.createDataFrame([Row(date=d) for d in days])
    sunday = dt.date(2031, 3, 30)
    assert sunday.isoweekday() == 7
    ln = lanes.lane_days(dates, sunday, CFG)
    sp = lanes.temporal_split(ln, sunday, CFG).toPandas()
    wk = sp[sp.view == "weekly"]
    dow = lambda s: s.apply(lambda d: d.isoweekday())
    tin = wk[(wk.label == "inNums") & (wk.split == "train")]
    tout = wk[(wk.label == "outNums") & (wk.split == "train")]
    assert 1 not in set(dow(tin.date)) and 2 in set(dow(tin.date))
    assert not ({1, 2} & set(dow(tout.date)))
    assert set(wk[wk.split == "valid"].date) == {dt.date(2031, 3, 29)}
    assert set(wk[wk.split == "test"].date) == {sunday}
    daily = sp[(sp.view == "daily") & (sp.label == "inNums")]
    assert set(dow(daily.date)) == set(range(1, 8))
