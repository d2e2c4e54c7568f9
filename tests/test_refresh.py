"""Incremental refresh: any merge order and batch size, repeated merges, equal the batch panel."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Row

from gateflow.config import FlowConfig
from gateflow.operators.panel import PANEL_COLUMNS, build_panel
from gateflow.plans import refresh
from gateflow.plans.refresh import read_refreshed_panel, refresh_panel
from gateflow.sources.taps import TAP_SCHEMA, valid_taps

CFG = FlowConfig(n_stations=3, excluded_stations=())


def rows():
    out = []
    for day in (5, 6, 7):
        for i in range(12):
            t = dt.datetime(2031, 1, day, 7, 0) + dt.timedelta(minutes=7 * i)
            arrival = day + 1 if (day == 5 and i % 4 == 0) else day
            out.append(Row(time=t, lineID="A", stationID=i % 3, deviceID=i % 2, status=i % 2, userID=f"U{i}",
                           payType=i % 4, received_at=t, record_file=f"record_2031-01-0{arrival}.csv"))
    return out


def panel_of(spark, folder):
    return read_refreshed_panel(spark, folder).select(*PANEL_COLUMNS).toPandas() \
        .sort_values(["stationID", "startTime"]).reset_index(drop=True)


def test_refresh_equals_batch_panel_in_any_order(spark):
    taps = spark.createDataFrame(rows(), TAP_SCHEMA)
    want = build_panel(valid_taps(taps, CFG), CFG).select(*PANEL_COLUMNS).toPandas() \
        .sort_values(["stationID", "startTime"]).reset_index(drop=True)
    files = ["record_2031-01-05.csv", "record_2031-01-06.csv", "record_2031-01-07.csv"]
    for order in ([[files[0]], [files[1]], [files[2]]], [[files[2], files[1]], [files[0]], [files[0]]]):
        base = tempfile.mkdtemp(prefix="refresh-test-")
        for batch in order:
            refresh_panel(spark, taps, f"{base}/panel", batch, CFG)
        pd.testing.assert_frame_equal(panel_of(spark, f"{base}/panel"), want, check_dtype=False)


def test_readers_see_the_old_panel_until_a_merge_is_complete(spark, monkeypatch, tmp_path):
    taps = spark.createDataFrame(rows(), TAP_SCHEMA)
    folder = str(tmp_path / "panel")
    refresh_panel(spark, taps, folder, ["record_2031-01-05.csv"], CFG)
    old, before = panel_of(spark, folder), read_refreshed_panel(spark, folder)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(refresh, "publish_text", stop)
        refresh_panel(spark, taps, folder, ["record_2031-01-06.csv"], CFG)
    pd.testing.assert_frame_equal(panel_of(spark, folder), old)
    refresh_panel(spark, taps, folder, ["record_2031-01-06.csv"], CFG)
    assert len(panel_of(spark, folder)) == 2 * len(old) and before.count() == len(old)
