"""Streaming sinks are exactly-once: a stop and restart over one checkpoint changes nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from gateflow.config import DEFAULT
from gateflow.sources.taps import TAP_SCHEMA
from gateflow.streaming import bucket_counts, day_totals, panel_upsert
from gateflow.streaming.source import read_tap_stream


def feed_rows():
    base = dt.datetime(2031, 1, 6, 8, 0)
    rows = []
    for i in range(40):
        t = base + dt.timedelta(minutes=3 * i)
        late = dt.timedelta(hours=5) if i % 7 == 0 else dt.timedelta(seconds=30)
        rows.append(Row(time=t, lineID=" B" if i % 5 == 0 else "B", stationID=i % 4, deviceID=i % 3, status=i % 2,
                        userID=f"U{i % 9}", payType=None if i % 11 == 0 else i % 4, received_at=t + late,
                        record_file="record_2031-01-06.csv"))
    rows.append(Row(time=base, lineID="B", stationID=54, deviceID=1, status=1, userID="U1", payType=1,
                    received_at=base, record_file="record_2031-01-06.csv"))
    rows.append(Row(time=base, lineID="B", stationID=2, deviceID=1, status=3, userID="U1", payType=1,
                    received_at=base, record_file="record_2031-01-06.csv"))
    rows.append(rows[3])
    return rows


def stage(spark, folder, rows, parts):
    n = len(rows)
    for k in range(parts):
        chunk = rows[k * n // parts:(k + 1) * n // parts]
        spark.createDataFrame(chunk, TAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/part_{k:03d}")


def test_bucket_counts_survive_restart(spark):
    rows = feed_rows()
    base = tempfile.mkdtemp(prefix="stream-test-")
    stage(spark, f"{base}/feed", rows[:20], 2)
    bucket_counts.run(read_tap_stream(spark, f"{base}/feed/*", 1), f"{base}/out", f"{base}/chk", DEFAULT)
    stage_more = rows[20:]
    spark.createDataFrame(stage_more, TAP_SCHEMA).coalesce(1).write.parquet(f"{base}/feed/part_900")
    bucket_counts.run(read_tap_stream(spark, f"{base}/feed/*", 1), f"{base}/out", f"{base}/chk", DEFAULT)
    bucket_counts.run(read_tap_stream(spark, f"{base}/feed/*", 1), f"{base}/out", f"{base}/chk", DEFAULT)
    got = bucket_counts.read_counts(spark, f"{base}/out").agg(F.sum("taps")).first()[0]
    late = bucket_counts.read_late(spark, f"{base}/out")
    valid = [r for r in rows if r.status in (0, 1) and r.stationID != 54]
    on_time = [r for r in valid if (r.received_at - r.time) <= dt.timedelta(hours=2)]
    assert got == len(on_time)
    assert late.count() == len(valid) - len(on_time)
    assert set(r["lateness_seconds"] for r in late.collect()) == {5 * 3600}
    assert os.path.isdir(f"{base}/chk")


def test_day_totals_and_panel_upsert_match_batch(spark):
    from gateflow.operators.panel import PANEL_COLUMNS, build_panel
    from gateflow.sources.taps import valid_taps
    rows = feed_rows()
    base = tempfile.mkdtemp(prefix="stream-test-")
    stage(spark, f"{base}/feed", rows, 3)
    s = read_tap_stream(spark, f"{base}/feed/*", 1)
    day_totals.run(s, f"{base}/dt", f"{base}/chk1", DEFAULT)
    panel_upsert.run(read_tap_stream(spark, f"{base}/feed/*", 1), f"{base}/state", f"{base}/panel", f"{base}/chk2", DEFAULT)
    t = day_totals.read_totals(spark, f"{base}/dt").toPandas()
    batch = spark.createDataFrame(rows, TAP_SCHEMA)
    v = valid_taps(batch, DEFAULT)
    assert t["taps"].sum() == v.count()
    want = build_panel(v, DEFAULT).select(*PANEL_COLUMNS).toPandas().sort_values(["stationID", "startTime"]).reset_index(drop=True)
    got = panel_upsert.read_stream_panel(spark, f"{base}/panel").select(*PANEL_COLUMNS).toPandas() \
        .sort_values(["stationID", "startTime"]).reset_index(drop=True)
    import pandas as pd
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
