"""Cases that the delivered tables do not hold: isolated stations, odd bucket widths, many files, interrupted runs."""

import datetime as dt
import time

import pandas as pd
from pyspark.sql import functions as F

from gateflow.functions.calendar import bucket_minute_offset
from gateflow.operators import graph
from gateflow.plans.refresh import merged_files
from gateflow.sources.io import fingerprint
from gateflow.sources.road_map import matrix_to_edges


def test_isolated_stations_are_reported(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    matrix = spark.createDataFrame([(0, 0, 1, 0), (1, 1, 0, 0), (2, 0, 0, 0)], "src int, station_0 int, station_1 int, station_2 int")
    edges = matrix_to_edges(matrix)
    stations = graph.nodes(edges, matrix)
    found = {r["station"]: r["out_degree"] for r in graph.audit(edges, stations).collect()}
    assert found == {0: 1, 1: 1, 2: 0}
    hops = {(r["src"], r["dst"]): r["hops"] for r in graph.hop_distances(edges, stations=stations).collect()}
    assert hops == {(0, 0): 0, (1, 1): 0, (2, 2): 0, (0, 1): 1, (1, 0): 1}


def test_minutes_of_a_bucket_that_crosses_the_hour(spark):
    times = [dt.datetime(2031, 1, 2, 0, 50), dt.datetime(2031, 1, 2, 1, 1), dt.datetime(2031, 1, 2, 1, 2)]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz").select(bucket_minute_offset("time", 45).alias("m"))
    assert round(pd.Series([r["m"] for r in df.collect()]).skew(), 3) == 1.730


def test_many_files_are_fingerprinted_quickly_and_changes_show(spark, tmp_path):
    for i in range(3000):
        (tmp_path / f"part-{i}").write_text("x")
    (tmp_path / "date=1").mkdir()
    (tmp_path / "date=1" / "part").write_text("x")
    before = fingerprint(spark, [str(tmp_path)], {})
    start = time.time()
    assert fingerprint(spark, [str(tmp_path)], {}) == before
    assert time.time() - start < 3
    (tmp_path / "date=1" / "part").write_text("xy")
    assert fingerprint(spark, [str(tmp_path)], {}) != before


def test_ledger_that_was_never_finished_counts_as_empty(spark, tmp_path):
    (tmp_path / "merge=1" / "_temporary").mkdir(parents=True)
    assert merged_files(spark, str(tmp_path)).count() == 0
