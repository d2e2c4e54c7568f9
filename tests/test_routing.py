"""Loads and closures on small networks, and their laws on the whole tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from gateflow.operators.routing import closure_impact, segment_loads
from gateflow.plans import graph_jobs, panel_jobs

HOUR = dt.datetime(2031, 1, 6, 8)
TRIPS = "origin int, destination int, startTime timestamp_ntz, trips long"


def edges_of(spark, pairs):
    return spark.createDataFrame([e for a, b in pairs for e in ((a, b), (b, a))], "src int, dst int")


def test_trips_are_shared_among_shortest_paths(spark):
    edges = edges_of(spark, [(0, 1), (1, 3), (0, 2), (2, 3), (3, 3), (8, 9)])
    trips = spark.createDataFrame([(0, 3, HOUR, 3), (0, 0, HOUR, 5), (0, 9, HOUR, 7)], TRIPS)
    found = {(r.src, r.dst): r.passengers for r in segment_loads(trips, edges).collect()}
    assert found == {(0, 1): 1.5, (1, 3): 1.5, (0, 2): 1.5, (2, 3): 1.5}


def test_closing_a_station_of_a_ring_makes_trips_longer(spark):
    edges = edges_of(spark, [(0, 1), (1, 2), (2, 3), (3, 4), (4, 0), (4, 5)])
    trips = spark.createDataFrame([(0, 2, HOUR, 3), (5, 1, HOUR, 2), (1, 1, HOUR, 4)], TRIPS)
    found = {r.station: tuple(r)[1:] for r in closure_impact(trips, edges, spark.range(6).selectExpr("cast(id as int) station")).collect()}
    assert found == {0: (3, 0, 2, 2), 1: (6, 0, 3, 3), 2: (3, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 2, 0, 0), 5: (2, 0, 0, 0)}


def test_passengers_add_up_to_trips_times_hops(spark):
    folder = os.path.join(data_root(), "sf0.001")
    load = {r[0]: r[1] for r in graph_jobs.segment_load(spark, folder).groupBy("startTime").agg(F.sum("passengers")).collect()}
    trips = panel_jobs.od_flows(spark, folder).withColumnsRenamed({"origin": "src", "destination": "dst"})
    hops = trips.join(graph_jobs.station_hop_distances(spark, folder), ["src", "dst"]).filter("hops > 0")
    expected = {r[0]: r[1] for r in hops.groupBy("startTime").agg(F.sum(F.col("trips") * F.col("hops"))).collect()}
    assert expected and load == pytest.approx(expected)
