"""Trips on the station network: load of every track segment, and what closing a station would do.

The network has one row per station and neighbour, so every task knows it whole; only trips grow with traffic, and they
are counted per origin, destination and hour before they are routed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Network = dict[int, list[int]]
MOST_EDGES = 1_000_000


def network(edges: DataFrame) -> Network:
    """Each station's neighbours. The edges reach the Spark driver, which checks their number first."""
    n = edges.count()
    if n > MOST_EDGES:
        raise ValueError(f"a network of {n} edges is too large to hand to every task")
    found: Network = defaultdict(list)
    for r in edges.distinct().orderBy("src", "dst").collect():
        found[r["src"]].append(r["dst"])
    return dict(found)


def shortest_paths(stations: Network, origin: int, closed: int | None = None) -> tuple[dict[int, int], dict[int, int], dict[int, list[int]]]:
    """From ``origin``: fewest hops to each station in order of hops, number of such paths, and the stations before it."""
    hops, paths, before = {origin: 0}, {origin: 1}, defaultdict(list)
    reached = [origin]
    for station in reached:
        for following in stations.get(station, []):
            if following == closed:
                continue
            if following not in hops:
                hops[following], paths[following] = hops[station] + 1, 0
                reached.append(following)
            if hops[following] == hops[station] + 1:
                paths[following] += paths[station]
                before[following].append(station)
    return hops, paths, before


def _loads(trips: pd.DataFrame, stations: Network) -> pd.DataFrame:
    """Loads by trips from one origin: from the farthest station on, all who pass it are shared out over the paths to it."""
    hops, paths, before = shortest_paths(stations, int(trips["origin"].iloc[0]))
    rows = []
    for hour, some in trips.groupby("startTime"):
        passing = defaultdict(float, zip(some["destination"], some["trips"]))
        for station in reversed(hops):
            for previous in before[station] if passing.get(station) else []:
                share = passing[station] * paths[previous] / paths[station]
                passing[previous] += share
                rows.append((previous, station, hour, share))
    return pd.DataFrame(rows, columns=["src", "dst", "startTime", "passengers"])


def segment_loads(trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Passengers per directed edge and hour of entry; a trip is divided equally among its shortest paths.

    Trips that end where they began or can't arrive load nothing. A busy origin is dealt out by date.
    """
    stations = network(edges)
    return (trips.filter("origin != destination").groupBy("origin", F.to_date("startTime"))
            .applyInPandas(lambda rows: _loads(rows, stations), "src int, dst int, startTime timestamp_ntz, passengers double")
            .groupBy("src", "dst", "startTime").agg(F.sum("passengers").alias("passengers")))


def _closures(batches: Iterator[pd.DataFrame], stations: Network, trips: dict[int, list[tuple[int, int]]]) -> Iterator[pd.DataFrame]:
    usual = {origin: shortest_paths(stations, origin)[0] for origin in trips}
    for batch in batches:
        rows = []
        for closed in batch["station"].tolist():
            own = cut_off = longer = extra = 0
            for origin, destinations in trips.items():
                hops = {} if origin == closed else shortest_paths(stations, origin, closed)[0]
                for destination, n in destinations:
                    if closed in (origin, destination):
                        own += n
                    elif destination in usual[origin] and destination not in hops:
                        cut_off += n
                    elif destination in hops and (more := hops[destination] - usual[origin][destination]):
                        longer, extra = longer + n, extra + n * more
            rows.append((closed, own, cut_off, longer, extra))
        yield pd.DataFrame(rows, columns=["station", "own_trips", "cut_off_trips", "longer_trips", "extra_hops"])


def closure_impact(trips: DataFrame, edges: DataFrame, stations: DataFrame) -> DataFrame:
    """For each of ``stations`` (column ``station``), closed alone: trips that begin or end there, trips that can't arrive any
    more, trips that take longer, and their additional hops. Trips per pair of stations are bounded by the network."""
    pairs = defaultdict(list)
    for r in trips.groupBy("origin", "destination").agg(F.sum("trips").alias("n")).collect():
        pairs[r["origin"]].append((r["destination"], r["n"]))
    return stations.repartition("station").mapInPandas(
        partial(_closures, stations=network(edges), trips=dict(pairs)),
        "station int, own_trips long, cut_off_trips long, longer_trips long, extra_hops long")
