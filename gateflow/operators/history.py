"""Slot history of a station, and of its neighbours, over earlier dates of a lane.

For a target date with lane ordinal k the statistics cover lane dates with ordinal < k.
They are computed once per lane as running aggregates over the ordinal (linear in the
number of dates, not quadratic), keyed at ordinal + 1, then joined to the targets. All
moments come from running power sums, so the day-level partial aggregates merge exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.functions import moments
from gateflow.functions.calendar import slot_key

DIRS = {"in": "inNums", "out": "outNums"}


def lane_panel(panel: DataFrame, lanes: DataFrame) -> DataFrame:
    """Panel rows of every lane date (the forecast day has none), tagged with view, lane, ordinal."""
    lp = panel.select("stationID", "startTime", "date", "inNums", "outNums")
    # The lane table has two rows per calendar day, so broadcasting it is bounded by the calendar.
    return (lp.join(F.broadcast(lanes.select("view", "lane", "date", "ordinal")), "date")
              .withColumn("same_period", slot_key("startTime")))



def _moment_columns(df: DataFrame, prefix: str, d: str, with_std: bool) -> list:
    n, s1, s2, s3 = (F.col(f"_{d}_{k}") for k in ("n", "s1", "s2", "s3"))
    cols = [F.col(f"_{d}_min").cast("double").alias(f"{prefix}_{d}_min"),
            F.col(f"_{d}_max").cast("double").alias(f"{prefix}_{d}_max"),
            moments.mean(n, s1).alias(f"{prefix}_{d}_mean")]
    if with_std:
        cols.append(moments.sample_std(n, s1, s2).alias(f"{prefix}_{d}_std"))
    cols.append(moments.skew(n, s1, s2, s3).alias(f"{prefix}_{d}_skew"))
    return cols


def sum_type_for(panel: DataFrame, cfg: FlowConfig) -> str:
    """Exact power-sum type for history over ``panel``: any pooled group holds at most
    dates x stations values, each at most the panel's largest count (one small aggregate)."""
    r = panel.agg(F.max(F.greatest("inNums", "outNums")).alias("m"),
                  F.countDistinct("date").alias("d")).first()
    return moments.exact_sum_type(r["m"], (r["d"] or 1) * cfg.n_stations)


def slot_history(lp: DataFrame, cfg: FlowConfig, sum_type: str = moments.DEC) -> DataFrame:
    """period_for_<d>_{min,max,mean,skew} per (view, lane, stationID, same_period, target ordinal)."""
    key = ["view", "lane", "stationID", "same_period"]
    w = Window.partitionBy(*key).orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    running = []
    for d, lab in DIRS.items():
        x = moments.dec(F.col(lab), sum_type)
        running += [F.count(F.col(lab)).over(w).alias(f"_{d}_n"), F.sum(x).over(w).alias(f"_{d}_s1"),
                    F.sum(x * x).over(w).alias(f"_{d}_s2"), F.sum(x * x * x).over(w).alias(f"_{d}_s3"),
                    F.min(lab).over(w).alias(f"_{d}_min"), F.max(lab).over(w).alias(f"_{d}_max")]
    r = lp.select(*key, (F.col("ordinal") + 1).alias("ordinal"), *running)
    return r.select(*key, "ordinal", *[c for d in DIRS for c in _moment_columns(r, "period_for", d, False)])


def neighbour_history(lp: DataFrame, edges: DataFrame, cfg: FlowConfig, sum_type: str = moments.DEC) -> DataFrame:
    """con_for_<d>_{min,max,mean,std,skew} per (view, lane, stationID, same_period, target ordinal).

    Each (neighbour, earlier date) count is one observation. The join to the edge list
    multiplies rows by the degree, so it is aggregated per (station, date, slot) right away;
    the running window then accumulates those day-level partials.
    """
    # Edges of a station network are bounded by stations squared; the caller checks the size.
    nb = lp.join(edges.select(F.col("src").alias("s"), F.col("dst").alias("stationID")), "stationID")
    day_key = ["view", "lane", "ordinal", "s", "same_period"]
    aggs = []
    for d, lab in DIRS.items():
        x = moments.dec(F.col(lab), sum_type)
        aggs += [F.count(F.col(lab)).alias(f"{d}_n"), F.sum(x).alias(f"{d}_s1"), F.sum(x * x).alias(f"{d}_s2"),
                 F.sum(x * x * x).alias(f"{d}_s3"), F.min(lab).alias(f"{d}_min"), F.max(lab).alias(f"{d}_max")]
    day = nb.groupBy(*day_key).agg(*aggs).withColumnRenamed("s", "stationID")
    key = ["view", "lane", "stationID", "same_period"]
    w = Window.partitionBy(*key).orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    running = []
    for d in DIRS:
        running += [F.sum(f"{d}_{k}").over(w).alias(f"_{d}_{k}") for k in ("n", "s1", "s2", "s3")]
        running += [F.min(f"{d}_min").over(w).alias(f"_{d}_min"), F.max(f"{d}_max").over(w).alias(f"_{d}_max")]
    r = day.select(*key, (F.col("ordinal") + 1).alias("ordinal"), *running)
    return r.select(*key, "ordinal", *[c for d in DIRS for c in _moment_columns(r, "con_for", d, True)])
