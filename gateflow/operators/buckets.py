"""Per-bucket tap statistics.

All statistics are built from aggregates that merge: counts, power sums of the minute
offset, minima, maxima and small sets (lines, gates, payment kinds and minutes of one
station-bucket are bounded by the station's hardware, not by the data volume). Spark
combines them map-side before the shuffle, so a hot station costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.functions import moments
from gateflow.functions.calendar import bucket_minute_offset, bucket_start

STAT_SUFFIXES = ["line_unique", "device_unique", "pay_unique", "minute_unique",
                 "minute_min", "minute_max", "minute_mean", "minute_skew"]


def with_bucket(valid: DataFrame, width: int) -> DataFrame:
    """Adds ``startTime``, the minute-of-hour ``m`` and its offset ``mo`` within the bucket."""
    return (valid.withColumn("startTime", bucket_start("time", width))
                 .withColumn("m", F.minute("time"))
                 .withColumn("mo", bucket_minute_offset("time", width)))


def bucket_state(valid: DataFrame, cfg: FlowConfig, width: int | None = None) -> DataFrame:
    """Mergeable state per (stationID, direction, startTime).

    Columns: n, lines/devices/pays/mins (sets), mmin, mmax, s1, s2, s3 (power sums of the
    minute offset, as longs; offsets are below 60 so cubes stay small).
    """
    width = width or cfg.bucket_minutes
    b = with_bucket(valid, width)
    mo = F.col("mo").cast("long")
    return b.groupBy("stationID", "direction", "startTime").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set("lineID").alias("lines"),
        F.collect_set("deviceID").alias("devices"),
        F.collect_set("payType").alias("pays"),
        F.collect_set("m").alias("mins"),
        F.min("m").alias("mmin"),
        F.max("m").alias("mmax"),
        F.sum(mo).alias("s1"),
        F.sum(mo * mo).alias("s2"),
        F.sum(mo * mo * mo).alias("s3"),
        F.sum("m").alias("msum"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Combine partial states of the same key (e.g. from several micro-batches)."""
    def union_sets(c):
        return F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return states.groupBy("stationID", "direction", "startTime").agg(
        F.sum("n").alias("n"), union_sets("lines"), union_sets("devices"), union_sets("pays"),
        union_sets("mins"), F.min("mmin").alias("mmin"), F.max("mmax").alias("mmax"),
        F.sum("s1").alias("s1"), F.sum("s2").alias("s2"), F.sum("s3").alias("s3"),
        F.sum("msum").alias("msum"))


def finalize_state(state: DataFrame, small_n_skew=None) -> DataFrame:
    """Turn merged state into per-bucket statistics (occupied buckets only)."""
    n = F.col("n")
    return state.select(
        "stationID", "direction", "startTime",
        n.alias("taps"),
        F.size("lines").cast("long").alias("lines"),
        F.size("devices").cast("long").alias("devices"),
        F.size("pays").cast("long").alias("pay_types"),
        F.size("mins").cast("long").alias("minutes"),
        F.col("mmin").cast("int").alias("minute_min"),
        F.col("mmax").cast("int").alias("minute_max"),
        (F.col("msum").cast("double") / n.cast("double")).alias("minute_mean"),
        moments.skew(n, F.col("s1"), F.col("s2"), F.col("s3"), small_n_skew).alias("minute_skew"),
    )


def bucket_stats(valid: DataFrame, cfg: FlowConfig, width: int | None = None, small_n_skew=None) -> DataFrame:
    return finalize_state(bucket_state(valid, cfg, width), small_n_skew)
