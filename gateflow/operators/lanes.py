"""Forecasting lanes: which history dates feed which target date.

A lane is an ordered list of dates in which each date (the target) is predicted from the
date before it in the lane (the source). The weekly view has one lane per weekday; the daily
view has one lane of every date for a weekend forecast day, otherwise of Monday-Friday
dates. Calendar gaps are closed: a Monday's daily source is the previous Friday present.

Lane tables hold one row per date and view, so they are tiny (two rows per calendar day);
they are the only tables broadcast into the panel-sized plans here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.functions.calendar import excluded_date_filter, iso_weekday, minutes, slot_key

VIEWS = ("weekly", "daily")


def calendar(valid: DataFrame, day: dt.date, cfg: FlowConfig) -> DataFrame:
    """History dates before ``day`` holding a valid tap, plus ``day``, with lane membership."""
    per = (valid.filter(F.col("date") < F.lit(day)).groupBy("date")
                .agg(F.count(F.lit(1)).alias("valid_taps"),
                     F.size(F.collect_set("stationID")).cast("long").alias("stations")))
    spark = valid.sparkSession
    fday = spark.range(1).select(F.lit(day).alias("date"), F.lit(0).cast("long").alias("valid_taps"),
                                 F.lit(0).cast("long").alias("stations"))
    allrows = per.unionByName(fday)
    d = F.col("date")
    dow = iso_weekday(d)
    excluded = excluded_date_filter(d, cfg)
    weekend = day.isoweekday() >= 6
    return allrows.select(
        "date", dow.alias("dayofweek"), F.dayofmonth(d).alias("day"),
        F.col("valid_taps").cast("long"), F.col("stations").cast("long"),
        excluded.alias("excluded"),
        F.when(~excluded, dow).alias("weekly_lane"),
        (~excluded & (F.lit(weekend) | (dow <= 5))).alias("in_daily_lane"),
    )


def lane_days(dates: DataFrame, day: dt.date, cfg: FlowConfig) -> DataFrame:
    """(view, lane, date, ordinal, source_date) over history dates before ``day`` plus ``day``.

    ``dates`` has one column ``date`` (the panel's dates). Ordinals count from 0 per lane;
    the source date is the previous lane date (NULL at ordinal 0).
    """
    spark = dates.sparkSession
    d = F.col("date")
    hist = dates.select("date").distinct().filter((d < F.lit(day)) & ~excluded_date_filter(d, cfg))
    all_dates = hist.unionByName(spark.range(1).select(F.lit(day).alias("date")))
    weekly = all_dates.select(F.lit("weekly").alias("view"), iso_weekday(d).alias("lane"), "date")
    daily_days = [1, 2, 3, 4, 5, 6, 7] if day.isoweekday() >= 6 else [1, 2, 3, 4, 5]
    daily = (all_dates.filter(iso_weekday(d).isin(daily_days))
                      .select(F.lit("daily").alias("view"), F.lit(0).alias("lane"), "date"))
    w = Window.partitionBy("view", "lane").orderBy("date")
    return (weekly.unionByName(daily)
            .withColumn("ordinal", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("source_date", F.lag("date").over(w))
            .select("view", F.col("lane").cast("int"), "date", "ordinal", "source_date"))


def local_lanes(lanes: DataFrame) -> DataFrame:
    """The lane calendar as a local table: two rows per calendar day reach the Spark driver once,
    so later plans broadcast a literal relation instead of re-deriving it from the panel."""
    spark = lanes.sparkSession
    return spark.createDataFrame(lanes.collect(), lanes.schema)


def targets(lanes: DataFrame) -> DataFrame:
    return lanes.filter(F.col("ordinal") >= 1)


def target_spine(lanes: DataFrame, cfg: FlowConfig, views=VIEWS) -> DataFrame:
    """One row per view, target date, kept station and slot, with the source slot's start."""
    slots = cfg.slots_per_day
    width = cfg.bucket_minutes
    t = targets(lanes).filter(F.col("view").isin(list(views)))
    first = F.col("date").cast("timestamp_ntz")
    spine = t.select(
        "view", "lane", "date", "ordinal", "source_date",
        F.explode(F.array(*[F.lit(s) for s in cfg.stations])).alias("stationID"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    return (spine
            .withColumn("startTime", first + minutes(F.col("slot") * width))
            .withColumn("source_startTime", F.col("source_date").cast("timestamp_ntz") + minutes(F.col("slot") * width))
            .withColumn("same_period", slot_key("startTime"))
            .withColumn("stationID", F.col("stationID").cast("int")))


def split_label(date_col, day: dt.date):
    """'test' for the forecast day, 'valid' for the calendar day before it, else 'train'."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.when(d == F.lit(day), F.lit("test"))
             .when(d == F.lit(day - dt.timedelta(days=1)), F.lit("valid"))
             .otherwise(F.lit("train")))


def dropped_weekdays(view: str, label: str, day: dt.date, cfg: FlowConfig) -> list[int]:
    """Training weekdays dropped for a weekly model when the forecast day is a weekend day."""
    if view != "weekly" or day.isoweekday() < 6:
        return []
    return list(cfg.weekend_drop_in if label == "inNums" else cfg.weekend_drop_out)


def temporal_split(lanes: DataFrame, day: dt.date, cfg: FlowConfig) -> DataFrame:
    """(view, label, date, split, rows) for every kept target date."""
    t = targets(lanes)
    rows = len(cfg.stations) * cfg.slots_per_day
    parts = []
    for label in ("inNums", "outNums"):
        lab = t.select("view", F.lit(label).alias("label"), "date", split_label("date", day).alias("split"))
        for view in VIEWS:
            drop = dropped_weekdays(view, label, day, cfg)
            if drop:
                lab = lab.filter(~((F.col("view") == view) & (F.col("split") == "train")
                                   & iso_weekday("date").isin(drop)))
        parts.append(lab)
    out = parts[0].unionByName(parts[1])
    return out.withColumn("rows", F.lit(rows).cast("long"))


def with_position(df: DataFrame, group, order: list) -> DataFrame:
    """0-based rank in (group, *order) order without a single-partition window.

    Rank = rows of earlier groups (a cumulative sum over the small per-group count table)
    + rank inside the group (a window partitioned by the group).
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(group, (F.sum("_n").over(Window.orderBy(group)) - F.col("_n")).alias("_off"))
    inner = F.row_number().over(Window.partitionBy(group).orderBy(*order)) - 1
    return (df.withColumn("_inner", inner).join(F.broadcast(offsets), group)
              .withColumn("position", (F.col("_off") + F.col("_inner")).cast("long"))
              .drop("_off", "_inner"))


def seeded_order(df: DataFrame, keys: list[str], seed: int = 1, buckets: int = 1024) -> DataFrame:
    """A repeatable pseudo-random permutation: ``position`` ranks rows by a seeded hash of ``keys``.

    The hash depends only on the seed and the key values, so the result is the same under any
    partitioning or input order. Ranking runs per hash bucket (uniformly filled) plus offsets.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (with_position(df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets))),
                          "_b", ["_h", *keys])
            .drop("_h", "_b"))
