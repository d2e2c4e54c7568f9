"""Delivery audits over raw taps, approximate rider counts and trips between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.sources.taps import TAP_COLUMNS

FILE_DATE_PATTERN = r"record_(\d{4}-\d{2}-\d{2})\.csv"
# Taps that a task sorts by card and time; more taps take more tasks.
SORTED_TAPS = 1_000_000


def file_report(taps: DataFrame, cfg: FlowConfig) -> DataFrame:
    """One row per ``record_file``: size, distinct rows, invalid codes, nulls, taps of other dates.

    Plan: group by every column first (NULLs group together, so repeats collapse to one row
    with a multiplicity; partial aggregation runs map-side), then fold those groups per file.
    No per-file set is ever collected, so a huge file is as cheap as a small one.
    """
    g = taps.groupBy(*TAP_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    s, st = F.col("status"), F.col("stationID")
    file_date = F.try_to_date(F.regexp_extract("record_file", FILE_DATE_PATTERN, 1), "yyyy-MM-dd")

    def count_if(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    excluded = st.isin(list(cfg.excluded_stations)) if cfg.excluded_stations else F.lit(False)
    return g.groupBy("record_file").agg(
        F.sum(c).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        count_if(s.isNull() | ~s.isin(cfg.entry_status, cfg.exit_status)).alias("bad_status"),
        count_if(F.coalesce(excluded, F.lit(False))).alias("excluded_station"),
        count_if(st.isNull() | (st < 0) | (st > cfg.n_stations - 1)).alias("unknown_station"),
        count_if(F.col("lineID").isNull()).alias("null_line"),
        count_if(F.col("deviceID").isNull()).alias("null_device"),
        count_if(F.col("payType").isNull()).alias("null_pay"),
        count_if(F.col("userID").isNull()).alias("null_user"),
        count_if(~F.to_date("time").eqNullSafe(file_date)).alias("other_date_taps"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def approx_riders(valid: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct card ids per station and date (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so even a station holding a third of all taps costs one small
    sketch per task; identical inputs give identical estimates.
    """
    return (valid.groupBy("stationID", "date")
                 .agg(F.approx_count_distinct("userID", rsd).cast("double").alias("riders_estimate")))


def line_share(valid: DataFrame) -> DataFrame:
    """Valid taps per station and reported line label (exact text, NULL as its own label),
    with the label's share of the station's valid taps.

    Transfer stations legitimately report several lines; any other station with more than one
    label, or a label differing only in case or spaces, points at gate configuration faults.
    The per-station total is a window over the aggregated rows (a few labels per station).
    """
    per = valid.groupBy("stationID", "lineID").agg(F.count(F.lit(1)).alias("taps"))
    total = F.sum("taps").over(Window.partitionBy("stationID"))
    return per.select("stationID", "lineID", F.col("taps").cast("long"),
                      (F.col("taps") / total).cast("double").alias("share"))


def trip_counts(valid: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Trips per origin, destination and hour of entry: a card's entry directly followed by an exit.

    At equal times exits come before entries, then the lower station. Repeated taps stand side by side in that order, so
    only the last of them can be followed by an exit, and a trip counts once. Taps are dealt out by card in parts of a
    bounded size, which tasks sort.
    """
    taps = valid.filter(F.col("userID").isNotNull()).select("userID", "time", "status", "stationID")
    usual = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taps = taps.repartition(max(usual, -(-taps.count() // SORTED_TAPS)), "userID")
    entry = F.col("status") == cfg.entry_status
    by_card = Window.partitionBy("userID").orderBy("time", entry, "stationID")
    following = F.lead(F.struct("status", "stationID")).over(by_card)
    return (taps.withColumn("next", following).filter(entry & (F.col("next.status") == cfg.exit_status))
                .groupBy(F.col("stationID").alias("origin"), F.col("next.stationID").alias("destination"),
                         F.date_trunc("hour", "time").cast("timestamp_ntz").alias("startTime"))
                .agg(F.count(F.lit(1)).alias("trips")))


def lateness_profile(valid: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Per arrival date: valid taps, those later than ``late_after_seconds``, and exact lateness quantiles.

    Quantiles are occurring values in whole seconds, read from a histogram of seconds per date, so no task
    holds or sorts a date's taps.
    """
    lateness = F.expr("CAST(CAST(received_at - time AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    seconds = (valid.filter(F.col("received_at").isNotNull())
                    .select(F.to_date("received_at").alias("arrival_date"), lateness.alias("lateness"))
                    .groupBy("arrival_date", F.floor("lateness").cast("long").alias("seconds"))
                    .agg(F.count(F.lit(1)).alias("taps"), F.count_if(F.col("lateness") > cfg.late_after_seconds).alias("late")))
    date = Window.partitionBy("arrival_date")
    ranked = (seconds.withColumn("up_to", F.sum("taps").over(date.orderBy("seconds")))
                     .withColumn("total", F.sum("taps").over(date)))

    def least_covering(permille: int):
        return F.min(F.when(F.col("up_to") * 1000 >= F.col("total") * permille, F.col("seconds")))

    return ranked.groupBy("arrival_date").agg(
        F.sum("taps").alias("valid_taps"), F.sum("late").alias("late_taps"),
        (F.sum("late") / F.sum("taps")).alias("late_share"),
        least_covering(500).alias("seconds_p50"), least_covering(900).alias("seconds_p90"),
        least_covering(990).alias("seconds_p99"), least_covering(999).alias("seconds_p999"),
        F.max("seconds").alias("seconds_max"))
