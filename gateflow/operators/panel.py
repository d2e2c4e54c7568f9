"""The gap-free panel: one row per kept station, date holding a valid tap, and bucket.

Plan: scan -> filter -> one aggregation keyed (stationID, startTime) with both directions as
conditional aggregates (no pivot, no join between directions) -> left join onto the
generated grid (stations x observed dates x slots, made with ``explode`` rather than a
join) -> zero fill. The aggregation output is already hash-partitioned on the join keys, so
only the small grid is shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.functions import moments
from gateflow.functions.calendar import iso_weekday, minutes
from gateflow.operators.buckets import STAT_SUFFIXES, with_bucket

LABELS = {"in": "inNums", "out": "outNums"}

PANEL_COLUMNS = (["stationID", "startTime", "endTime", "dayofweek", "day", "hour"]
                 + [c for lab in ("inNums", "outNums")
                    for c in [lab] + [f"{s}_for_{lab}" for s in STAT_SUFFIXES]])


def _stat_exprs(d: str) -> list[Column]:
    """Conditional aggregates of one direction inside a (stationID, startTime) group."""
    is_d = F.col("direction") == d

    def on(c):
        return F.when(is_d, c)

    mo = F.col("mo").cast("long")
    return [
        F.count(on(F.lit(1))).alias(f"{d}_n"),
        F.size(F.collect_set(on(F.col("lineID")))).cast("long").alias(f"{d}_lines"),
        F.size(F.collect_set(on(F.col("deviceID")))).cast("long").alias(f"{d}_devices"),
        F.size(F.collect_set(on(F.col("payType")))).cast("long").alias(f"{d}_pays"),
        F.size(F.collect_set(on(F.col("m")))).cast("long").alias(f"{d}_mins"),
        F.min(on(F.col("m"))).alias(f"{d}_mmin"),
        F.max(on(F.col("m"))).alias(f"{d}_mmax"),
        F.sum(on(F.col("m").cast("long"))).alias(f"{d}_msum"),
        F.sum(on(mo)).alias(f"{d}_s1"),
        F.sum(on(mo * mo)).alias(f"{d}_s2"),
        F.sum(on(mo * mo * mo)).alias(f"{d}_s3"),
    ]


def _finish(d: str) -> list[Column]:
    """Zero-filled statistics of one direction after the grid join."""
    lab = LABELS[d]
    n = F.coalesce(F.col(f"{d}_n"), F.lit(0)).cast("long")

    def z(c, t="long"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    mean = F.when(n > 0, F.col(f"{d}_msum").cast("double") / n.cast("double")).otherwise(F.lit(0.0))
    skew = F.coalesce(moments.skew(n, F.col(f"{d}_s1"), F.col(f"{d}_s2"), F.col(f"{d}_s3"), 0.0), F.lit(0.0))
    return [
        n.alias(lab),
        z(f"{d}_lines").alias(f"line_unique_for_{lab}"),
        z(f"{d}_devices").alias(f"device_unique_for_{lab}"),
        z(f"{d}_pays").alias(f"pay_unique_for_{lab}"),
        z(f"{d}_mins").alias(f"minute_unique_for_{lab}"),
        z(f"{d}_mmin", "int").alias(f"minute_min_for_{lab}"),
        z(f"{d}_mmax", "int").alias(f"minute_max_for_{lab}"),
        mean.alias(f"minute_mean_for_{lab}"),
        skew.alias(f"minute_skew_for_{lab}"),
    ]


def panel_aggregates(valid: DataFrame, cfg: FlowConfig, width: int) -> DataFrame:
    """Occupied (stationID, startTime) cells with both directions' raw aggregates."""
    b = with_bucket(valid, width)
    return b.groupBy("stationID", "startTime").agg(*_stat_exprs("in"), *_stat_exprs("out"))


def slot_grid(dates: DataFrame, cfg: FlowConfig, width: int) -> DataFrame:
    """Every kept station and slot of each date in ``dates`` (column ``date``)."""
    slots = 24 * 60 // width
    first = F.col("date").cast("timestamp_ntz")
    return (dates.select(
        F.col("date"),
        F.explode(F.array(*[F.lit(s) for s in cfg.stations])).alias("stationID"),
        F.explode(F.sequence(first, first + minutes((slots - 1) * width), minutes(width))).alias("startTime"))
    )


def panel_from_aggregates(agg: DataFrame, dates: DataFrame, cfg: FlowConfig, width: int) -> DataFrame:
    grid = slot_grid(dates, cfg, width).drop("date")
    joined = grid.join(agg, ["stationID", "startTime"], "left")
    st = F.col("startTime")
    return joined.select(
        F.col("stationID").cast("int").alias("stationID"),
        st.alias("startTime"),
        (st + minutes(width)).alias("endTime"),
        iso_weekday(st).alias("dayofweek"),
        F.dayofmonth(st).alias("day"),
        F.hour(st).alias("hour"),
        *_finish("in"), *_finish("out"),
    )


def build_panel(valid: DataFrame, cfg: FlowConfig, width: int | None = None) -> DataFrame:
    """Gap-free panel of the 24 standard columns from validated taps (see ``valid_taps``)."""
    width = width or cfg.bucket_minutes
    agg = panel_aggregates(valid, cfg, width)
    return panel_from_aggregates(agg, observed_dates(agg), cfg, width)


def build_panel_once(valid: DataFrame, cfg: FlowConfig, width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(panel, persisted aggregate) for jobs that write the panel right away.

    The grid's dates and the cells both come from the aggregate; persisting it (it is
    panel-sized) makes the taps scan once instead of once per branch. The caller unpersists
    the aggregate after writing.
    """
    width = width or cfg.bucket_minutes
    agg = panel_aggregates(valid, cfg, width).persist()
    return panel_from_aggregates(agg, observed_dates(agg), cfg, width), agg


def observed_dates(agg: DataFrame) -> DataFrame:
    """Dates holding a valid tap, taken from the aggregated cells."""
    return agg.select(F.to_date("startTime").alias("date")).distinct()


def with_date(panel: DataFrame) -> DataFrame:
    return panel.withColumn("date", F.to_date("startTime"))
