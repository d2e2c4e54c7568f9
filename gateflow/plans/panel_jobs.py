"""Jobs over taps and the panel: ingestion, audits, bucket statistics and panel exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import DEFAULT, FlowConfig
from gateflow.functions.calendar import excluded_date_filter, iso_weekday, slot_key
from gateflow.operators import buckets
from gateflow.operators.baseline import slot_mean_forecast
from gateflow.operators.lanes import with_position
from gateflow.operators.panel import PANEL_COLUMNS
from gateflow.operators.quality import lateness_profile, trip_counts
from gateflow.plans.common import Inputs
from gateflow.sources.io import run_dir
from gateflow.sources.panel_store import PANEL_SCHEMA
from gateflow.sources.taps import TAP_COLUMNS, TAP_SCHEMA, ingest, write_by_date
from gateflow.sources.template import template_rows


def build_tap_panel(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Gap-free station x 10-minute panel of entry and exit statistics, stored by date and reused."""
    return Inputs(spark, data_dir, cfg).panel().select(*PANEL_COLUMNS)


def build_hourly_panel(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """The same panel at hourly grain (24 rows per station-date)."""
    return Inputs(spark, data_dir, cfg).panel(width=60).select(*PANEL_COLUMNS)


def ingest_taps(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Validate raw taps: kept rows go to a date-partitioned table, rejects to a quarantine table."""
    inp = Inputs(spark, data_dir, cfg)
    kept, quarantine = ingest(inp.taps, cfg)
    out = run_dir(spark, "ingest")
    write_by_date(kept, f"{out}/taps")
    quarantine.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/quarantine")
    schema = T.StructType(TAP_SCHEMA.fields + [T.StructField("direction", T.StringType()),
                                              T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out}/taps").select(*TAP_COLUMNS, "date", "direction")


def bucket_tap_counts(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Valid taps per station, direction and occupied bucket."""
    st = buckets.bucket_stats(Inputs(spark, data_dir, cfg).valid, cfg)
    return st.select("stationID", "direction", "startTime", "taps")


def bucket_distinct_counts(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Distinct lines (exact text), gates, payment kinds and minutes per occupied bucket."""
    st = buckets.bucket_stats(Inputs(spark, data_dir, cfg).valid, cfg)
    return st.select("stationID", "direction", "startTime", "lines", "devices", "pay_types", "minutes")


def bucket_minute_stats(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Minute-of-hour count, least, greatest, mean and skew per occupied bucket."""
    st = buckets.bucket_stats(Inputs(spark, data_dir, cfg).valid, cfg)
    return st.select("stationID", "direction", "startTime", "taps", "minute_min", "minute_max",
                     "minute_mean", "minute_skew")


def station_day_completeness(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Audit of every station-date-direction series, empty series included."""
    inp = Inputs(spark, data_dir, cfg)
    st = buckets.bucket_stats(inp.valid, cfg)
    per = (st.groupBy("stationID", F.to_date("startTime").alias("date"), "direction")
             .agg(F.sum("taps").alias("taps"), F.count(F.lit(1)).cast("int").alias("occupied_buckets"),
                  F.min("startTime").alias("first_bucket"), F.max("startTime").alias("last_bucket")))
    dates = per.select("date").distinct()
    series = dates.select(
        "date",
        F.explode(F.array(*[F.lit(s) for s in cfg.stations])).alias("stationID"),
        F.explode(F.array(F.lit("in"), F.lit("out"))).alias("direction"))
    out = series.join(per, ["stationID", "date", "direction"], "left")
    taps = F.coalesce("taps", F.lit(0)).cast("long")
    return out.select(
        F.col("stationID").cast("int"), "date", "direction", taps.alias("taps"),
        F.coalesce("occupied_buckets", F.lit(0)).cast("int").alias("occupied_buckets"),
        "first_bucket", "last_bucket", (taps == 0).alias("empty_series"))


def panel_tap_reconciliation(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Per date: do panel counts sum to the valid taps, and does every station have every bucket?"""
    inp = Inputs(spark, data_dir, cfg)
    taps = (inp.valid.groupBy("date").agg(
        F.count(F.when(F.col("status") == cfg.entry_status, 1)).alias("valid_entries"),
        F.count(F.when(F.col("status") == cfg.exit_status, 1)).alias("valid_exits")))
    pan = (inp.panel().groupBy("date").agg(
        F.sum("inNums").alias("panel_entries"), F.sum("outNums").alias("panel_exits"),
        F.count(F.lit(1)).alias("panel_rows")))
    out = taps.join(pan, "date", "left")
    expect = len(cfg.stations) * cfg.slots_per_day
    pe, px, pr = (F.coalesce(c, F.lit(0)).cast("long") for c in ("panel_entries", "panel_exits", "panel_rows"))
    return out.select(
        "date", F.col("valid_entries").cast("long"), F.col("valid_exits").cast("long"),
        pe.alias("panel_entries"), px.alias("panel_exits"), pr.alias("panel_rows"),
        ((F.col("valid_entries") == pe) & (F.col("valid_exits") == px) & (pr == expect)).alias("balanced"))


def panel_daily_totals(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Daily entries and exits per station, with the busiest bucket of each (earliest on ties)."""
    p = Inputs(spark, data_dir, cfg).panel()

    def peak_start(c):
        return F.min_by("startTime", F.struct((-F.col(c)).alias("neg"), F.col("startTime").alias("t")))

    return p.groupBy("stationID", "date").agg(
        F.sum("inNums").cast("long").alias("entries"), F.sum("outNums").cast("long").alias("exits"),
        peak_start("inNums").alias("peak_in_start"), F.max("inNums").cast("long").alias("peak_in"),
        peak_start("outNums").alias("peak_out_start"), F.max("outNums").cast("long").alias("peak_out"),
    ).select("stationID", "date", "entries", "exits", "peak_in_start", "peak_in", "peak_out_start", "peak_out")


def weekday_slot_profile(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Mean entries and exits per station, weekday and slot over all non-excluded history."""
    p = Inputs(spark, data_dir, cfg).panel()
    h = p.filter(~excluded_date_filter("date", cfg))
    return (h.groupBy("stationID", iso_weekday("startTime").alias("dayofweek"), slot_key("startTime").alias("same_period"))
             .agg(F.count(F.lit(1)).alias("days"), F.avg("inNums").alias("in_mean"), F.avg("outNums").alias("out_mean")))


def export_panel_csv(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Write the panel as sorted CSV with a header, then read it back with the declared schema.

    A global sort (range-partitioned, so no single task holds all rows) gives part files in
    (stationID, startTime) order; ``position`` is the row's rank in that order.
    """
    p = Inputs(spark, data_dir, cfg).panel().select(*PANEL_COLUMNS)
    out = run_dir(spark, "panel-csv")
    fmt = "yyyy-MM-dd HH:mm:ss"
    (p.orderBy("stationID", "startTime").write.mode("overwrite")
      .option("header", True).option("encoding", "UTF-8").option("timestampNTZFormat", fmt)
      .csv(out))
    back = (spark.read.schema(PANEL_SCHEMA).option("header", True).option("timestampNTZFormat", fmt)
            .option("enforceSchema", False).csv(out))
    return with_position(back, "stationID", ["startTime"])




def forecast_template_rows(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Template rows of kept stations with slot key and calendar parts."""
    return template_rows(Inputs(spark, data_dir, cfg).template, cfg)


def slot_mean_baseline_forecast(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Forecast each template row as the same-weekday mean of its slot over earlier history."""
    inp = Inputs(spark, data_dir, cfg)
    day = inp.forecast_day
    out = slot_mean_forecast(inp.panel(), inp.template, cfg, day)
    return out.select("stationID", "startTime", "endTime",
                      F.col("in_mean").alias("inNums"), F.col("out_mean").alias("outNums"))


def tap_quality_report(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Profile of each delivered record file."""
    from gateflow.operators.quality import file_report
    return file_report(Inputs(spark, data_dir, cfg).taps, cfg)


def approx_station_day_riders(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Approximate distinct riders (card ids) per station and date."""
    from gateflow.operators.quality import approx_riders
    return approx_riders(Inputs(spark, data_dir, cfg).valid)


def calendar_summary(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """History dates before the forecast day, plus the forecast day, with lane membership."""
    from gateflow.operators.lanes import calendar
    inp = Inputs(spark, data_dir, cfg)
    return calendar(inp.valid, inp.forecast_day, cfg)


def station_line_share(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Taps per station and reported line label, with the label's share of the station's taps."""
    from gateflow.operators.quality import line_share
    return line_share(Inputs(spark, data_dir, cfg).valid)


def od_flows(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Trips per origin station, destination station and hour, for flow maps and transfer load."""
    return trip_counts(Inputs(spark, data_dir, cfg).valid, cfg)


def late_arrival_profile(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Share of late taps and lateness quantiles per arrival date, to size the lateness bound of the streams."""
    return lateness_profile(Inputs(spark, data_dir, cfg).valid, cfg)
