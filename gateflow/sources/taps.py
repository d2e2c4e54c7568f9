"""Gate taps: declared schema, validation, direction tagging and the date-partitioned tap table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import FlowConfig

TAP_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("lineID", T.StringType()),
    T.StructField("stationID", T.IntegerType()),
    T.StructField("deviceID", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("userID", T.StringType()),
    T.StructField("payType", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("record_file", T.StringType()),
])

TAP_COLUMNS = [f.name for f in TAP_SCHEMA.fields]


def read_taps(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table of taps with the declared schema."""
    return spark.read.schema(TAP_SCHEMA).parquet(path)


def status_ok(cfg: FlowConfig) -> Column:
    return F.col("status").isin(cfg.entry_status, cfg.exit_status)


def station_ok(cfg: FlowConfig) -> Column:
    s = F.col("stationID")
    cond = s.between(0, cfg.n_stations - 1)
    if cfg.excluded_stations:
        cond = cond & ~s.isin(list(cfg.excluded_stations))
    return cond


def is_valid(cfg: FlowConfig) -> Column:
    """A usable tap: a time, an entry or exit status and a kept station."""
    return F.col("time").isNotNull() & status_ok(cfg) & station_ok(cfg)


def direction(cfg: FlowConfig) -> Column:
    return F.when(F.col("status") == cfg.entry_status, F.lit("in")).when(
        F.col("status") == cfg.exit_status, F.lit("out"))


def valid_taps(taps: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Kept taps with their calendar ``date`` (from ``time``, never the file name) and direction.

    A table written by ``ingest``/``write_by_date`` already carries ``date`` as its partition
    column (the same value); it is kept, so date filters prune partitions.
    """
    kept = taps.filter(is_valid(cfg))
    if "date" not in taps.columns:
        kept = kept.withColumn("date", F.to_date("time"))
    return kept.withColumn("direction", direction(cfg))


def ingest(taps: DataFrame, cfg: FlowConfig) -> tuple[DataFrame, DataFrame]:
    """Split taps into (kept, quarantined); each row lands in exactly one output.

    Quarantined rows carry ``reason``: 'bad_status' is checked first, then 'bad_station',
    then 'no_time'. Text columns are kept exactly as delivered.
    """
    reason = (F.when(~F.coalesce(status_ok(cfg), F.lit(False)), F.lit("bad_status"))
              .when(~F.coalesce(station_ok(cfg), F.lit(False)), F.lit("bad_station"))
              .when(F.col("time").isNull(), F.lit("no_time")))
    tagged = taps.withColumn("_reason", reason)
    kept = (tagged.filter(F.col("_reason").isNull()).drop("_reason")
            .withColumn("date", F.to_date("time"))
            .withColumn("direction", direction(cfg)))
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return kept, quarantine


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a dated table partitioned by ``date``, rows clustered by station and time.

    Range partitioning on (date, stationID, time) samples the keys, so a hot station-day is
    split over several tasks instead of landing in one.
    """
    (df.repartitionByRange("date", "stationID", "time").sortWithinPartitions("date", "stationID", "time")
       .write.mode(mode).partitionBy("date").parquet(path))
