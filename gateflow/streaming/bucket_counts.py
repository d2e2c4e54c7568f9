"""Streaming bucket counts of on-time taps, with late taps set aside.

A valid tap is on time when it reached the collector at most ``late_after_seconds`` after it
happened; that is a property of the row itself, so the split does not depend on how taps are
grouped into batches. Each micro-batch pre-aggregates its on-time taps per key and writes
the partial counts, and its late taps, under its batch id; the final table sums the
partials. A replayed batch overwrites its own folders, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import FlowConfig
from gateflow.functions.calendar import bucket_start
from gateflow.sources.taps import TAP_COLUMNS, TAP_SCHEMA, valid_taps
from gateflow.streaming.source import run_to_end


def _lateness_micros():
    """Microseconds from the tap to its arrival, on zone-less wall-clock times."""
    return F.expr("timestampdiff(MICROSECOND, time, received_at)")


def split_batch(batch: DataFrame, cfg: FlowConfig) -> tuple[DataFrame, DataFrame]:
    """(on-time partial counts, late taps) of one batch of raw taps."""
    v = valid_taps(batch, cfg).withColumn("_late_us", _lateness_micros())
    limit = cfg.late_after_seconds * 1_000_000
    on_time = (v.filter(F.col("_late_us") <= limit)
                .groupBy("stationID", "direction", bucket_start("time", cfg.bucket_minutes).alias("startTime"))
                .agg(F.count(F.lit(1)).alias("taps")))
    late = (v.filter(F.col("_late_us") > limit)
             .select(*TAP_COLUMNS, F.floor(F.col("_late_us") / 1_000_000).cast("long").alias("lateness_seconds")))
    return on_time, late


def start(stream: DataFrame, out_dir: str, checkpoint: str, cfg: FlowConfig, available_now: bool = True):
    """Start the counting query; partial counts go to ``<out>/counts``, late taps to ``<out>/late``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        on_time, late = split_batch(batch, cfg)
        on_time.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run(stream: DataFrame, out_dir: str, checkpoint: str, cfg: FlowConfig) -> None:
    run_to_end(start(stream, out_dir, checkpoint, cfg))


COUNT_SCHEMA = T.StructType([T.StructField("stationID", T.IntegerType()), T.StructField("direction", T.StringType()),
                             T.StructField("startTime", T.TimestampNTZType()), T.StructField("taps", T.LongType()),
                             T.StructField("batch_id", T.LongType())])
LATE_SCHEMA = T.StructType(TAP_SCHEMA.fields + [T.StructField("lateness_seconds", T.LongType()),
                                                T.StructField("batch_id", T.LongType())])


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: the sum of every batch's partial counts per key."""
    parts = spark.read.schema(COUNT_SCHEMA).parquet(f"{out_dir}/counts")
    return (parts.groupBy("stationID", "direction", "startTime").agg(F.sum("taps").cast("long").alias("taps")))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out_dir}/late").drop("batch_id")
