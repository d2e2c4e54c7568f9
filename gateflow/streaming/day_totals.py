"""Running station-day totals from the tap stream, kept in Spark's streaming state.

A stateful aggregation (update mode) keeps one running row per station, date and direction.
Every micro-batch emits the keys it changed, with their running values, and writes them
under its batch id; the final table keeps, per key, the row of the latest batch. State and
source offsets share the query checkpoint, so a restart resumes without double counting.
Taps count however late they arrive, so no watermark drops them; the state holds one row
per station, date and direction, bounded by the calendar rather than by the tap volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.sources.taps import valid_taps
from gateflow.streaming.source import run_to_end


def running_totals(stream: DataFrame, cfg: FlowConfig) -> DataFrame:
    return (valid_taps(stream, cfg)
            .groupBy("stationID", "date", "direction")
            .agg(F.count(F.lit(1)).alias("taps"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"), F.max("received_at").alias("last_received_at")))


def start(stream: DataFrame, out_dir: str, checkpoint: str, cfg: FlowConfig):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch_id={batch_id}")

    return (running_totals(stream, cfg).writeStream.outputMode("update").foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run(stream: DataFrame, out_dir: str, checkpoint: str, cfg: FlowConfig) -> None:
    run_to_end(start(stream, out_dir, checkpoint, cfg))


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running row of every key."""
    u = spark.read.parquet(f"{out_dir}/updates")
    latest = Window.partitionBy("stationID", "date", "direction").orderBy(F.col("batch_id").desc())
    return (u.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
             .select(F.col("stationID").cast("int"), "date", "direction", F.col("taps").cast("long"),
                     "first_time", "last_time", "last_received_at"))
