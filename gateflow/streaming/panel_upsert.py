"""Keep the panel table current from the tap stream.

Each micro-batch reduces its valid taps to mergeable bucket states (counts, small sets,
minima, maxima, power sums) and writes them under ``parts/date=D/batch_id=B``. For every
date it touches it merges the date's latest compacted generation with the parts written
since, writes the result as a new generation ``merged/date=D/gen=B``, logs (D, B) in
``gens``, and replaces the date's partition of the panel table with the full zero-filled
grid. A batch therefore reads one generation and a few parts per date, however long the
stream has run; a date's grid appears with its first valid tap, and late taps update the
date they belong to.

Replays are safe: a replayed batch B ignores generations >= B, rewrites its own parts and
generation, and recomputes the same partitions, so restarts neither lose nor repeat taps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.operators.buckets import bucket_state, merge_states
from gateflow.operators.panel import panel_from_aggregates
from gateflow.sources.taps import valid_taps
from gateflow.sources.panel_store import read_panel
from gateflow.streaming.source import run_to_end

_FIELDS = {"n": "n", "lines": "lines", "devices": "devices", "pays": "pays", "mins": "mins",
           "mmin": "mmin", "mmax": "mmax", "msum": "msum", "s1": "s1", "s2": "s2", "s3": "s3"}


def aggregates_from_state(state: DataFrame) -> DataFrame:
    """Both directions of merged state side by side, named as the panel's raw aggregates."""
    cols = []
    for d in ("in", "out"):
        on = F.col("direction") == d
        for name, src in _FIELDS.items():
            c = F.size(src).cast("long") if src in ("lines", "devices", "pays", "mins") else F.col(src)
            cols.append(F.max(F.when(on, c)).alias(f"{d}_{name}"))
    return state.groupBy("stationID", "startTime").agg(*cols)


def panel_for_dates(states: DataFrame, cfg: FlowConfig) -> DataFrame:
    merged = merge_states(states)
    dates = merged.select(F.to_date("startTime").alias("date")).distinct()
    return panel_from_aggregates(aggregates_from_state(merged), dates, cfg, cfg.bucket_minutes) \
        .withColumn("date", F.to_date("startTime"))


def _latest_generations(spark: SparkSession, state_dir: str, dates: list, batch_id: int) -> dict:
    """Latest generation below ``batch_id`` per date (-1 when the date has none yet)."""
    from gateflow.sources.io import path_exists
    if not path_exists(spark, f"{state_dir}/gens"):
        return {d: -1 for d in dates}
    log = (spark.read.schema("date date, gen long").parquet(f"{state_dir}/gens").filter(F.col("date").isin(dates) & (F.col("gen") < batch_id))
                .groupBy("date").agg(F.max("gen").alias("g")).collect())
    found = {r["date"]: r["g"] for r in log}
    return {d: found.get(d, -1) for d in dates}


def _merge_touched(spark: SparkSession, state_dir: str, gens: dict, batch_id: int) -> DataFrame:
    part_cond = F.lit(False)
    gen_cond = F.lit(False)
    for d, g in gens.items():
        part_cond = part_cond | ((F.col("date") == F.lit(d)) & (F.col("batch_id") > g))
        gen_cond = gen_cond | ((F.col("date") == F.lit(d)) & (F.col("gen") == g))
    parts = (spark.read.parquet(f"{state_dir}/parts").filter(part_cond & (F.col("batch_id") <= batch_id))
                  .drop("batch_id"))
    if any(g >= 0 for g in gens.values()):
        parts = parts.unionByName(spark.read.parquet(f"{state_dir}/merged").filter(gen_cond).drop("gen"))
    return merge_states(parts.drop("date")).withColumn("date", F.to_date("startTime"))


def start(stream: DataFrame, state_dir: str, panel_dir: str, checkpoint: str, cfg: FlowConfig):
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        st = bucket_state(valid_taps(batch, cfg), cfg).withColumn("date", F.to_date("startTime")).cache()
        touched = [r["date"] for r in st.select("date").distinct().collect()]
        if not touched:
            st.unpersist()
            return
        (st.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(f"{state_dir}/parts"))
        st.unpersist()
        gens = _latest_generations(spark, state_dir, touched, batch_id)
        merged = _merge_touched(spark, state_dir, gens, batch_id).cache()
        (merged.withColumn("gen", F.lit(batch_id).cast("long")).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy("date", "gen").parquet(f"{state_dir}/merged"))
        spark.createDataFrame([(d, batch_id) for d in touched], "date date, gen long") \
             .write.mode("overwrite").parquet(f"{state_dir}/gens/batch_id={batch_id}")
        panel = panel_for_dates(merged.drop("date"), cfg)
        (panel.repartition("date").sortWithinPartitions("stationID", "startTime")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("date").parquet(panel_dir))
        merged.unpersist()

    return (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run(stream: DataFrame, state_dir: str, panel_dir: str, checkpoint: str, cfg: FlowConfig) -> None:
    run_to_end(start(stream, state_dir, panel_dir, checkpoint, cfg))


def read_stream_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    return read_panel(spark, panel_dir)
