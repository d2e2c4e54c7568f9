"""Materialised panels: a Parquet table partitioned by date, reused only after a completed write.

A panel folder is complete when Spark's ``_SUCCESS`` marker and our ``_MANIFEST`` (the
fingerprint of inputs and settings) are both present; the manifest is written last, so an
interrupted write is never mistaken for a finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import FlowConfig
from gateflow.operators.panel import PANEL_COLUMNS, build_panel_once
from gateflow.sources.io import fingerprint, path_exists, read_text, work_dir, write_text
from gateflow.sources.taps import read_taps, valid_taps

_LONG = T.LongType()
PANEL_SCHEMA = T.StructType(
    [T.StructField("stationID", T.IntegerType()), T.StructField("startTime", T.TimestampNTZType()),
     T.StructField("endTime", T.TimestampNTZType()), T.StructField("dayofweek", T.IntegerType()),
     T.StructField("day", T.IntegerType()), T.StructField("hour", T.IntegerType())]
    + [T.StructField(c, T.IntegerType() if ("minute_min" in c or "minute_max" in c)
                     else T.DoubleType() if ("minute_mean" in c or "minute_skew" in c) else _LONG)
       for c in PANEL_COLUMNS[6:]])


def write_panel(panel: DataFrame, path: str) -> None:
    """Write a panel partitioned by date; rows sorted by station and time inside each file."""
    (panel.withColumn("date", F.to_date("startTime"))
          .repartition("date")
          .sortWithinPartitions("stationID", "startTime")
          .write.mode("overwrite").partitionBy("date").parquet(path))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The stored panel with its ``date`` partition column (filters on it prune folders)."""
    schema = T.StructType(PANEL_SCHEMA.fields + [T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def is_complete(spark: SparkSession, path: str, manifest: str | None = None) -> bool:
    if not path_exists(spark, path + "/_SUCCESS"):
        return False
    found = read_text(spark, path + "/_MANIFEST")
    return found is not None and (manifest is None or found.strip() == manifest)


def materialize_panel(spark: SparkSession, taps_path: str, cfg: FlowConfig, path: str | None = None,
                      reuse: bool = True, width: int | None = None) -> DataFrame:
    """Build the panel from the taps at ``taps_path`` into ``path`` and read it back.

    With ``reuse`` an existing panel is kept only if its write completed for the same input
    files and settings. The default location is under the session's work folder.
    """
    width = width or cfg.bucket_minutes
    params = {"stations": cfg.stations, "n": cfg.n_stations, "width": width,
              "entry": cfg.entry_status, "exit": cfg.exit_status}
    fp = fingerprint(spark, [taps_path], params)
    path = path or f"{work_dir(spark)}/panels/{fp}"
    if reuse and is_complete(spark, path, fp):
        return read_panel(spark, path)
    panel, agg = build_panel_once(valid_taps(read_taps(spark, taps_path), cfg), cfg, width)
    write_panel(panel, path)
    agg.unpersist()
    write_text(spark, path + "/_MANIFEST", fp)
    return read_panel(spark, path)
