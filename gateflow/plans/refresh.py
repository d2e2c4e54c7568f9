"""Incremental panel maintenance as record files are delivered.

Taps of a date can arrive in later files, so a delivery may change any date it holds taps
for. ``refresh_panel`` rebuilds exactly those dates from every valid tap delivered so far
(whichever file brought it), into a folder of a new version. A small manifest then names the version of every date
and the record files merged; it appears under its final name in one step. Readers thus see all dates of a merge or
none. The rebuild recomputes rather than increments, so merging a file twice, or rerunning an interrupted merge,
changes nothing. Folders of earlier versions stay, for readers that have begun with them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import FlowConfig
from gateflow.operators.panel import build_panel_once
from gateflow.sources.io import list_names, publish_text, read_text
from gateflow.sources.panel_store import PANEL_SCHEMA, write_panel
from gateflow.sources.taps import valid_taps


def latest_manifest(spark: SparkSession, panel_dir: str) -> tuple[int, dict]:
    """Number and content of the newest manifest; number 0 and an empty one before the first merge."""
    number = max((int(name) for name in list_names(spark, f"{panel_dir}/manifests") if name.isdigit()), default=0)
    if not number:
        return 0, {"dates": {}, "files": []}
    return number, json.loads(read_text(spark, f"{panel_dir}/manifests/{number}"))


def merged_files(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The record files (``record_file``) that the panel at ``panel_dir`` holds; none before the first finished merge."""
    return spark.createDataFrame([(name,) for name in latest_manifest(spark, panel_dir)[1]["files"]], "record_file string")


def refresh_panel(spark: SparkSession, taps: DataFrame, panel_dir: str, new_files: list[str], cfg: FlowConfig) -> None:
    """Merge the record files ``new_files`` of ``taps`` into the panel table at ``panel_dir``.

    Of two merges at the same time, the one that ends last fails and can be run again.
    """
    number, manifest = latest_manifest(spark, panel_dir)
    seen = sorted({*manifest["files"], *new_files})
    new = valid_taps(taps.filter(F.col("record_file").isin(new_files)), cfg)
    touched = [r["date"] for r in new.select("date").distinct().collect()]
    # An interrupted merge may have left the folder; writing replaces it.
    version = number + 1
    if touched:
        delivered = valid_taps(taps.filter(F.col("record_file").isin(seen)), cfg)
        rebuilt, agg = build_panel_once(delivered.filter(F.col("date").isin(touched)), cfg)
        write_panel(rebuilt, f"{panel_dir}/version={version}")
        agg.unpersist()
    dates = manifest["dates"] | {str(d): version for d in touched}
    publish_text(spark, f"{panel_dir}/manifests/{version}", json.dumps({"dates": dates, "files": seen}))


def read_refreshed_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The panel as of the newest merge, with its ``date`` column."""
    fields = [*PANEL_SCHEMA.fields, T.StructField("version", T.IntegerType()), T.StructField("date", T.DateType())]
    dates = latest_manifest(spark, panel_dir)[1]["dates"]
    if not dates:
        return spark.createDataFrame([], T.StructType(fields)).drop("version")
    folders = [f"{panel_dir}/version={version}/date={date}" for date, version in sorted(dates.items())]
    return spark.read.schema(T.StructType(fields)).option("basePath", panel_dir).parquet(*folders).drop("version")
