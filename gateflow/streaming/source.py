"""The tap feed as a streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gateflow.sources.taps import TAP_SCHEMA


def read_tap_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder`` (oldest first) with the declared tap schema."""
    r = spark.readStream.schema(TAP_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return r.option("header", True).csv(folder)
    return r.parquet(folder)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
