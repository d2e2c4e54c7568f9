"""Deliveries as text: CSV files of taps, adjacency matrix and forecast template.

The format loses nothing: NULL is an empty field and the empty text is "", quotes are doubled, and line breaks and spaces
inside a field stay. Every file's schema is declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.config import DEFAULT, FlowConfig
from gateflow.sources.taps import TAP_COLUMNS, TAP_SCHEMA
from gateflow.sources.template import TEMPLATE_SCHEMA

CSV_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": True, "mode": "FAILFAST",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

#: What the reader puts in place of an empty field, which it would otherwise take for the empty text; no field holds it.
MISSING = "\x00missing\x00"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder; the order of its columns is that of ``schema``, and other names in a header are an error."""
    return spark.read.schema(schema).options(**CSV_FORMAT, nullValue=MISSING, enforceSchema=False, recursiveFileLookup=True).csv(path)


def read_csv_taps(spark: SparkSession, path: str) -> DataFrame:
    """Taps from one file, or folder of files, per ``record_file``, which is its name and not a column.

    A folder may also be named ``record_file=<name>``. Fields can hold line breaks, so a file is read by one task: deliver a
    large one as a folder of several.
    """
    schema = T.StructType([f for f in TAP_SCHEMA.fields if f.name != "record_file"])
    folder_or_file = F.regexp_extract(F.col("_metadata.file_path"), r"([^/=]+?)(?:/part-[^/]*)?$", 1)
    return read_csv(spark, path, schema).withColumn("record_file", F.url_decode(folder_or_file)).select(*TAP_COLUMNS)


def read_csv_road_map(spark: SparkSession, path: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """The adjacency matrix: ``src`` and a column ``station_<k>`` per station."""
    names = ["src", *(f"station_{k}" for k in range(cfg.n_stations))]
    return read_csv(spark, path, T.StructType([T.StructField(n, T.IntegerType()) for n in names]))


def read_csv_template(spark: SparkSession, path: str) -> DataFrame:
    """The rows to forecast."""
    return read_csv(spark, path, TEMPLATE_SCHEMA)


def load_delivery(spark: SparkSession, folder: str, cfg: FlowConfig = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(taps, adjacency matrix, template) of a folder with ``taps``, ``road_map`` and ``submit_template``."""
    return (read_csv_taps(spark, f"{folder}/taps"), read_csv_road_map(spark, f"{folder}/road_map", cfg),
            read_csv_template(spark, f"{folder}/submit_template"))
