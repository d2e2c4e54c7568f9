"""Station vectors: one learned embedding per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("stationID").cast("int"), F.col("vector"))


def vector_columns(vectors: DataFrame, dims: int = 8, prefix: str = "stationID_n2v_") -> DataFrame:
    """Spread the first ``dims`` components into float columns; NULL where the vector is shorter."""
    v = F.col("vector")
    return vectors.select(
        "stationID",
        *[F.when(F.size(v) > i, v.getItem(i)).cast("float").alias(f"{prefix}{i}") for i in range(dims)])
