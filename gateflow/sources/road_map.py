"""The station adjacency matrix and its edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_road_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the matrix: ``src`` plus one ``station_<k>`` column per station."""
    return spark.read.parquet(path)


def matrix_to_edges(matrix: DataFrame, src_col: str = "src", prefix: str = "station_") -> DataFrame:
    """Directed edge (src, dst) for every cell equal to 1; dst is the column's integer suffix.

    Edges are taken as given: no symmetrising, self-loops kept. Rows sharing a src merge
    without repeats.
    """
    cols = [c for c in matrix.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    long = matrix.select(
        F.col(src_col).cast("int").alias("src"),
        F.explode(F.array(*[F.struct(F.lit(int(c[len(prefix):])).alias("dst"),
                                     F.col(c).cast("int").alias("v")) for c in cols])).alias("cell"))
    return (long.filter(F.col("cell.v") == 1)
                .select("src", F.col("cell.dst").alias("dst"))
                .filter(F.col("src").isNotNull())
                .distinct())
