"""Jobs over the station graph and station vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.config import DEFAULT, FlowConfig
from gateflow.operators import graph
from gateflow.operators.quality import trip_counts
from gateflow.operators.routing import closure_impact, segment_loads
from gateflow.plans.common import Inputs
from gateflow.sources.io import ensure_checkpoint_dir, run_dir
from gateflow.sources.road_map import matrix_to_edges
from gateflow.sources.vectors import read_vectors, vector_columns


def road_map_edges(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Directed edges of the adjacency matrix, as given."""
    return matrix_to_edges(Inputs(spark, data_dir, cfg).road_map)


def road_map_audit(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Degrees, self-loops and one-way entries per station."""
    road_map = Inputs(spark, data_dir, cfg).road_map
    edges = matrix_to_edges(road_map)
    return graph.audit(edges, graph.nodes(edges, road_map))


def station_hop_distances(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Fewest directed hops between every reachable ordered pair of stations."""
    ensure_checkpoint_dir(spark)
    road_map = Inputs(spark, data_dir, cfg).road_map
    edges = matrix_to_edges(road_map)
    return graph.hop_distances(edges, stations=graph.nodes(edges, road_map))


def station_vector_columns(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """The first eight vector components of every station as float columns."""
    return vector_columns(Inputs(spark, data_dir, cfg).vectors, cfg.embedding_dims)


def embedding_adjacency_score(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """How much closer each station's vector is to its neighbours than to the rest."""
    inp = Inputs(spark, data_dir, cfg)
    return graph.adjacency_score(inp.vectors, matrix_to_edges(inp.road_map), cfg.embedding_dims)


def station_random_walks(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT,
                         walks_per_node: int = 10, length: int = 20) -> DataFrame:
    """Seeded uniform random walks from every station of the road map."""
    ensure_checkpoint_dir(spark)
    m = Inputs(spark, data_dir, cfg).road_map
    starts = m.select(F.col("src").cast("int").alias("stationID")).distinct()
    return graph.random_walks(matrix_to_edges(m), starts, walks_per_node, length, cfg.seed)


def train_station_embeddings(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Learn 8-wide station vectors from walks on the road map; written as a station_vectors table."""
    walks = station_random_walks(spark, data_dir, cfg)
    vec = graph.train_embeddings(walks, cfg.embedding_dims, cfg.seed)
    out = run_dir(spark, "station-vectors")
    vec.write.mode("overwrite").parquet(out)
    return read_vectors(spark, out)


def segment_load(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Passengers on every track segment per hour, with trips routed over the fewest hops."""
    inputs = Inputs(spark, data_dir, cfg)
    return segment_loads(trip_counts(inputs.valid, cfg), matrix_to_edges(inputs.road_map))


def station_closure_impact(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Trips lost, cut off and made longer if a station were closed, for each station of the road map."""
    inputs = Inputs(spark, data_dir, cfg)
    edges = matrix_to_edges(inputs.road_map)
    stations = graph.nodes(edges, inputs.road_map).toDF("station")
    return closure_impact(trip_counts(inputs.valid, cfg), edges, stations)
