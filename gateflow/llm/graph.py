"""Connected components of a large link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.sources.io import ensure_checkpoint_dir


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the least of them (large star), or only the lesser ones (small star)."""
    pairs = edges.union(edges.select("low", "high")) if both_ways else edges
    pairs = pairs.toDF("node", "near")
    least = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    joined = pairs.join(least, "node")
    if both_ways:
        moved = joined.filter("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select("node", "least"))
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` (two long columns) ties to a smaller one.

    ``component`` is the smallest node reachable. Nodes without a row are the smallest of their component.
    Each round is checkpointed, so a lost executor costs one round at most. The number of rounds grows with the
    logarithm of a component's size, and no task or driver ever holds a component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct()
    edges = edges.checkpoint()
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        edges = _to_least(_to_least(edges, True), False).checkpoint()
