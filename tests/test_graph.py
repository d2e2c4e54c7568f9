"""Graph operators: walks follow edges and repeat under any partitioning; learned vectors reflect adjacency."""

import pandas as pd
from pyspark.sql import functions as F

from gateflow.operators import graph
from gateflow.sources.io import ensure_checkpoint_dir, table_path
from gateflow.sources.road_map import matrix_to_edges, read_road_map


def edges_of(spark, d):
    return matrix_to_edges(read_road_map(spark, table_path(d, "road_map")))


def test_walks_follow_edges_and_repeat(spark, sf0001):
    ensure_checkpoint_dir(spark)
    e = edges_of(spark, sf0001)
    starts = e.select(F.col("src").alias("stationID")).distinct()
    w1 = graph.random_walks(e, starts, 3, 6, seed=5).toPandas()
    w2 = graph.random_walks(e.repartition(5), starts.repartition(3), 3, 6, seed=5).toPandas()
    key = ["walk_id", "step"]
    pd.testing.assert_frame_equal(w1.sort_values(key).reset_index(drop=True), w2.sort_values(key).reset_index(drop=True))
    es = set(map(tuple, e.toPandas()[["src", "dst"]].values))
    w1 = w1.sort_values(key)
    for _, g in w1.groupby("walk_id"):
        st = g["stationID"].tolist()
        assert all((a, b) in es for a, b in zip(st, st[1:]))
        assert g["step"].tolist() == list(range(len(g)))
    assert w1.groupby("start_station")["walk_id"].nunique().eq(3).all()


def test_hop_distances_on_a_small_graph(spark):
    ensure_checkpoint_dir(spark)
    # A directed chain 0 -> 1 -> 2 -> 3 with a shortcut 0 -> 2 and an isolated back edge 3 -> 3.
    e = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (0, 2), (3, 3)], "src int, dst int")
    got = {(r["src"], r["dst"]): r["hops"] for r in graph.hop_distances(e).collect()}
    assert got[(0, 3)] == 2 and got[(0, 1)] == 1 and got[(1, 3)] == 2 and got[(3, 3)] == 0
    assert (3, 0) not in got and (2, 1) not in got


def test_embeddings_place_neighbours_closer(spark, sf0001):
    ensure_checkpoint_dir(spark)
    e = edges_of(spark, sf0001)
    starts = read_road_map(spark, table_path(sf0001, "road_map")).select(F.col("src").alias("stationID"))
    walks = graph.random_walks(e, starts, 10, 20, seed=1)
    vec = graph.train_embeddings(walks, 8, 1)
    assert vec.count() == 81
    again = graph.train_embeddings(walks.repartition(11, "stationID"), 8, 1)
    a = {r["stationID"]: r["vector"] for r in vec.collect()}
    b = {r["stationID"]: r["vector"] for r in again.collect()}
    assert a == b
    hops = graph.hop_distances(e)
    sc = graph.adjacency_score(vec, e).toPandas()
    assert sc["gap"].mean() > 0
    v = {r["stationID"]: r["vector"] for r in vec.collect()}
    import numpy as np

    def cos(a, b):
        a, b = np.array(v[a]), np.array(v[b])
        return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))

    h = hops.toPandas()
    near = h[h.hops == 1]
    far = h[h.hops >= 4]
    assert np.mean([cos(a, b) for a, b in zip(near.src, near.dst)]) > np.mean([cos(a, b) for a, b in zip(far.src, far.dst)])
