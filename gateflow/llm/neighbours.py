"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample. Every vector then lies in one leaf. A query walks the tree best bin first: a
priority queue holds the branches seen so far, ordered by the inner product that their contents may reach, and yields
the leaves to visit. How many leaves are visited is calibrated: the number grows until the neighbours found for some
queries reach the wanted recall against a full search. Leaves are searched block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gateflow.llm.tables import sampled, saved
from gateflow.sources.io import run_dir, table_path

#: Vectors that the tree is fitted on, about, and queries that calibrate it, about.
TREE_ROWS, CALIBRATION_QUERIES = 20_000, 200
BRANCHES, LEAF_ROWS = 8, 80
#: Rows of a block; a task holds one block of vectors and one of queries.
BLOCK = 8192


class VectorTree:
    """Nodes in order of creation; a node without children is a leaf."""

    def __init__(self, vectors: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS) -> None:
        self.centres, self.radii, self.children = [vectors.mean(0)], [np.inf], [[]]
        random, open_nodes = np.random.default_rng(11), [(0, vectors)]
        while open_nodes:
            node, own = open_nodes.pop()
            if len(own) <= leaf_rows:
                continue
            parts = self._split(own, branches, random)
            if len(parts) < 2:
                continue
            for part in parts:
                centre = part.mean(0)
                self.children[node].append(len(self.centres))
                self.centres.append(centre)
                # Most members lie within this distance of their centre.
                self.radii.append(float(np.quantile(np.linalg.norm(part - centre, axis=1), 0.9)))
                self.children.append([])
                open_nodes.append((len(self.centres) - 1, part))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    @staticmethod
    def _split(own: np.ndarray, branches: int, random: np.random.Generator) -> list[np.ndarray]:
        distinct = np.unique(own, axis=0)
        centres = distinct[random.permutation(len(distinct))[:branches]]
        for _ in range(12):
            near = ((centres ** 2).sum(1) - 2 * own @ centres.T).argmin(1)
            centres = np.stack([own[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
        return [own[near == i] for i in range(len(centres)) if (near == i).any()]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest branch at every node."""
        at = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            own = np.flatnonzero(at == node)
            if self.children[node] and len(own):
                below = np.array(self.children[node])
                centres = self.centres[below]
                at[own] = below[((centres ** 2).sum(1) - 2 * vectors[own] @ centres.T).argmin(1)]
                open_nodes += list(below)
        return at

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The most promising leaves for a query, best first."""
        reach = self.centres @ query + 0.5 * np.linalg.norm(query) * self.radii
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-reach[child], child))
            else:
                found.append(node)
        return found


def usable(vector: Column) -> Column:
    """A vector that takes part: not null or empty, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k largest inner products of each query with the given vectors, itself excluded, ties by smaller id.

    A matrix product finds what may be among them; these are computed again one by one, so that equal vectors tie.
    """
    q, v = np.stack(queries.vector).astype(float), np.stack(vectors.vector).astype(float)
    ids, rough, out = vectors.id.to_numpy(), q @ v.T, []
    for i, query_id in enumerate(queries.id):
        score = np.where(ids == query_id, -np.inf, rough[i])
        least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
        near = np.flatnonzero((score >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else score > -np.inf)
        exact = (v[near] * q[i]).sum(1)
        best = np.lexsort((ids[near], -exact))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out)


def _search(pairs: DataFrame, queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Search each cell of vectors for the queries that visit it. ``pairs`` has the queries' ids with cells to visit."""
    sizes = vectors.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    asked = pairs.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    plan = sizes.join(asked, "cell")
    part = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = pairs.join(queries, "id").join(plan, "cell").select("cell", part, every("blocks").alias("block"), "id", "vector")
    right = vectors.join(plan, "cell").select("cell", block, every("parts").alias("part"), "id", "vector")
    right = right.toDF("in_cell", "in_block", "in_part", "id", "vector")

    def best(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(asking, held, k)

    groups = left.groupBy("cell", "part", "block").cogroup(right.groupBy("in_cell", "in_part", "in_block"))
    found = groups.applyInPandas(best, "query_id long, vec_id long, score double")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("near"))
            .select("query_id", F.posexplode("near").alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score")))


def _visits(tree: VectorTree, leaves: int):
    @pandas_udf("array<int>")
    def visits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series([tree.visit(np.asarray(v, float), leaves) for v in vectors], dtype=object)

    return visits


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query among all rows but its own.

    Nearness is the inner product in double precision, ties go to the smaller id. Vectors that are null, empty, zero or
    not finite take no part, nor do those of another length than most have. With fewer than k candidates, all are
    returned. Other columns are not read; repeated ids count as one vector's.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "neighbours")
    rows = vectors.filter(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                                                            F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == length["n"])
    sample = sampled(rows, "id", TREE_ROWS).orderBy("id").select("vector").toPandas()
    tree = VectorTree(np.stack(sample.vector).astype(float)) if len(sample) else VectorTree(np.zeros((1, length["n"])))

    @pandas_udf("int")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            yield pd.Series(tree.leaves_of(np.stack(some).astype(float)) if len(some) else [], dtype="int32")

    index = saved(rows.withColumn("cell", leaf("vector")), folder, "index")
    queries, cells = index.filter("asks").select("id", "vector"), index.select("cell", "id", "vector")

    tried = saved(sampled(queries, "id", CALIBRATION_QUERIES), folder, "calibration")
    truth = _search(tried.select("id", F.lit(0).alias("cell")), tried, index.select(F.lit(0).alias("cell"), "id", "vector"), k)
    total = len(tree.children) - sum(map(bool, tree.children))
    order = tried.select(F.col("id").alias("query_id"), _visits(tree, total)("vector").alias("leaves"))
    # For each true neighbour, how many leaves are visited until it is found.
    place = (truth.join(order, "query_id").join(index.select(F.col("id").alias("vec_id"), "cell"), "vec_id")
             .select(F.array_position("leaves", F.col("cell")).alias("place")))
    needed = place.agg(F.percentile("place", F.lit(recall))).first()[0]
    leaves = max(1, min(total, int(np.ceil(needed or total))))

    visits = queries.select("id", F.explode(_visits(tree, leaves)("vector")).alias("cell"))
    return _search(visits, queries, cells, k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
