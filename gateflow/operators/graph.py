"""Station-graph operators: audits, shortest hops, random walks, embeddings and their check.

The graph is the station network (one node per station), so its size is fixed by the
network, not by the tap volume. Iterative algorithms run as joins on the edge list, with
``checkpoint()`` cutting the lineage every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def audit(edges: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Per station: out- and in-degree, self-loop, and one-way neighbours.

    Stations are those of ``stations`` (column stationID), where given, and every src and dst.
    """
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("back"))
    tagged = edges.join(rev, ["src", "dst"], "left")
    out = tagged.groupBy(F.col("src").alias("station")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.max(F.col("src") == F.col("dst")).alias("self_loop"),
        F.sum(F.when((F.col("src") != F.col("dst")) & F.col("back").isNull(), 1).otherwise(0)).alias("one_way"))
    inn = edges.groupBy(F.col("dst").alias("station")).agg(F.count(F.lit(1)).alias("in_degree"))
    both = out.join(inn, "station", "full")
    if stations is not None:
        both = both.join(stations.select(F.col("stationID").alias("station")).distinct(), "station", "full")
    return both.select(
        F.col("station").cast("int"),
        F.coalesce("out_degree", F.lit(0)).cast("int").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("int").alias("in_degree"),
        F.coalesce("self_loop", F.lit(False)).alias("self_loop"),
        F.coalesce("one_way", F.lit(0)).cast("int").alias("one_way"))


def nodes(edges: DataFrame, matrix: DataFrame | None = None) -> DataFrame:
    """Every station that is a matrix row or column, a src or a dst."""
    n = edges.select(F.col("src").alias("stationID")).union(edges.select(F.col("dst").alias("stationID")))
    if matrix is not None:
        columns = [int(c.rpartition("_")[2]) for c in matrix.columns if c != "src"]
        n = n.union(matrix.select(F.col("src").cast("int").alias("stationID")))
        n = n.union(matrix.sparkSession.createDataFrame([(c,) for c in columns], "stationID int"))
    return n.distinct()


def hop_distances(edges: DataFrame, max_rounds: int = 64, stations: DataFrame | None = None) -> DataFrame:
    """Fewest directed hops for every reachable ordered pair (each station reaches itself in 0).

    Min-plus path doubling: after round k the table holds the exact distance of every pair
    at most 2^k hops apart, because any such shortest path splits at a midpoint into two
    halves of at most 2^(k-1) hops. Each round is one join on the midpoint and one min
    aggregation, so a graph of diameter D needs about log2(D) rounds; the loop stops when a
    round finds no new pair. Every round is checkpointed, so lineage stays one round deep.
    """
    e = edges.select("src", "dst").distinct()
    known = nodes(e) if stations is None else nodes(e).union(stations.select("stationID")).distinct()
    self_pairs = known.select(F.col("stationID").alias("src"), F.col("stationID").alias("dst"), F.lit(0).alias("hops"))
    one = e.filter(F.col("src") != F.col("dst")).select("src", "dst", F.lit(1).alias("hops"))
    dist = self_pairs.unionByName(one).groupBy("src", "dst").agg(F.min("hops").alias("hops")).checkpoint()
    size = dist.count()
    for _ in range(max_rounds):
        a = dist.select("src", F.col("dst").alias("mid"), F.col("hops").alias("h1"))
        b = dist.select(F.col("src").alias("mid"), "dst", F.col("hops").alias("h2"))
        two = a.join(b, "mid").select("src", "dst", (F.col("h1") + F.col("h2")).alias("hops"))
        nxt = two.groupBy("src", "dst").agg(F.min("hops").alias("hops")).checkpoint()
        n = nxt.count()
        dist = nxt
        if n == size:
            break
        size = n
    return dist.select(F.col("src").cast("int"), F.col("dst").cast("int"), F.col("hops").cast("int"))


def random_walks(edges: DataFrame, starts: DataFrame, walks_per_node: int = 10, length: int = 20,
                 seed: int = 1, checkpoint_every: int = 5) -> DataFrame:
    """Uniform random walks: ``walks_per_node`` from every start station, ``length`` stations each.

    Step k of walk w moves to out-neighbour number hash(seed, w, k) mod out-degree of the
    current station (neighbours ordered by id), so walks are repeatable under any
    partitioning. A walk stops early at a station without out-edges.
    """
    e = edges.select("src", "dst").distinct()
    ranked = e.select("src", "dst",
                      (F.row_number().over(Window.partitionBy("src").orderBy("dst")) - 1).alias("k"),
                      F.count(F.lit(1)).over(Window.partitionBy("src")).alias("deg"))
    deg = ranked.select("src", "deg").distinct()
    first = (starts.select(F.col("stationID").cast("int").alias("start_station"))
                   .withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(walks_per_node - 1)))))
    first = first.select((F.col("start_station").cast("long") * walks_per_node + F.col("r")).alias("walk_id"),
                         "start_station", F.lit(0).alias("step"), F.col("start_station").alias("stationID"))
    steps = first
    cur = first
    for k in range(1, length):
        pick = (cur.join(deg, cur["stationID"] == deg["src"])
                   .withColumn("k", F.pmod(F.xxhash64(F.lit(seed), F.col("walk_id"), F.lit(k)), F.col("deg")))
                   .select("walk_id", "start_station", F.col("src"), "k"))
        nxt = (pick.join(ranked.select("src", "k", "dst"), ["src", "k"])
                   .select("walk_id", "start_station", F.lit(k).alias("step"), F.col("dst").alias("stationID")))
        nxt = nxt.checkpoint() if k % checkpoint_every == 0 else nxt
        steps = steps.unionByName(nxt)
        if k % checkpoint_every == 0:
            steps = steps.checkpoint()
        cur = nxt
    return steps.select(F.col("walk_id").cast("long"), F.col("start_station").cast("int"),
                        F.col("step").cast("int"), F.col("stationID").cast("int"))


def train_embeddings(walks: DataFrame, dims: int = 8, seed: int = 1, window: int = 5, iterations: int = 5):
    """Word2Vec (skip-gram) over the walks, one sentence per walk: a ``dims``-wide vector per station.

    Sentences are built on the executors (ordered by step). MLlib merges per-partition
    updates with a sum whose order follows shuffle fetch order, so for repeatable vectors the
    corpus is trained as one partition, sorted by walk id. The corpus is bounded by the
    network (stations x walks per station x walk length; 16,200 tokens for 81 stations), not
    by the tap volume.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    sentences = (walks.groupBy("walk_id")
                      .agg(F.sort_array(F.collect_list(F.struct("step", F.col("stationID").cast("string").alias("s"))))
                           .alias("steps"))
                      .select("walk_id", F.col("steps.s").alias("tokens")))
    placed = sentences.repartition(1).sortWithinPartitions("walk_id")
    w2v = Word2Vec(vectorSize=dims, minCount=1, seed=seed, windowSize=window, maxIter=iterations,
                   numPartitions=1, inputCol="tokens", outputCol="v")
    model = w2v.fit(placed)
    return model.getVectors().select(F.col("word").cast("int").alias("stationID"),
                                     vector_to_array("vector", "float32").alias("vector"))


def _unit(dims: int):
    """The first ``dims`` components scaled to unit length (NULL for a zero or short vector)."""
    v = F.slice(F.col("vector"), 1, dims)
    norm = F.sqrt(F.aggregate(F.transform(v, lambda x: x.cast("double") * x.cast("double")),
                              F.lit(0.0), lambda acc, x: acc + x))
    return F.when((F.size(v) == dims) & (norm > 0), F.transform(v, lambda x: x.cast("double") / norm))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def _sum_vectors(df: DataFrame, col: str, dims: int, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.array(*[F.sum(F.col(col)[i]) for i in range(dims)]).alias("sum"),
                                 F.count(F.lit(1)).alias("cnt"))


def adjacency_score(vectors: DataFrame, edges: DataFrame, dims: int = 8) -> DataFrame:
    """Per station: mean cosine similarity to its out-neighbours and to every other station.

    Means of cosines are dot products of unit vectors with sums of unit vectors, so no pair
    table is built: the total is one aggregate, neighbour sums come from the edge list, and
    the rest is total - self - neighbours.
    """
    u = vectors.select(F.col("stationID").alias("s"), _unit(dims).alias("u"))
    valid = u.filter(F.col("u").isNotNull())
    total = _sum_vectors(valid.withColumn("one", F.lit(1)), "u", dims, ["one"])
    nb = (edges.filter(F.col("src") != F.col("dst")).select(F.col("src").alias("s"), F.col("dst").alias("t")).distinct()
               .join(valid.select(F.col("s").alias("t"), F.col("u").alias("ut")), "t"))
    nsum = _sum_vectors(nb, "ut", dims, ["s"]).withColumnRenamed("sum", "nsum").withColumnRenamed("cnt", "ncnt")
    # ``total`` is a single row, so this join only attaches it to every station.
    joined = (u.withColumn("one", F.lit(1)).join(F.broadcast(total), "one", "left")
               .join(nsum, "s", "left").drop("one"))
    zero = F.array(*[F.lit(0.0)] * dims)
    ns = F.coalesce(F.col("nsum"), zero)
    nc = F.coalesce(F.col("ncnt"), F.lit(0))
    self_in = F.when(F.col("u").isNotNull(), 1).otherwise(0)
    others = F.zip_with(F.zip_with(F.coalesce(F.col("sum"), zero), ns, lambda a, b: a - b), F.col("u"), lambda a, b: a - b)
    ocnt = F.coalesce(F.col("cnt"), F.lit(0)) - nc - self_in
    neighbour_sim = F.when(F.col("u").isNotNull() & (nc > 0), _dot(F.col("u"), ns) / nc)
    other_sim = F.when(F.col("u").isNotNull() & (ocnt > 0), _dot(F.col("u"), others) / ocnt)
    return joined.select(F.col("s").cast("int").alias("stationID"), neighbour_sim.alias("neighbour_sim"),
                         other_sim.alias("other_sim")).withColumn("gap", F.col("neighbour_sim") - F.col("other_sim"))
