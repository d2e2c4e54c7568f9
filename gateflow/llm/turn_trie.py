"""The trie of conversation prefixes: every distinct beginning that conversations share, with what sharing it saves.

Distinct conversations are sorted by their turns and cut into shards at splitter conversations. A beginning that no splitter
has lies in one shard, which finishes it alone. The others, the skeleton, are the splitters' own beginnings: bounded by the
number of shards, known to every task, and put together from what each shard adds to them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.tables import sampled, saved
from gateflow.sources.io import run_dir, table_path

#: Distinct turns of a shard, about; a shard's part of the trie is built in memory.
SHARD_TURNS = 200_000
#: Splitters are chosen from about this many conversations for each shard and cut after so many turns.
SPLITTER_SAMPLE, SPLITTER_TURNS = 20, 64
#: Conversation ids that are joined to one string before their digest is taken.
ID_BUCKET = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, " \
       "last_bytes long, ends_sha256 string, parent_conv_id long, shared boolean"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order (null first), each as (turn, digest of role and text, bytes of text).

    Turns with the same number are ordered by their digest. A null role or text counts as empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.octet_length(text).alias("bytes"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def with_borrowed_openings(conversations: DataFrame, every: int = 5, turns: int = 9) -> DataFrame:
    """Conversation c opens with the first h turns of conversation c - c % every, and goes on with its own after its first h.

    h is the CRC-32 of c's decimal digits modulo ``turns``.
    """
    h = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(turns)).cast("int")
    opener = F.col("conv_id") - F.pmod("conv_id", F.lit(every))
    openings = conversations.select(F.col("conv_id").alias("opener"), F.slice("turns", 1, turns - 1).alias("opening"))
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    borrowed = F.when(F.col("opening").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("opening", F.lit(1), h))
    return (conversations.withColumn("opener", opener).join(openings, "opener", "left")
            .select("conv_id", F.concat(borrowed, own).alias("turns")))


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per distinct conversation: members, the smallest one, and the digest of their ids, read in order piece by piece."""
    key, held, digest = None, None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.key != key:
                if held:
                    done.append((*held, digest.hexdigest()))
                key, held, digest = row.key, [row.path, row.sizes, 0, row.first], hashlib.sha256()
            digest.update((b"," if held[2] else b"") + row.ids.encode())
            held[2] += row.n
        yield pd.DataFrame(done, columns=["path", "sizes", "n", "first", "ends"])
    if held:
        yield pd.DataFrame([(*held, digest.hexdigest())], columns=["path", "sizes", "n", "first", "ends"])


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """(path, sizes, n, first, ends): equal conversations as one row. ``path`` has 16 bytes per turn."""
    hexed = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    rows = conversations.select("conv_id", F.unhex(hexed).alias("path"), F.transform("turns", lambda t: t["bytes"]).alias("sizes"))
    bucket = F.floor(F.col("conv_id") / ID_BUCKET)
    pieces = (rows.groupBy(F.md5("path").alias("key"), bucket.alias("bucket"))
              .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("n"),
                   F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (pieces.repartition("key").sortWithinPartitions("key", "bucket")
            .mapInPandas(_ends, "path binary, sizes array<int>, n long, first long, ends string"))


def splitters(paths: DataFrame) -> list[bytes]:
    """Beginnings at which the sorted conversations fall into shards of about equal size."""
    turns = paths.agg(F.sum(F.octet_length("path") / 16)).first()[0] or 0
    shards = int(turns // SHARD_TURNS) + 1
    if shards == 1:
        return []
    some = sampled(paths, "path", SPLITTER_SAMPLE * shards).select(F.substring("path", 1, 16 * SPLITTER_TURNS).alias("path"))
    found = sorted(bytes(r["path"]) for r in some.collect())
    return sorted({found[i * len(found) // shards] for i in range(1, shards)} - {b""}) if found else []


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // 16
    if a[:16 * n] == b[:16 * n]:
        return n
    low, high = 0, n - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:16 * middle] == b[:16 * middle] else (low, middle - 1)
    return low


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[:16 * depth]).digest()


def _shard_nodes(shard: pd.DataFrame, borders: list[bytes]) -> pd.DataFrame:
    """The trie of one shard's sorted conversations. Nodes on the skeleton are marked ``shared`` and hold this shard's share."""
    # Per node: depth, smallest member, members, children, leaves, saved, bytes of the last turn, ends, parent, shared, path row.
    nodes: list[list] = []
    open_: list[int] = []
    last = b""
    paths = shard["path"].tolist()
    for i, (path, sizes, n, first, ends) in enumerate(zip(paths, shard["sizes"], shard["n"].tolist(), shard["first"].tolist(), shard["ends"])):
        common = _shared_turns(last, path) if nodes else -1
        del open_[common + 1:]
        skeleton = max((_shared_turns(b, path) for b in borders), default=0)
        for depth in range(len(open_), len(path) // 16 + 1):
            parent = open_[-1] if open_ else -1
            nodes.append([depth, first, 0, 0, 0, 0, int(sizes[depth - 1]) if depth else 0, NO_ENDS, parent, depth <= skeleton, i])
            open_.append(len(nodes) - 1)
        for j in open_[-1:]:
            nodes[j][1], nodes[j][7] = min(nodes[j][1], first), ends
            nodes[j][2] += n
        last = path
    for node in reversed(nodes):
        depth, first, n, children, leaves, saved_, size, _, parent, shared, _ = node
        if not shared:
            node[4] = leaves = leaves or 1
            node[5] = saved_ = saved_ + (n - 1) * size
        if parent >= 0:
            up = nodes[parent]
            up[1], up[2], up[4], up[5] = min(up[1], first), up[2] + n, up[4] + leaves, up[5] + saved_
            up[3] += not shared
    rows = []
    for depth, first, n, children, leaves, saved_, size, ends, parent, shared, i in nodes:
        local = parent >= 0 and not nodes[parent][9]
        rows.append((_key(paths[i], depth) if shared else None, _key(paths[i], depth - 1) if depth and not local else None,
                     first, depth, n, children, leaves, saved_, size, ends, nodes[parent][1] if local else None, shared))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in NODE.split(", ")]).astype({"parent_conv_id": "Int64"})


def _nodes(batches: Iterator[pd.DataFrame], cuts: list[bytes]) -> Iterator[pd.DataFrame]:
    """Nodes of each shard in turn; its rows arrive together and sorted."""
    held: list[pd.DataFrame] = []

    def built() -> pd.DataFrame:
        rows = pd.concat(held)
        shard = int(rows["shard"].iloc[0])
        return _shard_nodes(rows, cuts[max(shard - 1, 0):shard + 1])

    for batch in batches:
        for shard, rows in batch.groupby("shard", sort=False):
            if held and held[0]["shard"].iloc[0] != shard:
                yield built()
                held.clear()
            held.append(rows)
    if held:
        yield built()


def _skeleton(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """The finished skeleton. Its nodes are bounded by the splitters, so the Spark driver adds up their subtrees."""
    parts = nodes.filter("shared").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.first("last_bytes").alias("last_bytes"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    found = {bytes(r["key"]): r.asDict() for r in parts.collect()}
    for node in sorted(found.values(), key=lambda x: -x["depth"]):
        # Shards already passed their finished nodes' sums up through the skeleton; its own nodes' shares are still missing.
        own_leaves, own_saved = int(not node["n_children"]), (node["n_convs"] - 1) * node["last_bytes"]
        up = node
        if node["depth"]:
            found[bytes(node["parent_key"])]["n_children"] += 1
        while up:
            up["n_leaves"] += own_leaves
            up["saved_tokens"] += own_saved
            up = found[bytes(up["parent_key"])] if up["depth"] else None
    columns = ["key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return spark.createDataFrame([tuple(x[c] for c in columns) for x in found.values()],
                                 "key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, "
                                 "n_leaves long, saved_tokens long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, folder: str) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns), as in ``conversation_prefixes``; none for an empty table.

    A conversation id that stands in several rows counts for each of them.
    """
    spark = conversations.sparkSession
    paths = saved(distinct_conversations(conversations), folder, "distinct")
    cuts = splitters(paths)
    shard = F.udf(lambda path: bisect_right(cuts, bytes(path)), "int") if cuts else lambda _: F.lit(0)
    sharded = paths.withColumn("shard", shard("path")).repartition(len(cuts) + 1, "shard").sortWithinPartitions("shard", "path")
    nodes = saved(sharded.mapInPandas(partial(_nodes, cuts=cuts), NODE), folder, "nodes")
    skeleton = _skeleton(spark, nodes)
    parents = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("skeleton_parent")))
    values = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.filter("not shared").select("parent_key", "conv_id", "depth", "parent_conv_id", *values).unionByName(
        skeleton.select("parent_key", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *values))
    return (every.join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "skeleton_parent").alias("parent_conv_id"), *values))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of ``conversations`` after each has borrowed its opening.

    A node is named by its smallest member and its depth. It has its parent, members, children, childless nodes below it (or
    itself), the bytes that storing shared turns once would save in its subtree, and a digest of the members that end there.
    """
    rows = spark.read.parquet(table_path(data_dir, "conversations"))
    return prefix_trie(with_borrowed_openings(conversation_turns(rows)), run_dir(spark, "turn-trie"))
