"""Near-duplicate documents: an exact set-similarity join on word shingles.

Every document becomes the set of its shingle hashes, in hash order. Two sets that are alike enough differ in
few places, so somewhere near the start of that order they agree on ``run`` neighbouring hashes in a row: with at
most E differences, within the first run * (E + 1) hashes. These runs are the join keys.

1. Documents with an identical prefix and size collapse into one group.
2. Groups that share a key meet at the key's hub, its smallest group.
3. Keys with too many groups (passages that many documents quote) are dropped, and the groups that had them look
   for longer runs instead. Alike sets share these too, so no link is lost.
4. Groups expand into members, and each member is compared with its hub. Large groups of copies are settled by this.
5. Members unlike their hub are compared with the hub's other members. A hub that is too large for one task is compared
   block by block. Links form a forest: a pair that is known to be connected is not compared again.

Before any texts are compared, counts of their hashes by class rule out most pairs as too different.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gateflow.llm.graph import connected_components
from gateflow.llm.hashing import runs, shingle_set
from gateflow.llm.tables import freed, saved
from gateflow.sources.io import run_dir, table_path

PROFILE = "n long, set_id binary, prefix_id long, keys array<long>, counts binary"
#: Members of a block; a task compares two blocks at most.
BLOCK = 1000
#: Hubs' members whose ids may be broadcast to pick their texts (32 MB); beyond it, a shuffled join does.
BROADCAST_ROWS = 1_000_000
CLASSES = 256


def longest_run(alike: Fraction) -> int:
    """The longest run of neighbouring hashes that any two sets alike by ``alike`` or more must share."""
    unions = range(ceil(1 / (1 - alike)), 40 * ceil(1 / (1 - alike)))
    return min(ceil((u - floor(u * (1 - alike))) / (floor(u * (1 - alike)) + 1)) for u in unions)


def _profiles(words: int, alike: Fraction, run: int):
    """A column function: a text's set size, the identity of its set and of its prefix, and its join keys."""

    def profile(text: bytes | None) -> tuple:
        found = shingle_set(text, words)
        differences = floor(floor(len(found) / alike) * (1 - alike))
        prefix = found[:run * (differences + 1)]
        keys = np.unique(runs(prefix, run)) if differences else found[:0]
        digest = hashlib.blake2b(prefix.tobytes() + len(found).to_bytes(8, "little"), digest_size=8).digest()
        return (len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                int.from_bytes(digest, "little", signed=True), keys.view(np.int64), class_counts(found).tobytes())

    @pandas_udf(PROFILE)
    def profiles(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in freed(texts):
            yield pd.DataFrame([profile(t) for t in batch], columns=["n", "set_id", "prefix_id", "keys", "counts"])

    return profiles


def class_counts(found: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall into each class, 255 at most."""
    return np.minimum(np.bincount((found & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES), 255).astype(np.uint8)


def hopeful(counts: np.ndarray, sizes: np.ndarray, i: int, end: int, alike: Fraction) -> np.ndarray:
    """Which of the first ``end`` sets may be alike to set ``i``: class counts bound a difference from below."""
    apart = np.abs(counts[:end].astype(np.int16) - counts[i]).sum(1)
    # |intersection| <= (sizes - apart) / 2, and alike sets need intersection / union >= alike
    most = (sizes[:end] + sizes[i] - apart) // 2
    return np.flatnonzero(most * alike.denominator >= (sizes[:end] + sizes[i] - most) * alike.numerator)


def similar(a: np.ndarray, b: np.ndarray, alike: Fraction) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * alike.denominator >= (len(a) + len(b) - both) * alike.numerator


def forest(ids: list[int], found: list[np.ndarray], tied: np.ndarray, alike: Fraction, split: int = 0) -> list[tuple[int, int]]:
    """Links that connect exactly what all alike pairs would connect. Only pairs across ``split`` count, if given.
    The ``tied`` ones are connected already."""
    counts, sizes = np.stack([class_counts(s) for s in found]), np.array([len(s) for s in found])
    root, links = np.where(tied, tied.argmax(), np.arange(len(ids))), []
    for i in range(max(1, split), len(ids)):
        for j in hopeful(counts, sizes, i, split or i, alike):
            if root[j] == root[i]:
                continue
            if similar(found[i], found[j], alike):
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[i]] = root[j]
    return links


def _by_cell(of, columns: dict[str, str]):
    """Apply ``of`` to the members of each (hub, left, right) cell: their rows, and the number of those of block left
    if it is compared with another. Rows arrive sorted by cell."""

    def cell_rows(cell: tuple, rows: list[tuple]) -> list[tuple]:
        rows = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1] != cell[1], r[0]))
        split = 0 if cell[1] == cell[2] else sum(r[1] == cell[1] for r in rows)
        if len(rows) < 2 or cell[1] != cell[2] and split in (0, len(rows)):
            return []
        return of(cell, rows, split)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, rows = None, []
        for batch in freed(batches):
            out = []
            for hub, left, right, *member in batch.itertuples(index=False, name=None):
                if (hub, left, right) != cell:
                    out += cell_rows(cell, rows) if rows else []
                    cell, rows = (hub, left, right), []
                rows.append(tuple(member))
            yield pd.DataFrame(out, columns=list(columns)).astype(columns)
        if rows:
            yield pd.DataFrame(cell_rows(cell, rows), columns=list(columns)).astype(columns)

    return apply


def _compare(words: int, alike: Fraction):
    """Links between the members (rid, block, tied, text) of a cell."""

    def compare(cell: tuple, rows: list[tuple], split: int) -> list[tuple]:
        return forest([r[0] for r in rows], [shingle_set(r[3], words) for r in rows], np.array([r[2] for r in rows]), alike, split)

    return _by_cell(compare, {"a": "int64", "b": "int64"})


def _screen(alike: Fraction):
    """The members (rid, block, tied, n, counts) of a cell that may be alike to another one, two tied ones aside."""

    def screen(cell: tuple, rows: list[tuple], split: int) -> list[tuple]:
        counts, sizes = np.stack([np.frombuffer(r[4], np.uint8) for r in rows]), np.array([r[3] for r in rows])
        tied, kept = np.array([r[2] for r in rows]), set()
        for i in range(max(1, split), len(rows)):
            near = hopeful(counts, sizes, i, split or i, alike)
            near = near[~tied[near]] if tied[i] else near
            kept.update([i, *near] if len(near) else [])
        return [(*cell, *rows[i][:3]) for i in kept]

    return _by_cell(screen, {"hub": "int64", "left": "int64", "right": "int64", "rid": "int64", "block": "int64", "tied": "bool"})


def _near_hub(rows: DataFrame, prepare, close) -> DataFrame:
    """The (hub, part, rid) of members that are ``close`` to their hub. Every part of a hub's members holds the hub too.

    ``prepare`` makes what is compared from the columns after these three. A task holds one hub and one member.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = None
        for batch in freed(batches):
            near = []
            for hub, part, rid, *values in batch.itertuples(index=False, name=None):
                value = prepare(*values)
                if rid == hub:
                    own = value
                elif close(own, value):
                    near.append((hub, part, rid))
            yield pd.DataFrame(near, columns=["hub", "part", "rid"], dtype="int64")

    dealt = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("rid") != F.col("hub"))
    return dealt.mapInPandas(apply, "hub long, part long, rid long")


def _with_hubs(members: DataFrame) -> DataFrame:
    return members.union(members.select("hub", "part", F.col("hub").alias("rid")).distinct())


def _by_ids(rows: DataFrame, ids: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """``rows`` with or without those in ``ids``; few ids are broadcast, more are joined by a shuffle."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids.hint("merge"), on, how)


def _pick(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The (rid, text) rows whose id is in ``ids``."""
    return _by_ids(texts, ids, "rid", "left_semi")


def _met(keys: DataFrame) -> DataFrame:
    """(hub, group, hot) of the groups that share a key; keys are shuffled once, for their hub and their number of groups alike."""
    same = Window.partitionBy("key")
    return (keys.select("group", F.min("group").over(same).alias("hub"), F.count("*").over(same).alias("m")).filter("m > 1")
            .select("hub", "group", (F.col("m") > BLOCK).alias("hot")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    alike: Fraction = Fraction(8, 10)) -> DataFrame:
    """(id, n_shingles, component_id) of every row: the smallest id reachable over links, its own if none.

    Two documents link when the shingles they share are at least ``alike`` (0.75 or more) of all that either has.
    Texts without words have no shingles and link with nothing. Rows with one id count as one document. A row
    without an id gets the smallest id among its links, or null. Other columns of ``docs`` are not read.
    """
    if not Fraction(3, 4) <= alike < 1:
        raise ValueError("alike must be at least 0.75 and below 1")
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("rid"), F.col(text_col).cast("binary").alias("text"))
    run, last = 2, longest_run(alike)
    rows = saved(texts.select("rid", _profiles(words, alike, run)("text").alias("p")).select("rid", "p.*"),
                  folder, "profiles")
    worded = rows.filter("n > 0 and rid is not null")
    sets = worded.groupBy("prefix_id", "n", "set_id").agg(F.min("rid").alias("rid"))
    groups = sets.groupBy("prefix_id", "n").agg(F.min("rid").alias("group"))
    members = saved(sets.join(groups, ["prefix_id", "n"]).select("group", "rid"), folder, "members")

    hubs = members.filter("rid > group").select(F.col("group").alias("hub"), "group").distinct()
    # Keys are most of a profile. Those of a group's first member stay where they are, and the others' are left out.
    others = saved(worded.select("prefix_id", "n", "rid").join(groups, ["prefix_id", "n"]).filter("rid > group").drop("group"),
                   folder, "others")
    keys = _by_ids(worded, others, ["prefix_id", "n", "rid"], "left_anti").select(F.col("rid").alias("group"), F.explode("keys").alias("key"))
    while True:
        met = saved(_met(keys), folder, f"hubs-{run}")
        crowded = met.filter("hot").select("group").distinct()
        if run == last or crowded.isEmpty():
            hubs = hubs.union(met.select("hub", "group"))
            break
        hubs = hubs.union(met.filter("not hot").select("hub", "group"))
        run += 1
        # Members of a group agree in its first prefix only, so each of them gives keys for the longer one.
        members_of = members.join(crowded, "group").select("group", "rid")
        keys = (_pick(texts, members_of.select("rid").distinct()).join(members_of, "rid")
                .select("group", _profiles(words, alike, run)("text").alias("p"))
                .select("group", F.explode("p.keys").alias("key")).distinct())

    cells = saved(hubs.distinct().join(members, "group").select("hub", "rid").distinct(), folder, "cells")
    known = rows.select("rid", "n", "counts").join(members.select("rid"), "rid", "left_semi").dropDuplicates(["rid"])
    size = cells.groupBy("hub").agg(F.count("*").alias("m"))
    parted = (cells.filter("rid != hub").join(size, "hub")
              .select("hub", F.pmod(F.xxhash64("rid"), F.ceil(F.col("m") / BLOCK)).alias("part"), "rid"))
    maybe = saved(_near_hub(
        _with_hubs(parted).join(known, "rid").select("hub", "part", "rid", "n", "counts"),
        lambda n, counts: (n, np.frombuffer(counts, np.uint8)),
        lambda a, b: len(hopeful(np.stack([a[1], b[1]]), np.array([a[0], b[0]]), 1, 1, alike)) > 0), folder, "maybe")
    asked = _with_hubs(maybe)
    tied = saved(_near_hub(
        asked.join(_pick(texts, asked.select("rid").distinct()), "rid").select("hub", "part", "rid", "text"),
        lambda text: shingle_set(text, words), lambda a, b: similar(a, b, alike)).select("hub", "rid").distinct(), folder, "tied")

    # Blocks of loose members come first; blocks of tied ones meet only these.
    cells = (cells.join(tied.withColumn("tied", F.lit(True)), ["hub", "rid"], "left")
             .withColumn("tied", F.col("tied").isNotNull() | (F.col("rid") == F.col("hub"))))
    blocks = (cells.groupBy("hub").agg(F.count("*").alias("m"), F.count_if(~F.col("tied")).alias("loose"))
              .filter("loose > 0 and m > 2")
              .select("hub", (F.col("m") <= BLOCK).alias("small"), F.ceil(F.col("loose") / BLOCK).alias("first"),
                      F.ceil((F.col("m") - F.col("loose")) / BLOCK).alias("rest")))
    spread = F.xxhash64("rid")
    block = (F.when(F.col("small"), 0).when(F.col("tied"), F.col("first") + F.pmod(spread, "rest"))
             .otherwise(F.pmod(spread, "first")))
    meets = F.when(F.col("small"), 1).when(F.col("tied"), F.col("first")).otherwise(F.col("first") + F.col("rest"))
    cells = (cells.join(blocks, "hub").select("hub", "rid", "tied", block.alias("block"),
                                              F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)).alias("other"))
             .select("hub", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                     "rid", "block", "tied"))
    cells = (cells.join(known, "rid").select("hub", "left", "right", "rid", "block", "tied", "n", "counts")
             .repartition("hub", "left", "right").sortWithinPartitions("hub", "left", "right"))
    cells = saved(cells.mapInPandas(_screen(alike), "hub long, left long, right long, rid long, block long, tied boolean"),
                  folder, "loose")
    compared = (cells.join(_pick(texts, cells.select("rid").distinct()), "rid")
                .select("hub", "left", "right", "rid", "block", "tied", "text")
                .repartition("hub", "left", "right").sortWithinPartitions("hub", "left", "right"))
    links = compared.mapInPandas(_compare(words, alike), "a long, b long").union(tied)

    roots = connected_components(links).withColumnRenamed("node", "rid")
    merged = (sets.join(roots, "rid", "left")
              .select("set_id", F.coalesce("component", "rid").alias("component")).groupBy("set_id")
              .agg(F.min("component").alias("component")))
    return (rows.join(merged, "set_id", "left")
            .select(F.col("rid").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "rid")).otherwise(F.col("rid")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                            alike: Fraction = Fraction(8, 10)) -> DataFrame:
    """The rows of ``docs`` without those that are linked to a document with a smaller id. Rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, words, alike)
    gone = found.filter(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    gone = saved(gone, run_dir(docs.sparkSession, "near-duplicates"), "gone")
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone.hint("merge"), id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component it belongs to: 3-word shingles, Jaccard similarity of 0.9 or more."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), words=3, alike=Fraction(9, 10))
