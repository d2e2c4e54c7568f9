"""Phrase collocations: word pairs and triples that occur far more often together than their parts would suggest.

Every word opens a window of itself and the two words after it, padded where its piece of text ends. Only these windows
are counted; the counts of pairs and single words are sums over windows with the same beginning, which ROLLUP adds up.

Most windows are unique and can't lead to a phrase. So a first pass counts hashed pairs and marks the frequent ones in a
table of fixed size, and a second one does so with triples of such pairs. A window is then cut to the words that are
marked together. What is left repeats often and adds up before it is shuffled. A mark too many costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.hashing import mix, word_hashes
from gateflow.llm.marks import mark_table, marked
from gateflow.llm.tables import freed, saved
from gateflow.sources.io import run_dir, table_path

MIN_COUNT = 10
#: A phrase is part of a longer one if that has at least this share (in percent) of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
#: Bytes of text that are taken apart at a time; a longer document is taken by itself.
CHUNK = 1 << 20
#: Groups in which each language's phrases are ranked before the best of all groups are.
RANK_GROUPS = 64

_plain = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


class Words(NamedTuple):
    """The words of a chunk of texts: where they lie, their hashes, whether the next word is in the same piece."""
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    goes_on: np.ndarray
    lang: np.ndarray


def _words(texts: list[bytes], langs: list[int]) -> Words:
    text = b"\n".join(texts).translate(_plain)
    codes = np.frombuffer(text, np.uint8)
    inside = (codes != 32) & (codes != 9) & (codes != 10)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.flatnonzero(codes == 10)
    piece = np.searchsorted(breaks, starts)
    goes_on = np.append(piece[1:] == piece[:-1], False) if len(starts) else np.zeros(0, bool)
    first = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    lang = np.array(langs, np.uint64)[np.searchsorted(first, starts, "right") - 1]
    return Words(text, starts, ends, word_hashes(text), goes_on, lang)


def _chunks(batches: Iterator[pa.RecordBatch], known: dict[str, int]) -> Iterator[Words]:
    """Words of the texts in chunks; ``known`` numbers the languages met."""
    texts, langs, size = [], [], 0
    for batch in freed(batches):
        for text, lang in zip(*batch.columns):
            text, lang = text.as_py(), lang.as_py()
            if size and size + len(text) > CHUNK:
                yield _words(texts, langs)
                texts, langs, size = [], [], 0
            texts.append(text)
            langs.append(known.setdefault(lang, len(known)))
            size += len(text)
    if texts:
        yield _words(texts, langs)


def _pairs(words: Words, names: list[str]) -> np.ndarray:
    """A hash of every word and the next one, which also depends on the name of the language."""
    salt = word_hashes("\n".join("l" + n.encode().hex() for n in names).encode())[words.lang.astype(int)]
    return mix(mix(words.hashes + salt) + np.append(words.hashes[1:], np.uint64(0)))


def _followed(pairs: np.ndarray) -> np.ndarray:
    """A hash of every pair and the next one."""
    return mix(pairs + mix(np.append(pairs[1:], np.uint64(0))))


def _both(two: np.ndarray) -> np.ndarray:
    """Where a marked pair is followed by another one."""
    return two & np.append(two[1:], False)


def _hash_counts(batches: Iterator[pa.RecordBatch], marks: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of hashed pairs; with the ``marks`` of pairs, those of triples made of two marked pairs."""
    known: dict[str, int] = {}
    for words in _chunks(batches, known):
        if not len(words.starts):
            continue
        pairs = _pairs(words, list(known))
        found = (pairs[words.goes_on] if marks is None else
                 _followed(pairs)[_both(words.goes_on & marked(marks.value, pairs))])
        found, counts = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": counts})


def _frequent(rows: DataFrame, marks: Broadcast | None = None) -> Broadcast:
    """Marks of the hashes that ``_hash_counts`` finds MIN_COUNT times or more."""
    counted = rows.mapInArrow(partial(_hash_counts, marks=marks), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return rows.sparkSession.sparkContext.broadcast(mark_table(counted.filter(F.col("n") >= MIN_COUNT), "hash"))


def _window_counts(batches: Iterator[pa.RecordBatch], marks: Broadcast, triple_marks: Broadcast) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {}
    for words in _chunks(batches, known):
        if not len(words.starts):
            continue
        pairs = _pairs(words, list(known))
        two = words.goes_on & marked(marks.value, pairs)
        three = _both(two) & marked(triple_marks.value, _followed(pairs))
        after = np.append(pairs[1:], np.uint64(0))
        window = mix(mix(words.hashes + mix(words.lang + np.uint64(1))) + np.where(two, pairs, 0) + np.where(three, mix(after), 0))
        _, at, counts = np.unique(window, return_index=True, return_counts=True)

        def text(i: np.ndarray, there: np.ndarray) -> list[str]:
            i = np.minimum(i, len(words.starts) - 1)
            return [words.text[a:b].decode() if here else ""
                    for a, b, here in zip(words.starts[i].tolist(), words.ends[i].tolist(), there.tolist())]

        lang = pa.array(list(known), pa.string()).take(pa.array(words.lang[at].astype(np.int64)))
        yield pa.RecordBatch.from_pydict({"lang": lang, "w1": text(at, np.ones(len(at), bool)),
                            "w2": text(at + 1, two[at]), "w3": text(at + 2, three[at]), "n": counts})


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, words, f): occurrences of all words, pairs and triples with at least MIN_COUNT of them.

    A row without a phrase holds the number of all words. A null text counts as empty, a null language as ``und``;
    repeated rows count each time, an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    pairs = _frequent(rows)
    windows = rows.mapInArrow(partial(_window_counts, marks=pairs, triple_marks=_frequent(rows, pairs)),
                              "lang string, w1 string, w2 string, w3 string, n long")
    summed = spark.sql("""
        SELECT lang, w1, w2, w3, sum(n) AS f, 3 - grouping(w1) - grouping(w2) - grouping(w3) AS words
        FROM {windows} GROUP BY lang, ROLLUP (w1, w2, w3)""", windows=windows)
    last = F.when(F.col("words") == 3, F.col("w3")).when(F.col("words") == 2, F.col("w2")).otherwise("-")
    return (summed.filter((last != "") & ((F.col("f") >= MIN_COUNT) | (F.col("words") == 0)))
            .select("lang", F.when(F.col("words") > 0, F.concat_ws(" ", "w1", "w2", "w3")).alias("phrase"), "words", "f"))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Pairs and triples with the lowest score of their cuts, without those that mostly occur in a longer one.

    A cut into two parts scores a * a / (l * r) millionths, from the counts of the phrase and its parts.
    """
    word = F.split("phrase", " ")
    part = counts.filter("words > 0").select("lang", "phrase", "f")
    candidates = counts.filter("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), word.alias("w")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, 2), " ").alias("right"))

    def count_of(side: str, name: str) -> DataFrame:
        return part.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))

    exact = "cast(1000000 * (cast(a as decimal(19, 0)) * a) div (cast(l as decimal(19, 0)) * r) as long)"
    lowest = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")))
    longer = (candidates.filter("words = 3").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.array_join(F.slice(word, 1, 2), " "), F.array_join(F.slice(word, 2, 2), " "))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (lowest.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def best_of_each(rows: DataFrame, key: str, order: list[Column], tie: str, top: int) -> DataFrame:
    """The first ``top`` rows of each key with their ``rank``; groups of rows are ranked first, so no task sorts a whole key."""
    group = F.pmod(F.xxhash64(tie), F.lit(RANK_GROUPS))
    some = rows.withColumn("rank", F.row_number().over(Window.partitionBy(key, group).orderBy(*order))).filter(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col("rank") <= top)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TOP phrases of every language in ``documents``, with their counts and score."""
    counts = saved(phrase_counts(spark.read.parquet(table_path(data_dir, "documents"))), run_dir(spark, "collocations"), "counts")
    best = best_of_each(scored_phrases(counts), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], "phrase", TOP)
    total = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
