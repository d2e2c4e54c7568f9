"""Remove passages that occurred before, found as repeated windows of three pieces.

A piece is a non-blank line, or part of one that has more than 25 words. Such a line is cut after words whose hash is the
least among their neighbours, so a passage is cut alike wherever it stands, and after 25 words at the latest. Whole lines
of over 50 words together thus always fill a window. Windows overlap; a text of fewer than three pieces is one window.
Over all documents, in order of id and position, the first occurrence of a window stays. The pieces of later occurrences
go; where these overlap, they merge into longer passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gateflow.llm.hashing import runs, span_hashes, word_hashes
from gateflow.llm.marks import mark_table, marked
from gateflow.llm.tables import freed, saved
from gateflow.sources.io import run_dir, table_path

PIECES = 3
#: Most words of a piece, and how many words on either side a cut is compared with.
MOST_WORDS, NEAR = 25, 3
#: Bytes of text that are taken apart at a time; a longer text is taken whole.
CHUNK = 1 << 20
_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True


def _filled(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and line number of each piece of a text."""
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _space[codes], [True]]).view(np.int8)))
    begin, end = edges[::2], edges[1::2]
    line = np.searchsorted(np.flatnonzero(codes == 10), begin)
    n = len(begin)
    first = np.ones(n, bool)
    first[1:] = line[1:] != line[:-1]
    at = np.flatnonzero(first)
    sizes = np.diff(np.append(at, n))
    if n and sizes.max() > MOST_WORDS:
        place, size = np.arange(n) - np.repeat(at, sizes), np.repeat(sizes, sizes)
        hashes = word_hashes(text)
        least = (size > MOST_WORDS) & (place >= NEAR) & (place < size - NEAR)
        for k in range(1, NEAR + 1):
            least[k:] &= hashes[k:] < hashes[:-k]
            least[:-k] &= hashes[:-k] <= hashes[k:]
        first[1:] |= least[:-1]
        at = np.flatnonzero(first)
        first |= (np.arange(n) - np.repeat(at, np.diff(np.append(at, n)))) % MOST_WORDS == 0
        at = np.flatnonzero(first)
    return begin[at], end[np.append(at[1:], n) - 1] if n else end, line[at]


def _windows(texts: list[bytes]) -> list[np.ndarray]:
    """A hash for each window of each text, in order; the texts are taken apart together."""
    joined = b"\n".join(texts)
    begin, end, _ = pieces(joined)
    hashes = span_hashes(np.frombuffer(joined, np.uint8), begin, end)
    full = runs(hashes, PIECES)
    first = np.searchsorted(begin, np.cumsum([0] + [len(t) + 1 for t in texts])).tolist()
    return [(full[a:b - PIECES + 1] if b - a >= PIECES else runs(hashes[a:b], b - a) if b > a else full[:0]).view(np.int64)
            for a, b in zip(first, first[1:])]


def window_hashes(text: Column) -> Column:
    """A hash for each window of a text given as bytes, in order; a blank text has none."""

    @pandas_udf("array<long>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in freed(batches):
            found: list[np.ndarray] = []
            some: list[bytes] = []
            size = 0
            for text in texts:
                some.append(text or b"")
                size += len(some[-1])
                if size >= CHUNK:
                    found += _windows(some)
                    some, size = [], 0
            yield pd.Series(found + (_windows(some) if some else []), dtype=object)

    return hashed(text)


def marked_windows(windows: Column, marks: Broadcast) -> Column:
    """Position and hash of the windows that have a mark."""

    @pandas_udf("array<struct<at:int,window:long>>")
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in freed(batches):
            lengths = [len(x) for x in rows]
            every = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
            stays = marked(marks.value, every.view(np.uint64))
            ends = np.cumsum(lengths)
            yield pd.Series([[{"at": int(i), "window": int(every[a + i])} for i in np.flatnonzero(stays[a:b])]
                             for a, b in zip((ends - lengths).tolist(), ends.tolist())], dtype=object)

    return kept(windows)


def _cut(text: bytes | None, starts: np.ndarray | None) -> tuple[str | None, int, int]:
    if starts is None or text is None:
        return None, 0, 0
    begin, _, line = pieces(text)
    lines = text.split(b"\n")
    last = np.minimum(starts + PIECES, len(begin)) - 1
    change, touched = np.zeros(len(begin) + 1, int), np.zeros(len(lines) + 1, int)
    for marks, a, b in ((change, starts, last), (touched, line[starts], line[last])):
        np.add.at(marks, a, 1)
        np.add.at(marks, b + 1, -1)
    gone, touched = np.cumsum(change)[:-1] > 0, np.cumsum(touched)[:-1] > 0
    offsets = np.cumsum([0] + [len(x) + 1 for x in lines])
    firsts = np.searchsorted(line, np.arange(len(lines) + 1))
    kept = []
    for i, own in enumerate(lines):
        if touched[i]:
            stay = [k for k in range(firsts[i], firsts[i + 1]) if not gone[k]]
            if not stay:
                continue
            ends = [begin[k + 1] if k + 1 < firsts[i + 1] else offsets[i + 1] - 1 for k in stay]
            own = b"".join(text[begin[k]:e] for k, e in zip(stay, ends)).rstrip()
        kept.append(own)
    return b"\n".join(kept).decode(), int(touched.sum()), len(lines)


def without_windows(text: Column, starts: Column) -> Column:
    """A text, given as bytes, without the pieces that the given windows cover, or blank lines between these."""

    @pandas_udf("text string, n_removed int, n_lines int")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, windows in freed(batches):
            yield pd.DataFrame([_cut(*x) for x in zip(texts, windows)], columns=["text", "n_removed", "n_lines"])

    return cut(text, starts)


def _keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """A row's place in the order of documents; a null id comes first, rows equal in both are one document."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"), F.xxhash64(text_col).alias("text_hash")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their texts, and ``n_removed``, the number of lines cut
    in whole or in part.

    A text without repeats is unchanged, so is a null one. A text that only repeats becomes empty. Rows equal in id and
    text count as one document. Other columns pass through; one named n_removed is replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(*_keys(id_col, text_col), window_hashes(F.col(text_col).cast("binary")).alias("windows"))
    rows = saved(rows.filter(F.size("windows") > 0), run_dir(spark, "line-dedup"), "windows")
    # Only hashes are counted for all windows; their places are sorted out for those that repeat. Equal rows count as one
    # document there, since their windows have the same places.
    repeated = rows.select(F.explode("windows").alias("window")).groupBy("window").count().filter("count > 1")
    marks = spark.sparkContext.broadcast(mark_table(repeated, "window"))
    windows = (rows.select("id", "text_hash", F.explode(marked_windows(F.col("windows"), marks)).alias("w"))
               .select("id", "text_hash", "w.at", "w.window"))
    place = F.struct("id", "text_hash", "at")
    firsts = (windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times")).filter("times > 1"))
    later = (windows.join(firsts, "window").filter(place != F.col("first"))
             .groupBy("id", "text_hash").agg(F.collect_set("at").alias("starts")))
    rows = docs.select(F.struct("*").alias("row"), *_keys(id_col, text_col)).join(later, ["id", "text_hash"], "left")
    found = F.col("starts").isNotNull()
    cut = rows.select("row", "starts", without_windows(F.when(found, F.col(f"row.`{text_col}`").cast("binary")), F.col("starts")).alias("cut"))
    values = {text_col: F.when(found, F.col("cut.text")).otherwise(F.col(f"row.`{text_col}`"))}
    kept = [c for c in docs.columns if c != "n_removed"]
    return cut.select(*(values.get(c, F.col(f"row.`{c}`")).alias(c) for c in kept), F.col("cut.n_removed").alias("n_removed"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated passages cut; those of which only blank lines are left go."""
    cut = dedup_lines(docs, id_col, text_col)
    return cut.filter((F.col("n_removed") == 0) | F.col("n_removed").isNull() | _filled(F.col(text_col))).select(docs.columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated passages cut, and how many lines that were."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return dedup_lines(docs.select("doc_id", "text")).select("doc_id", "n_removed", "text")
