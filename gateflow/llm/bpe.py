"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

New pre-tokens of several texts are laid out in one linked list of tokens, with barriers between them. Every adjacent pair
that has a merge rank puts its position into the bucket of that rank. The ranks with a filled bucket are bits of a
three-level bitmap of 64-bit words, where the lowest rank is found with three find-first-set steps, however long the
list. A merge leaves stale entries in other buckets; they are recognised and skipped when their turn comes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from gateflow.llm.tables import freed
from gateflow.sources.io import table_path

#: White space; the standard library's own class has more.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabulary's texts are split before merging:
#: 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
#: The first form is much faster, but doesn't know all letters and numerals; these are among the characters of RARE.
SPLIT = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w{SPACES}]|_)+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
SPLIT_ANY = regex.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
RARE = re.compile(r"[\xb2\xb3\xb9\xbc-\xbe\u02c2-\U0010ffff]")
#: Pre-tokens remembered by a Python worker, and their greatest length in characters.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 32
AT_ONCE = 1 << 16
#: Characters of texts whose new pre-tokens are merged together, about; a longer text is taken by itself.
TOGETHER = 1 << 18
#: Ids that a Python worker hands over together, about.
IDS_AT_ONCE = 1 << 18


class RankQueue:
    """Positions by merge rank; takes out the positions of the lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top, self.middle, self.low = 0, {}, {}

    def add(self, rank: int, position: int) -> None:
        """Open the bucket of a rank that has none; further positions may be appended to it directly."""
        self.buckets[rank] = [position]
        self.low[rank >> 6] = self.low.get(rank >> 6, 0) | 1 << (rank & 63)
        self.middle[rank >> 12] = self.middle.get(rank >> 12, 0) | 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions."""
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


class Vocabulary:
    """Encodes and decodes by a table of merge ranks. Short pre-tokens are remembered, as what ``form`` makes of their ids."""

    def __init__(self, ranks: dict[bytes, int], form: Callable[[Vocabulary, list[int]], Any] = lambda _, ids: ids) -> None:
        self.ranks, self.form = ranks, form
        self.tokens = {i: t for t, i in ranks.items()}
        self.barrier = max(self.tokens) + 1
        #: The rank of a pair of tokens, by first * (barrier + 1) + second.
        self.pairs = {ranks[t[:k]] * (self.barrier + 1) + ranks[t[k:]]: i for t, i in ranks.items()
                      for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        #: The rank of two bytes, by the first times 256 plus the second; -1 if they have none.
        self.byte_pairs = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self.known: dict[str, Any] = {}

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """The tokens of each piece: the pair of lowest rank merges first, leftmost first, until none has a rank."""
        pairs, step, barrier, dead = self.pairs, self.barrier + 1, self.barrier, -1
        codes = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        lengths = np.array([len(p) for p in pieces], np.int64)
        places = np.arange(len(codes)) + np.repeat(np.arange(len(pieces)), lengths)
        laid = np.full(len(codes) + len(pieces), barrier)
        laid[places] = self.bytes[codes]
        ids: list[int] = laid.tolist()
        after, before, queue = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1)), RankQueue()
        buckets, add = queue.buckets, queue.add
        ranks = np.where(np.diff(places) == 1, self.byte_pairs[codes[:-1] * 256 + codes[1:]], -1)
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        found, first = np.unique(ranks[order], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(places[order], first[1:])):
            add(rank, 0)
            buckets[rank] = positions.tolist()
        while queue.top:
            rank, positions = queue.take()
            positions.sort()
            ahead = rank * step
            for i in positions:
                j = after[i]
                if pairs.get(ids[i] * step + ids[j]) != rank:
                    continue  # stale: one of the two has merged meanwhile
                ids[i], ids[j] = rank, dead
                after[i] = k = after[j]
                before[k] = i
                if (new := pairs.get(ahead + ids[k])) is not None:
                    if new in buckets:
                        buckets[new].append(i)
                    else:
                        add(new, i)
                if (h := before[i]) >= 0 and (new := pairs.get(ids[h] * step + rank)) is not None:
                    if new in buckets:
                        buckets[new].append(h)
                    else:
                        add(new, h)
        merged: list[list[int]] = [[]]
        for i in ids:
            if i == barrier:
                merged.append([])
            elif i != dead:
                merged[-1].append(i)
        return merged[:-1]

    def _known(self, pieces: Iterable[str]) -> dict[str, Any]:
        """What is remembered, with all of ``pieces`` in it; forget the long ones after use."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in set(pieces) if p not in self.known]
        for piece, ids in zip(new, self.merge([p.encode() for p in new]) if new else []):
            self.known[piece] = self.form(self, ids)
        self.long = [p for p in new if len(p) > REMEMBERED_LENGTH]
        return self.known

    def _forget(self) -> None:
        for p in self.long:
            del self.known[p]

    def encode(self, text: str) -> Iterator[list[Any]]:
        """The text's pre-tokens in order, part by part, so that a very long text needs little memory."""
        for some in batched((m[0] for m in _split(text).finditer(text)), AT_ONCE):
            part = list(map(self._known(some).__getitem__, some))
            self._forget()
            yield part

    def encode_each(self, texts: Iterable[str]) -> Iterator[Iterable[list[Any]]]:
        """``encode`` for each of the texts. Short texts share the work on new pre-tokens."""
        for some in _grouped(texts):
            if len(some) == 1:
                yield self.encode(some[0])
                continue
            split = [_split(text).findall(text) for text in some]
            known = self._known(chain.from_iterable(split))
            parts = [list(map(known.__getitem__, pieces)) for pieces in split]
            self._forget()
            yield from ([part] if part else [] for part in parts)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _split(text: str) -> Any:
    """The pattern that finds the text's pre-tokens."""
    return SPLIT_ANY if RARE.search(text) else SPLIT


def _grouped(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of about TOGETHER characters."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > TOGETHER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def packed(vocabulary: Vocabulary, ids: list[int]) -> bytes:
    """Ids as they lie in an array of ints."""
    return array("i", ids).tobytes()


def _lists(held: list[bytes], ends: list[int]) -> pa.Array:
    """One list of ids per text, from their packed ids and where each text's end."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(held), np.int32)))


def written_and_decoded(vocabulary: Vocabulary, ids: list[int]) -> tuple[str, bytes]:
    """The ids in decimal, joined by a space, and the bytes that they decode to."""
    return " ".join(map(str, ids)), vocabulary.decode(ids)


_latest: list[Vocabulary] = []


def _vocabulary(ranks: dict[bytes, int], form: Callable[[Vocabulary, list[int]], Any]) -> Vocabulary:
    """The vocabulary of a broadcast rank table; a Python worker keeps the latest from task to task."""
    if not _latest or _latest[0].ranks is not ranks or _latest[0].form is not form:
        _latest[:] = [Vocabulary(ranks, form)]
    return _latest[0]


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, an array of ints; a null text has none. ``column`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(shared.value, packed)
        for texts in freed(batches):
            held, ends = [], [0]
            for parts in vocabulary.encode_each(text.as_py() or "" for text in texts):
                own = b"".join([b"".join(part) for part in parts])
                held.append(own)
                ends.append(ends[-1] + len(own) // 4)
                if ends[-1] >= IDS_AT_ONCE:
                    yield _lists(held, ends)
                    held, ends = [], [0]
            yield _lists(held, ends)

    return docs.withColumn(column, ids(text_col))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): each whole text encoded, and decoded again from its ids.

    The digests are of the decimal ids joined by a space, and of the decoded bytes. A null text counts as empty.
    Repeated rows give repeated rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(shared.value, written_and_decoded)

        def of(parts: Iterable[list[tuple[str, bytes]]]) -> tuple[int, str, str]:
            n, ids_sha, decoded_sha = 0, hashlib.sha256(), hashlib.sha256()
            for part in parts:
                written = " ".join([x for x, _ in part])
                ids_sha.update((" " + written if n else written).encode())
                decoded_sha.update(b"".join([x for _, x in part]))
                n += written.count(" ") + 1
            return n, ids_sha.hexdigest(), decoded_sha.hexdigest()

        for texts in freed(batches):
            yield pd.DataFrame([of(parts) for parts in vocabulary.encode_each(t or "" for t in texts)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(text_col).alias("d")).select(id_col, "d.*")


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, by the 50,000-token byte-level vocabulary in ``tokenizer_dir``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(table_path(data_dir, "documents")), ranks)
