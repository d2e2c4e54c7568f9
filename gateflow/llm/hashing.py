"""64-bit hashes of the words of a text, computed on its UTF-8 bytes with numpy.

A word is a run of bytes other than tab, newline, vertical tab, form feed, carriage return and space;
A-Z count as a-z. Texts are hashed in pieces cut at white space, so memory stays bounded for texts of
any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
PIECE = 1 << 20

_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_lower = np.arange(256)
_lower[65:91] += 32
#: A fixed random number for every byte; upper case letters share that of lower case ones.
_exact_value = np.random.default_rng(20240301).integers(0, 2**64, 256, np.uint64)
_byte_value = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)[_lower]
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    h = (h ^ (h >> _SHIFT)) * _MULTIPLIER
    return h ^ (h >> np.uint64(32))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        factors = np.full(2 * n, 0xD1342543DE82EF95, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > PIECE:
        end = start + PIECE
        while end < len(text) and not _space[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word, in order; empty for a null or blank text."""
    found = []
    for piece in _pieces(text or b""):
        codes = np.frombuffer(piece, np.uint8)
        inside = ~_space[codes]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        if not len(edges):
            continue
        lengths = edges[1::2] - edges[::2]
        starts = np.cumsum(lengths) - lengths
        offsets = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
        values = _byte_value[codes[inside]] * _powers_up_to(int(lengths.max()))[offsets]
        found.append(mix(np.add.reduceat(values, starts)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the exact bytes of each span; spans are in order, don't overlap and aren't empty."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    lengths = end - begin
    starts = np.cumsum(lengths) - lengths
    offsets = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    values = _exact_value[codes[offsets + np.repeat(begin, lengths)]] * _powers_up_to(int(lengths.max()))[offsets]
    return mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring values; none if there are fewer."""
    m = len(hashes) - length + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(m, length, np.uint64)
    for i in range(length):
        h = mix(h + hashes[i:i + m])
    return h


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle as a whole."""
    hashes = word_hashes(text)
    return np.unique(runs(hashes, min(words, len(hashes)))) if len(hashes) else hashes
