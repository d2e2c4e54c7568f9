"""Encoding several texts at once, on a vocabulary and texts made up for these tests."""

from gateflow.llm import bpe


def test_short_texts_share_one_merge(monkeypatch):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" ab": 257, b"abab": 258}
    texts, merges, merge = ["abab ab", "", "ab é", "b" * 40 + " ab"], [], bpe.Vocabulary.merge
    alone = [[own for part in bpe.Vocabulary(ranks).encode(t) for own in part] for t in texts]
    monkeypatch.setattr(bpe.Vocabulary, "merge", lambda self, pieces: merges.append(pieces) or merge(self, pieces))
    assert [[own for part in parts for own in part] for parts in bpe.Vocabulary(ranks).encode_each(texts)] == alone
    assert alone[0] == [[258], [257]] and len(merges) == 1
