"""The prefix trie against a brute-force version, on chats made up for these tests."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from gateflow.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_chats():
    draw = np.random.default_rng(8)
    said = ["hello", "hi 😀", "", None, "yes", "no"]
    rows = []
    for c in range(160):
        if c % 11 == 0 and c:
            continue
        same = c % 3 == 0
        for t in range(6 if same else int(draw.integers(1, 12))):
            rows.append((c, None if t == 0 and c % 4 == 0 else t, None if c % 17 == 1 else ["user", "bot"][t % 2],
                         "same" if same else said[int(draw.integers(0, 6) if t > 1 else t)]))
    return rows


def brute_force(rows):
    chats = defaultdict(list)
    for c, turn, role, text in rows:
        chats[c].append(((turn is not None, turn or 0), (role or "", text or "")))
    chats = {c: [x for _, x in sorted(turns, key=lambda t: t[0])] for c, turns in chats.items()}
    rebuilt = {}
    for c, turns in chats.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(chats.get(c - c % 5, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    found = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = {x[:len(node) + 1] for x in below if len(x) > len(node)}
        leaves = sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in ids if len(rebuilt[c]) == len(node))
        found.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), leaves, saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns, bucket", [(10**6, 1 << 16), (60, 7), (8, 1000)])
def test_trie_matches_brute_force(spark, tmp_path, monkeypatch, shard_turns, bucket):
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(turn_trie, "ID_BUCKET", bucket)
    rows = made_up_chats()
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/conversations.parquet")
    found = [tuple(r) for r in turn_trie.conversation_prefixes(spark, str(tmp_path)).collect()]
    expected = brute_force(rows)
    assert len(found) == len(expected) > 200 and set(found) == expected


def test_an_empty_table_has_no_nodes(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    assert turn_trie.conversation_prefixes(spark, str(tmp_path)).count() == 0
