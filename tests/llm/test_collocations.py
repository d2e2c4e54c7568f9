"""Collocations against a brute-force version, on texts made up for these tests."""

import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np

from gateflow.llm import collocations
from gateflow.llm.collocations import best_of_each, phrase_counts, scored_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= 10}
    found = defaultdict(list)
    for (lang, words), a in phrases.items():
        inside = [b for (other, longer), b in phrases.items() if other == lang and len(longer) > len(words)
                  and words in [longer[i:i + len(words)] for i in range(len(longer) - len(words) + 1)]]
        if any(100 * b >= 50 * a for b in inside):
            continue
        score, k = min((1000000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
        found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
            for lang, items in found.items() for i, (s, a, p, l, r) in enumerate(sorted(items)[:2000])}


def made_up_rows():
    draw = np.random.default_rng(5)
    words = ["New", "new", "york", "city", "of", "the", "Été", "漢字", "\x0bodd", "x\xa0y", "a-b", "it's", "\x1c"]
    rows = [(" ".join(draw.choice(words, 30)) + str(draw.choice([".", ", ", "\r\n", "\t", "!"])) + "New York City", lang)
            for lang in ("en", "fr", None) for _ in range(60)]
    return rows + rows[:20] + [(None, "en"), ("", None), (" ,. \n", "de"), ("new york " * 3000, "en"), ("the " * 12, "")]


def result(spark, rows, tmp_path):
    docs = spark.createDataFrame([(i, t, l, 1) for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return {tuple(r) for r in collocations.collocations(spark, str(tmp_path)).collect()}


def test_collocations_match_brute_force(spark, tmp_path, monkeypatch):
    rows = made_up_rows()
    expected = {(lang or "und", *rest) for lang, *rest in brute_force([(t, "empty" if l == "" else l) for t, l in rows])}
    expected = {("" if lang == "empty" else lang, *rest) for lang, *rest in expected}
    monkeypatch.setattr(collocations, "CHUNK", 5000)
    found = result(spark, rows, tmp_path)
    assert len(expected) > 50 and found == expected


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 5_000_000_029, 4_000_000_007
    counts = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r)],
                                   "lang string, phrase string, words int, f long")
    assert scored_phrases(counts).first()["score"] == 1000000 * a * a // (l * r)


def test_ranks_do_not_depend_on_groups_and_empty_tables_give_nothing(spark):
    rows = spark.range(5000).selectExpr("'k' as key", "cast(id % 7 as int) as score", "cast(id as string) as name")
    from pyspark.sql import functions as F
    top = best_of_each(rows, "key", [F.desc("score"), F.asc("name")], "name", 900).collect()
    expected = sorted(((-(i % 7), str(i)) for i in range(5000)))[:900]
    assert sorted((r["rank"], -r["score"], r["name"]) for r in top) == [(i + 1, *x) for i, x in enumerate(expected)]
    assert phrase_counts(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_windows_hold_no_rare_triples(spark):
    """Made-up texts: frequent pairs that rarely follow each other must not reach the shuffle as triples."""
    draw = np.random.default_rng(8)
    texts = [" ".join(draw.choice(["aa", "bb", "cc", "dd", "ee", "ff", "gg", "hh"], 50)) + " new york city" for _ in range(60)]
    rows = spark.createDataFrame([(t.encode(), "en") for t in texts], "text binary, lang string").repartition(2)
    pairs = collocations._frequent(rows)
    windows = rows.mapInArrow(partial(collocations._window_counts, marks=pairs, triple_marks=collocations._frequent(rows, pairs)),
                              "lang string, w1 string, w2 string, w3 string, n long")
    found = Counter()
    for w in windows.filter("w3 != ''").collect():
        found[w.w1, w.w2, w.w3] += w.n
    want = Counter(t for text in texts for t in zip(text.split(), text.split()[1:], text.split()[2:]))
    assert found == {t: n for t, n in want.items() if n >= 10} and len(found) < len(want)
