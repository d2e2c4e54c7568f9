"""Text operators against brute-force versions, on small texts made up for these tests."""

import hashlib
import os
import re
import time
from collections import Counter
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from gateflow.llm import bpe, language, licenses, line_dedup, mixing, near_duplicates, neighbours, quality, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, hash string"


@pytest.fixture(scope="module")
def texts():
    """Odd and ordinary texts by id: null, blank, copies, near copies, repeats and one long text."""
    draw = np.random.default_rng(3)
    words = [f"word{i}" for i in range(400)]

    def prose(n):
        return "\n".join(" ".join(draw.choice(words, 9)) for _ in range(n))

    long, shared = prose(8), "Licensed under the Apache License, Version 2.0.\n" + prose(3)
    near = long.split()
    near[20] = "changed"
    return dict(enumerate([None, "", " \n\t ", "one", "one", "two words", long, long, " ".join(near), shared + "\n" + prose(5),
                           shared + "\n" + prose(4), "same again " * 40, "½ Ⅷ été 漢字 😀\x1c it's 12 x_y  \n\n z", prose(900), long.upper(),
                           "a|b <c> #d\n\nThis MIT license\nThis MIT license"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def known(ranks):
    import tiktoken
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_tiktoken_and_decodes(docs, texts, ranks, known):
    found, ids = by_id(bpe.token_digests(docs, ranks)), by_id(bpe.with_tokens(docs, ranks))
    for i, text in texts.items():
        expected = known.encode_ordinary(text or "")
        assert ids[i]["token_ids"] == expected
        assert found[i]["n_tokens"] == len(expected)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def encoded(vocabulary, text):
    return [i for part in vocabulary.encode(text) for own in part for i in own]


def test_bpe_of_one_long_pre_token(ranks, known):
    vocabulary = bpe.Vocabulary(ranks)
    text = "abcab" * 20_000
    ids = encoded(vocabulary, text)
    assert vocabulary.decode(ids).decode() == text and ids == known.encode_ordinary(text)


def test_bpe_knows_every_character_like_tiktoken(ranks, known):
    """Each character between letters, digits and spaces, where its class decides how the text is split."""
    vocabulary = bpe.Vocabulary(ranks)
    every = [c for c in map(chr, range(0x110000)) if not 0xD800 <= ord(c) < 0xE000]
    for start in range(0, len(every), 20_000):
        text = "".join(f"a{c}b 1{c}2 {c}  {c}\n" for c in every[start:start + 20_000])
        if encoded(vocabulary, text) != known.encode_ordinary(text):
            wrong = [hex(ord(c)) for c in every[start:start + 20_000]
                     if encoded(vocabulary, f"a{c}b 1{c}2 {c}  {c}\n") != known.encode_ordinary(f"a{c}b 1{c}2 {c}  {c}\n")]
            assert not wrong, (len(wrong), wrong[:20])


def test_quality_measures(docs, texts):
    found = by_id(quality.quality_rules(docs))
    for i, text in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(k, k + 8))
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_lines_of_many_documents_go_but_copies_stay(spark):
    letters = "abcdefghijklmnopqrstuvwxyzABCD"
    rows = [(i, "A line on every page\n" + " ".join(f"{x}-{c}" for c in letters), "h") for i, x in enumerate(map(str.__mul__, letters.lower(), range(1, 31)))]
    rows += [(i, "First line of a copied text\n" + " ".join(letters), "h") for i in range(30, 60)]
    rows.append((60, "A line on every page\nfew words left", "h"))
    kept = by_id(quality.cleaned_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert set(kept) == set(range(60))
    assert all("every page" not in kept[i]["text"] for i in range(30))
    assert all("First line" in kept[i]["text"] for i in range(30, 60))


def test_shared_lines_go_however_many_a_page_has(spark):
    shared = "\n".join(f"Menu entry {x} of every page" for x in "abcdefghij")
    rows = [(i, f"{shared}\nOnly {'x' * (i + 1)} here", "h") for i in range(40)]
    found = by_id(quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(len(r["boilerplate"]) == 10 and r["n_left"] == 3 and not r["kept"] for r in found.values())


def test_line_dedup_keeps_first_occurrences(docs, texts):
    found, seen = by_id(line_dedup.dedup_lines(docs)), set()
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        filled = [(k, x.strip()) for k, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        size = min(3, len(filled))
        for a in range(len(filled) - size + 1 if filled else 0):
            window = tuple(x for _, x in filled[a:a + size])
            if window in seen:
                gone.update(range(filled[a][0], filled[a + size - 1][0] + 1))
            seen.add(window)
        assert (found[i]["text"] or "") == "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert found[7]["text"] == "" and found[7]["row"] == "x"
    assert found[4]["text"] == "" and found[4]["n_removed"] == 1


def test_line_dedup_finds_passages_of_one_or_two_lines(spark):
    draw = np.random.default_rng(4)

    def prose(n):
        return " ".join(f"é{x}" for x in draw.integers(0, 10**6, n))

    one, two, inside = prose(51), prose(26) + "\n\n" + prose(25), prose(150)
    rows = [(0, f"{one}\nfirst\n{two}\n{inside}"), (1, f"before\n{one}\nafter"), (2, f"before it\n{two}\nafter it"),
            (3, f"{prose(40)} {inside} {prose(40)}"), (4, "a short text\nof two lines"), (5, "a short text\nof two lines")]
    found = by_id(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in (0, 1, 2, 4, 5)] == [rows[0][1], "before\nafter", "before it\nafter it", rows[4][1], ""]
    left = found[3]["text"].split()
    assert left[:40] + left[-40:] == rows[3][1].split()[:40] + rows[3][1].split()[-40:] and len(left) < 80 + 50


def all_pairs(texts, words, alike):
    """Each text's shingle set, and the smallest id that links reach."""
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= alike * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return sets, root


@pytest.mark.parametrize("words,alike", [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_near_duplicates_equal_all_pairs(docs, texts, words, alike):
    sets, root = all_pairs(texts, words, alike)
    found = by_id(near_duplicates.near_duplicates(docs, words=words, alike=alike))
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("words,alike", [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_crowded_groups_lose_no_link(spark, monkeypatch, words, alike):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    draw, texts = np.random.default_rng(8), {}
    base = [f"w{x}" for x in draw.integers(0, 5000, 300)]
    for i in range(80):
        own = list(base)
        for at in draw.integers(0, 300, i % 16):
            own[at] = f"changed{i}-{at}"
        texts[i] = " ".join(own)
    _, root = all_pairs(texts, words, alike)
    assert 1 < len(set(root.values())) < 80
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=words, alike=alike))
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_join_keys_are_shuffled_once(spark):
    keys = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (3, 11), (4, 12), (5, 12)], "group long, key long")
    met = near_duplicates._met(keys)
    assert {tuple(r) for r in met.collect()} == {(1, 1, False), (1, 2, False), (1, 3, False), (4, 4, False), (4, 5, False)}
    assert met._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 4 == 3 else "abc"[i % 4]) for i in range(4000)] + [(4000, None, "d")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    found["source"] = found.doc_id.map({i: s or "~" for i, _, s in rows})
    total = found.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert total.target.sum() == pytest.approx(found["size"].sum())
    assert (total.source_size == total["size"]).all() and total.target["d"] == 0
    assert ((total.taken - total.target).abs() <= 7).all()
    assert (found.taken <= 3 * found["size"]).all()


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 100)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert found == {"a": pytest.approx(49.5), "b": 3, "c": pytest.approx(148.5)}


def test_licence_phrases_and_notices(docs, texts):
    found = by_id(licenses.scan_licences(docs))
    assert (found[9]["labels"], found[9]["first_word"], found[9]["score"]) == ("apache,apache-2.0", 3, 1.0)
    assert (found[15]["n_base"], found[15]["base_labels"], found[15]["first_word"], found[15]["last_word"]) == (2, "mit", 5, 8)
    assert (found[0]["n_words"], found[0]["labels"], found[0]["first_word"], found[0]["score"]) == (0, "", None, 0.0)


def test_notice_is_found_though_its_rarest_word_stands_elsewhere(spark):
    notice = licenses.NOTICES["agpl-3.0"][0]
    rows = [(0, notice.replace("published", "printed") + " and was published later"), (1, notice.replace("published", "")),
            (2, "gnu affero general public license")]
    found = by_id(licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    n = len(notice.split())
    assert (found[0]["labels"], found[0]["score"]) == ("agpl-3.0", pytest.approx((n - 1) / n))
    assert found[2]["labels"] == ""


def test_neighbours_reach_recall(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(20, 16))[draw.integers(0, 20, 2000)] + draw.normal(0, 0.4, (2000, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for i in range(0, 2000, 20):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        own = found[found.query_id == i].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21))
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(2000), -score.round(12)))[:20]))
    assert hits >= 0.9 * 2000 and found.query_id.nunique() == 100


def test_language_and_toxicity_on_held_out_texts(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    found = language.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.95
    scored = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").toPandas()
    caught = ((scored.toxic == 1) & (scored.predicted == 1)).sum()
    assert caught >= 0.9 * scored.predicted.sum() and caught >= 0.5 * (scored.toxic == 1).sum()


def test_language_of_texts_without_letters(spark):
    rows = [(1, "the cat and the dog and the cat", "en"), (2, "der hund und der hund und die", "de"), (3, None, "fr"), (4, "x", None)]
    filters = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.names == ["de", "en"]
    assert filters.predict(None) == filters.predict(b"12 ?!") == ("und", 0.0)
    assert filters.predict(b"and the dog")[0] == "en"


def test_seventy_languages_and_the_end_of_long_texts(spark):
    """Each made-up language has words of its own; one shows them only after 30,000 characters."""
    draw = np.random.default_rng(6)
    words = {f"l{i:02}": ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(12)] for i in range(70)}
    rows = [(i, "1 " * (15_000 if i == 5 else 0) + " ".join(own * 3), name) for i, (name, own) in enumerate(words.items())]
    filters = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [filters.predict(" ".join(own[::-1]).encode())[0] for own in words.values()] == list(words)


def test_language_parts_of_a_long_text_add_up(monkeypatch):
    text = "Ein längerer Text, in Teilen gelesen".encode()
    whole = [np.concatenate(x) for x in zip(*language.gram_slots(text))]
    monkeypatch.setattr(language, "PIECE", 7)
    parts = [np.concatenate(x) for x in zip(*language.gram_slots(text))]
    assert all((a == b).all() for a, b in zip(whole, parts)) and len(whole[0]) == len(text) + 1


def test_toxicity_pools_over_the_whole_text(monkeypatch):
    draw = np.random.default_rng(2)
    texts = [draw.integers(0, 500, 60).astype(np.int32) for _ in range(40)]
    model = toxicity.ToxicityModel(texts, [i % 2 for i in range(40)], ["en"] * 40, language.LanguageFilters([], np.zeros((0, 1), np.uint64)))
    words = np.pad(np.concatenate(texts), (0, max(toxicity.SPANS)))
    whole = model._logit(words)
    monkeypatch.setattr(toxicity, "PART", 50)
    assert model._logit(words) == pytest.approx(whole)


def test_learned_operators_take_empty_tables(docs):
    none = docs.limit(0)
    assert language.identify_languages(none, language.fit_languages(none)).count() == 0
    model = toxicity.fit_toxicity(none.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(none, model).count() == 0


def test_unclosed_tags_take_linear_time():
    started = time.process_time()
    assert len(warc.plain_text("<p>before</p>" + "<a " * 1_500_000)) > 4_000_000
    assert time.process_time() - started < 20


def test_warc_records_refer_to_their_response(spark):
    page = "<html><script>x</script><p>Caf&eacute; &amp; bar</p><p>two<br>three"
    rows = [(1, "http://a.example/", page, "HTTP/1.1 200 OK\r\nServer: made-up", "<urn:uuid:1>"), (2, None, None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, http string, rid string")
    found = warc.build_derivatives(df, record_id_col="rid", headers_col="http", created=datetime(2031, 2, 1)).collect()
    first = {r["record_type"]: r for r in found if r["page_id"] == 1}
    assert len(found) == 4 and {r["refers_to"] for r in first.values()} == {"<urn:uuid:1>"}
    assert first["conversion"]["content"] == "Café & bar\ntwo\nthree"
    assert all("\r\nWARC-Date: 2031-02-01T00:00:00Z\r\n" in r["headers"] for r in found)
    assert "http-header: Server: made-up" in first["metadata"]["content"]
    assert f"WARC-Source-Payload-Digest: {warc.digest(page.encode())}" in first["conversion"]["headers"]


def test_empty_tables(spark, docs, ranks):
    none = docs.limit(0)
    for df in (quality.quality_rules(none), near_duplicates.near_duplicates(none), mixing.mix_sources(none), line_dedup.dedup_lines(none),
               licenses.scan_licences(none), bpe.token_digests(none, ranks)):
        assert df.count() == 0
